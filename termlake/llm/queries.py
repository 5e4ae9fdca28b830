"""Jobs over a landing root's corpus tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.llm import (
    byte_pairs,
    infilling,
    line_quality,
    line_templates,
    packing,
    pii,
    quality,
    resampling,
    simhash,
    substrings,
    token_files,
)
from termlake.llm.exact_dedup import DigestIndex
from termlake.llm.vocabulary import vocabulary_file
from termlake.workspace import new_run_dir

#: Keeps surrogates the same across jobs. Set your own through this Spark setting.
KEY_SETTING, DEFAULT_KEY = "spark.termlake.surrogateKey", "termlake"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, DEFAULT_KEY)


def corpus_as_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as one sequence of packed token ids and say where each document lies."""
    path = new_run_dir(spark, "tokens")
    token_files.write_tokens(documents(spark, root), path, vocabulary_file())
    return token_files.checksums(spark, path)


def without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The documents with every piece of personal data replaced by a surrogate."""
    return pii.pseudonymised(documents(spark, root), surrogate_key(spark))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to train on, by their own language and source."""
    return quality.quality_report(documents(spark, root))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, by fingerprints within two bits."""
    groups = simhash.near_duplicate_groups(documents(spark, root))
    return groups.withColumn("fingerprint", simhash.hex_digits(groups["fingerprint"]))


def tokenizer_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document and give digests of both, to compare tokenizers."""
    return byte_pairs.round_trip(documents(spark, root), vocabulary_file())


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Which training sequence each document goes to, without copies side by side."""
    return packing.packed(packing.lengths(documents(spark, root), vocabulary_file())).drop("digest")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each text, after admitting all to a new digest index."""
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return index.admit(documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is left without passages that earlier ones have."""
    return substrings.repeats_report(documents(spark, root))


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without recurring lines, and how many lines each has lost."""
    docs = line_templates.without_boilerplate(documents(spark, root), dropped="n_dropped")
    return docs.select("doc_id", "n_dropped", F.sha2("text", 256).alias("text_sha256"), "text")


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """Which quarter of the documents to draw so that they resemble the benchmark's texts."""
    target = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return resampling.importance(documents(spark, root), target).drop("digest")


def documents_to_infill(spark: SparkSession, root: str) -> DataFrame:
    """How each document is cut and rearranged for training to fill in its middle."""
    return infilling.infilling_report(documents(spark, root))


def learned_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality as judged by a field over its lines, fitted on labelled ones."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return line_quality.scored(docs, line_quality.fit(docs, labels))
