"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits one source rejects good texts of another. Here every measured
ratio is summarised per language and source in a quantile sketch, and a text is rejected
only where it lies far outside the middle half of its own group. The sketches are plain
binary columns that merge, so those of new data can be added to stored ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termlake.llm.spans import SpanHash, Texts, mix, repeated, runs
from termlake.llm.tables import column, free_name, stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MARKS = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])

#: What is compared with the group: each ratio with the least spread that counts as one.
#: Without it, a group whose texts are all alike would reject the first that differs. Good
#: texts repeat up to 28% of their words even where most repeat none.
RATIOS = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.01),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", 0.1),
    "dup_lines": ("n_dup_lines / greatest(n_words, 1)", 0.02),
    "word_length": ("word_chars / greatest(n_words, 1)", 1.0),
}
#: A text is rejected this many spreads above its group's median.
SPREADS = 3.0

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def count_marks(texts: Texts) -> dict[str, np.ndarray]:
    """The counts that the rules use, for each text of a run."""
    own = mix(np.arange(1, texts.n + 1, dtype=np.uint64))  # keeps the texts' keys apart
    starts, ends, owner = texts.lines()
    worded = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    spans = texts.span_hash()
    _, again = repeated(spans(starts, ends) ^ own[owner])

    words, text = spans(texts.starts, texts.ends), texts.word_text
    at = np.arange(max(0, len(words) - 2))
    at = at[text[at] == text[at + 2]]
    twice, _ = repeated(SpanHash(words)(at, at + 3) ^ own[text[at]])
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return {
        "n_words": texts.n_words,
        "word_chars": texts.per_text(texts.inside & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(owner[again], minlength=texts.n),
        "n_repeat_words": np.bincount(text[covered], minlength=texts.n),
    }


def with_marks(docs: DataFrame, marks: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns in ``keep`` (default: all) and a struct ``marks`` of the counts.

    A null text counts as empty: every count is 0.
    """
    keep = docs.columns if keep is None else keep
    given = docs.select(*map(column, keep), column(text).alias(free_name(keep, "text_to_mark")))
    schema = T.StructType([*docs.select(*map(column, keep)).schema, T.StructField(marks, _MARKS)])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in runs(batch.column(len(keep))):
                counts = count_marks(texts)
                struct = pa.StructArray.from_arrays(
                    [pa.array(counts[c].astype(np.int64)) for c in COUNTS], list(COUNTS)
                )
                part = batch.slice(at, texts.n)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], struct], [*keep, marks])

    return given.mapInArrow(mark, schema)


def base_failed(marks: str) -> Column:
    """Texts no group's habits excuse: under 50 words, or over half of them repetition."""
    m = column(marks)
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def sketches(marked: DataFrame, marks: str, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source: ``n`` texts and a KLL sketch of every ratio.

    Texts that fail the base rules are left out. Rows of several runs may be put together:
    ``fences`` merges all rows of a group.
    """
    ratios = {name: F.expr(sql).cast("double") for name, (sql, _) in RATIOS.items()}
    return (
        marked.where(~base_failed(marks))
        .select(column(lang).alias("lang"), column(source).alias("source"), f"`{marks}`.*")
        .select("lang", "source", *[r.alias(name) for name, r in ratios.items()])
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in ratios])
    )


def fences(sketched: DataFrame) -> DataFrame:
    """The largest ratio that each language and source allows: ``lang, source, most``.

    The fence lies ``SPREADS`` times the distance from the first decile to the median above
    the median. Junk raises high quantiles, not these, while it is under half of a group.
    """

    levels = F.array(F.lit(0.1), F.lit(0.5))
    merged = sketched.groupBy("lang", "source").agg(*[F.kll_merge_agg_double(r).alias(r) for r in RATIOS])
    q = {r: F.kll_sketch_get_quantile_double(r, levels) for r in RATIOS}
    limit = [
        (q[r][1] + SPREADS * F.greatest(q[r][1] - q[r][0], F.lit(least))).alias(r)
        for r, (_, least) in RATIOS.items()
    ]
    return merged.select("lang", "source", F.struct(*limit).alias("most"))


def with_verdict(
    marked: DataFrame, marks: str, limits: DataFrame, kept: str, lang: str = "lang", source: str = "source"
) -> DataFrame:
    """Add ``kept``: whether a text passes the base rules and lies within its group's fences.

    A group without limits (all of its texts fail the base rules) keeps nothing.
    """
    own_lang, own_source, most = (free_name(marked.columns, f"limit_{c}") for c in ("lang", "source", "most"))
    limits = limits.toDF(own_lang, own_source, most)
    within = F.lit(True)
    for name, (sql, _) in RATIOS.items():
        for c in COUNTS:
            sql = sql.replace(c, f"`{marks}`.{c}")
        within = within & (F.expr(sql) <= column(most)[name])
    same = column(lang).eqNullSafe(column(own_lang)) & column(source).eqNullSafe(column(own_source))
    judged = marked.join(limits, same, "left")
    return judged.withColumn(kept, ~base_failed(marks) & F.coalesce(within, F.lit(False))).drop(
        own_lang, own_source, most
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every document.

    The texts are read once: the counts are stored and serve both sketches and verdicts.
    """
    marked = stored(with_marks(docs, "marks", keep=["doc_id", "lang", "source"]), "quality-marks")
    limits = stored(fences(sketches(marked, "marks")), "quality-limits")
    judged = with_verdict(marked, "marks", limits, "kept")
    return judged.select("doc_id", "marks.*", base_failed("marks").alias("base_failed"), "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Only the limits are stored; texts are measured again rather than written a second time.
    """
    marks, kept = free_name(docs.columns, "marks"), free_name(docs.columns, "kept")
    lean = with_marks(docs, marks, keep=["lang", "source"])
    limits = stored(fences(sketches(lean, marks)), "quality-limits")
    judged = with_verdict(with_marks(docs, marks), marks, limits, kept)
    return judged.where(column(kept)).select(*map(column, docs.columns))
