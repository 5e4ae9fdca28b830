"""Boilerplate lines, found as templates that recur across documents.

Lines run down a tree of fixed depth: first by their number of words, then by their leading
words, where a word with a digit in it counts as a variable field. Below such a leaf, a
template is a line with its fields open: all words with digits, and in longer lines also a
quarter of the line at one of seven places, so that a name or title may vary.

A template is boilerplate if many documents hold it that are otherwise different, however
many copies of them there are. Copies of one document, exact or near, share all of their lines
too, but those are a matter for deduplication: they count as one document. They are told by
least hashes of their word triples, taken in bands, of which near copies share at least one.

Pages made up mostly of shared lines look like near copies in this way. They are told apart by
what is left of them without the shared lines: in a near copy that is a line with a few changes,
whose triples are mostly those of shared lines, while a page of its own has new ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.llm.places import check_of, likely_among, with_keys, with_places
from termlake.llm.spans import SpanHash, Texts, mix, runs
from termlake.llm.tables import column, free_name, stored, with_new_text

LEADING_WORDS = 2
#: Lines with fewer words have no open quarter.
LEAST_WORDS = 8
#: Different documents that make a template boilerplate.
DOCUMENTS = 10
#: Texts with 6% of their word triples changed share a given band with a chance of 78%, texts
#: with 5% of them in common share any with one of 1 in 20,000.
BANDS, BAND_HASHES = 8, 4
#: New word triples that make a text of its own out of what looks like a near copy. To get as
#: many, a copy would need six changed words close together.
OWN_TRIPLES = 16
#: Parts that a common template's lines are spread over when templates are looked up.
SALTS = 16

_DIGIT = np.zeros(256, bool)
_DIGIT[list(b"0123456789")] = True
_FIELD = mix(np.array([0x2A], np.uint64))[0]
_MULTIPLIERS = mix(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_LINES = "doc long, at long, content long, first boolean, leaf long, templates array<long>, bands array<long>"


def _bands(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of bands for each text; ``first`` has each text's first word, and the end."""
    at = np.arange(len(words))
    triples = SpanHash(words)(at, np.minimum(at + 3, np.repeat(first[1:], np.diff(first))))
    bands = np.repeat(mix(np.arange(1, BANDS + 1, dtype=np.uint64))[None], len(first) - 1, axis=0)
    for i, multiplier in enumerate(_MULTIPLIERS if len(words) else []):
        bands[:, i % BANDS] = mix(bands[:, i % BANDS] + np.minimum.reduceat(triples * multiplier, first[:-1]))
    return bands


def _worded_lines(texts: Texts) -> tuple[np.ndarray, ...]:
    """First word, end, text and number in the text of every line that has words."""
    starts, ends, owner = texts.lines()
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    low, high = np.searchsorted(texts.starts, starts), np.searchsorted(texts.starts, ends)
    held = high > low
    return low[held], high[held], owner[held], number[held]


def parse(texts: Texts) -> dict[str, np.ndarray]:
    """The tree's leaf and the templates of every line that has words.

    ``content`` is a digest of all the text's words. ``bands`` has a row for each text that
    has words.
    """
    low, high, owner, number = _worded_lines(texts)
    words = texts.span_hash()(texts.starts, texts.ends)
    content = SpanHash(words)(texts.first[:-1], texts.first[1:])
    bands = _bands(words, np.append(texts.first[:-1][texts.n_words > 0], len(words)))
    digits = np.concatenate([[0], np.cumsum(_DIGIT[texts.data])])
    words[digits[texts.ends] > digits[texts.starts]] = _FIELD

    n, run = high - low, SpanHash(words)
    leaf = mix(run(low, np.minimum(low + LEADING_WORDS, high)) + n.astype(np.uint64))
    whole = mix(leaf ^ run(low, high))
    templates = [whole]
    for eighth in range(7):  # each stretch overlaps the next, so that no short field is cut
        a, b = low + n * eighth // 8, low + n * (eighth + 2) // 8
        open_one = mix(leaf + run(low, a) * np.uint64(3) + run(b, high) * np.uint64(5) + np.uint64(eighth))
        templates.append(np.where(n >= LEAST_WORDS, open_one, whole))
    _, once = np.unique(np.stack([owner.astype(np.uint64), whole]), axis=1, return_index=True)
    first = np.zeros(len(n), bool)
    first[once] = True
    return {"text": owner, "line": number, "content": content[owner], "first": first, "leaf": leaf, "templates": np.stack(templates, 1), "bands": bands}


def _lists(rows: np.ndarray, held: np.ndarray) -> pa.Array:
    """The rows as lists, one for each place that is ``held``; the other places are empty."""
    ends = np.concatenate([[0], np.cumsum(held * rows.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1).view(np.int64)))


def _lines(keyed: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, check = (batch.column(i).to_numpy() for i in (0, 1))
            for first, texts in runs(batch.column(2)):
                found = parse(texts)
                own, templates = first + found["text"], found["templates"]
                opens = np.diff(found["text"], prepend=-1) > 0  # the text's bands go with its first line
                lists = [_lists(templates, np.ones(len(own), bool)), _lists(found["bands"], opens)]
                columns = [doc[own], check[own] + found["line"], found["content"].view(np.int64), found["first"], found["leaf"].view(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *lists], [f.split()[0] for f in _LINES.split(", ")])

    return keyed.mapInArrow(scan, _LINES)


def _triples(texts: DataFrame) -> DataFrame:
    """``content, doc, at, triples`` for each line of ``texts (content, doc, check, text)``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, doc, check = (batch.column(i).to_numpy() for i in range(3))
            for first, run in runs(batch.column(3)):
                low, high, owner, number = _worded_lines(run)
                at = np.arange(len(run.starts))
                words = SpanHash(run.span_hash()(run.starts, run.ends))
                triples = words(at, np.minimum(at + 3, np.repeat(high, high - low))).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.append(low, len(at)).astype(np.int32)), pa.array(triples))
                own = first + owner
                columns = [pa.array(content[own]), pa.array(doc[own]), pa.array(check[own] + number), lists]
                yield pa.RecordBatch.from_arrays(columns, ["content", "doc", "at", "triples"])

    return texts.mapInArrow(scan, "content long, doc long, at long, triples array<long>")


def _originals(contents: DataFrame) -> DataFrame:
    """``content, original`` of those in ``contents (content, bands)`` that have near copies: the
    same for all of them."""
    bands = contents.select("content", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("content").alias("least"), F.max("content").alias("most"))
    shared = stored(shared.where("least < most").select("band", "least"), "shared-bands")
    return bands.join(shared, "band").groupBy("content").agg(F.min("least").alias("original"))


def _with_own_text(keyed: DataFrame, common: DataFrame, copies: DataFrame) -> DataFrame:
    """``content, original`` of those ``copies`` that have a text of their own besides the
    ``common (doc, at, content)`` lines; near copies of such a text have the same original."""
    one = F.min(F.struct("doc", check_of(F.col("at")).alias("check"))).alias("one")
    texts = common.join(copies, "content", "left_semi").groupBy("content").agg(one).select("content", "one.*")
    texts = stored(texts, "alike")
    texts = likely_among(keyed, texts).join(texts, ["doc", "check"]).select("content", "doc", "check", "text")
    marked = common.select("doc", "at", F.lit(True).alias("common")).distinct()
    lines = stored(_triples(texts).join(marked, ["doc", "at"], "left"), "alike-lines")

    known = lines.where("common").select(F.explode("triples").alias("triple"), F.lit(True).alias("known")).distinct()
    left = lines.where("common is null").select("content", F.explode("triples").alias("triple")).distinct()
    new = F.when(F.col("known").isNull(), F.col("triple"))
    least = [F.min(F.when(new.isNotNull(), F.xxhash64(new, F.lit(i)))).alias(f"h{i}") for i in range(BANDS * BAND_HASHES)]
    texts = left.join(known, "triple", "left").groupBy("content").agg(F.count(new).alias("new"), F.count("triple").alias("all"), *least)
    bands = [F.xxhash64(F.lit(b), *(f"h{i}" for i in range(b, BANDS * BAND_HASHES, BANDS))) for b in range(BANDS)]
    own = texts.where((F.col("new") >= OWN_TRIPLES) & (F.col("new") * 2 > F.col("all")))
    own = stored(own.select("content", F.array(*bands).alias("bands")), "own-texts")
    return own.join(_originals(own), "content", "left").select("content", F.coalesce("original", "content").alias("original"))


def boilerplate(keyed: DataFrame) -> DataFrame:
    """``doc, at`` of the boilerplate lines in the texts of ``keyed (doc, check, text)``."""
    lines = stored(_lines(keyed), "lines")
    busy = lines.where("first").groupBy("leaf").count().where(F.col("count") >= DOCUMENTS)
    near = lines.join(busy, "leaf", "left_semi").select(
        "doc", "at", "content", "first", F.explode(F.array_distinct("templates")).alias("template")
    )
    contents = near.where("first").select("template", "content").distinct()
    held = contents.groupBy("template").count().where(F.col("count") >= DOCUMENTS)
    held = held.select("template", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = near.withColumn("salt", F.pmod(F.xxhash64("doc", "at"), F.lit(SALTS)).cast("int"))
    common = stored(salted.join(held, ["template", "salt"], "left_semi").select("doc", "at", "content", "template"), "common-lines")

    copies = stored(_originals(lines.where(F.size("bands") > 0)), "originals")
    own = stored(_with_own_text(keyed, common, copies), "own-originals")
    originals = copies.join(own, "content", "left_anti").union(own)
    different = common.select("template", "content").distinct().join(originals, "content", "left")
    different = different.select("template", F.coalesce("original", "content").alias("original")).distinct()
    recurring = different.groupBy("template").count().where(F.col("count") >= DOCUMENTS)
    return common.join(recurring, "template", "left_semi").select("doc", "at").distinct()


def without_boilerplate(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", dropped: str | None = None) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; all rows and columns stay.

    ``dropped`` names a column to add, the number of lines taken out. A column ``n_chars`` is
    brought up to date. Null, empty and blank texts are unchanged, as is a text with no such line. Rows that
    repeat an id are looked at one by one.
    """
    doc, check, at = (free_name(docs.columns, c) for c in ("doc", "check", "at"))
    keyed = with_keys(docs, doc_id, text, doc, check)
    found = boilerplate(keyed.select(column(doc).alias("doc"), column(check).alias("check"), column(text).alias("text")))
    placed = with_places(keyed, found, doc, check, at)
    lines = F.split(column(text), "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), column(at))
    shorter = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    placed = placed.withColumn(check, F.when(column(at).isNotNull(), shorter))
    extra = {dropped: F.coalesce(F.size(column(at)), F.lit(0)).cast("long")} if dropped else {}
    return with_new_text(placed.withColumns(extra), text, check).select(*map(column, [*docs.columns, *extra]))
