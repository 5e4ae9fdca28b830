"""Places in texts as small rows, which can be shuffled without the texts.

A place is the document and the number of a word or line in its text. The upper bits of that
number hold a check of the text, which keeps rows apart that share an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.llm.tables import column

#: Stands for a null id, which comes after all others.
NO_ID = 2**63 - 1
_PLACE, _CHECK_BITS = 48, 15
_MARKS = 2**26


def with_keys(docs: DataFrame, doc_id: str, text: str, doc: str = "doc", check: str = "check") -> DataFrame:
    """``docs`` with the two columns that places refer to."""
    bits = F.xxhash64(column(text)).bitwiseAND(F.lit(2**_CHECK_BITS - 1))
    return docs.withColumns(
        {doc: F.coalesce(column(doc_id).cast("bigint"), F.lit(NO_ID)), check: F.shiftleft(bits, _PLACE)}
    )


def check_of(place: Column) -> Column:
    """The check of the text that a place lies in."""
    return F.shiftleft(F.shiftright(place, _PLACE), _PLACE)


def likely_among(keyed: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``keyed`` that are in ``texts (doc, check)``, and a few others by chance.

    They are told by a bitmap of 8 MB, whatever the number of texts, so that a join with
    ``texts`` needn't shuffle all of ``keyed``. The more texts, the more others get through.
    """
    mark = F.pmod(F.xxhash64("doc", "check"), F.lit(_MARKS)) + 1
    part, bit = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    bitmap = texts.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = keyed.withColumn("part", part).join(F.broadcast(bitmap), "part")
    return marked.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(keyed.columns)


def with_places(keyed: DataFrame, places: DataFrame, doc: str = "doc", check: str = "check", at: str = "at") -> DataFrame:
    """``keyed`` and a list of the numbers that ``places (doc, at)`` has for each text, or null."""
    upper = check_of(F.col("at"))
    by_text = places.groupBy(F.col("doc").alias(doc), upper.alias(check)).agg(
        F.collect_list((F.col("at") - upper).cast("int")).alias(at)
    )
    return keyed.join(by_text, [doc, check], "left")
