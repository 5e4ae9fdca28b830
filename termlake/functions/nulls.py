"""Null tokens of the CSV export.

A cell that equals one of these texts exactly (case and spaces matter) is missing. The
list is the export's own ``\\N`` plus the default missing-value markers of the pandas CSV
reader the original job used, so literal texts such as a short name ``None`` are lost too.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.columns import q

# The export's null marker, then pandas' default NA strings (the empty string included).
EXPORT_NULL = "\\N"
NULL_TOKENS = (
    "\\N",
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


_LITERALS: dict = {}


def _token_literals(tokens: Iterable[str]) -> list[Column]:
    """Literal columns of ``tokens``, made once per Spark context and token list (typing a
    wide table otherwise spends most of its planning time creating them)."""
    tokens = tuple(tokens)
    key = (id(SparkContext._active_spark_context), tokens)
    if key not in _LITERALS:
        _LITERALS[key] = [F.lit(t) for t in tokens]
    return _LITERALS[key]


def is_null_token(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True where the cell is one of ``tokens``; null where the cell is null."""
    return c.isin(*_token_literals(tokens))


def null_if_token(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The cell, or null where it is a null token."""
    return F.when(~is_null_token(c, tokens), c)


def normalize_nulls(
    df: DataFrame, cols: Iterable[str] | None = None, tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Replace null tokens by nulls in ``cols`` (default: every string column)."""
    tokens = tuple(tokens)
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    targets = set(cols)
    return df.select(
        *[
            null_if_token(q(n), tokens).alias(n) if n in targets else q(n)
            for n in df.columns
        ]
    )
