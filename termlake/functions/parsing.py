"""Strict parsers for export cells, as native column expressions.

Every parser returns a pair ``(value, bad)``: ``value`` is the typed cell or null, and
``bad`` is true only when a non-null cell does not have the declared form. Null tokens
must already be nulls (see :mod:`termlake.functions.nulls`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.columns import q
from termlake.functions.nulls import NULL_TOKENS, null_if_token

# Texts read as true and as false, as the export writes booleans and as pandas accepts.
TRUE_TEXTS = ("Yes", "True", "TRUE", "true", "1", "1.0")
FALSE_TEXTS = ("No", "False", "FALSE", "false", "0", "0.0")

INTEGER_FORM = r"^[+-]?[0-9]+\z"
NUMBER_FORM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The two date-time styles of the export, both UTC: 2024-01-02T03:04:05.678Z and
# 2024-01-02 03:04:05.678000+00:00.
ISO_Z_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
ISO_OFFSET_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\+00:00\z"
ISO_Z_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
ISO_OFFSET_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def _checked(c: Column, value: Column) -> tuple[Column, Column]:
    return value, c.isNotNull() & value.isNull()


def parse_integer(c: Column) -> tuple[Column, Column]:
    """Exact 64-bit integer from decimal digits with an optional sign."""
    return _checked(c, F.when(c.rlike(INTEGER_FORM), c.try_cast("bigint")))


def parse_number(c: Column) -> tuple[Column, Column]:
    """Double from decimal text, with an optional exponent."""
    return _checked(c, F.when(c.rlike(NUMBER_FORM), c.try_cast("double")))


def parse_boolean(c: Column) -> tuple[Column, Column]:
    """True or false from the twelve accepted texts; case-sensitive, untrimmed."""
    value = F.when(c.isin(*TRUE_TEXTS), F.lit(True)).when(
        c.isin(*FALSE_TEXTS), F.lit(False)
    )
    return _checked(c, value)


def parse_timestamp(c: Column) -> tuple[Column, Column]:
    """The instant written in either export style; session time zone plays no part."""
    value = F.when(
        c.rlike(ISO_Z_FORM), F.try_to_timestamp(c, F.lit(ISO_Z_PATTERN))
    ).when(c.rlike(ISO_OFFSET_FORM), F.try_to_timestamp(c, F.lit(ISO_OFFSET_PATTERN)))
    return _checked(c, value.cast("timestamp"))


def _apply(
    df: DataFrame,
    cols: Iterable[str],
    parser,
    on_error: str,
    flag: str | None,
    tokens,
) -> DataFrame:
    if on_error not in ("null", "raise"):
        raise ValueError("on_error must be 'null' or 'raise'")
    cols = list(cols)
    parsed = {n: parser(null_if_token(q(n), tokens)) for n in cols}
    bad_any = F.lit(False)
    for n in cols:
        bad_any = bad_any | parsed[n][1]
    out = []
    for n in df.columns:
        if n in parsed:
            value, bad = parsed[n]
            if on_error == "raise":
                value = F.when(
                    bad, F.raise_error(F.concat(F.lit(f"bad cell in {n}: "), q(n)))
                ).otherwise(value)
            out.append(value.alias(n))
        else:
            out.append(q(n))
    if flag:
        out.append(bad_any.alias(flag))
    return df.select(*out)


def parse_booleans(
    df: DataFrame,
    cols: Iterable[str],
    on_error: str = "raise",
    flag: str | None = None,
    tokens=NULL_TOKENS,
) -> DataFrame:
    """Type ``cols`` as booleans; bad cells raise, or become null and set ``flag``."""
    return _apply(df, cols, parse_boolean, on_error, flag, tokens)


def parse_timestamps(
    df: DataFrame,
    cols: Iterable[str],
    on_error: str = "raise",
    flag: str | None = None,
    tokens=NULL_TOKENS,
) -> DataFrame:
    """Type ``cols`` as instants; bad cells raise, or become null and set ``flag``."""
    return _apply(df, cols, parse_timestamp, on_error, flag, tokens)
