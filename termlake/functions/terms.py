"""Term codes and labels, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort suffix of each main term, so that year plus suffix orders terms in time.
TERM_SORT_SUFFIX = {"SPRING": "01", "SUMMER": "02", "FALL": "03"}
OTHER_TERM_SUFFIX = "00"


def sort_code(year: Column, term: Column) -> Column:
    suffix = F.lit(OTHER_TERM_SUFFIX)
    for name, code in reversed(list(TERM_SORT_SUFFIX.items())):
        suffix = F.when(term == name, F.lit(code)).otherwise(suffix)
    return F.concat(year, suffix)


def title_case(text: Column) -> Column:
    """First letter of each run of letters upper, the rest lower (``LATE-FALL`` gives
    ``Late-Fall``)."""
    return _title(F.lower(text))


def _title(lowered: Column) -> Column:
    # Upper-case each letter that follows a non-letter or starts the text. Split into
    # letter and non-letter runs, capitalize letter runs, and join again.
    parts = F.regexp_extract_all(lowered, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    capped = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
        ).otherwise(p),
    )
    return F.array_join(capped, "")


def term_sort_key(df: DataFrame, year: str = "year", term: str = "term") -> DataFrame:
    """Add ``yearterm_sort``: the year followed by 01 SPRING, 02 SUMMER, 03 FALL, else 00."""
    return df.withColumn("yearterm_sort", sort_code(F.col(year), F.col(term)))


def term_labels(df: DataFrame, year: str = "year", term: str = "term") -> DataFrame:
    """Add ``yearterm`` (``2024.Spring``) and the archive tag ``term_tag`` (``2024SPRING``)."""
    return df.withColumn(
        "yearterm", F.concat(F.col(year), F.lit("."), _title(F.lower(F.col(term))))
    ).withColumn("term_tag", F.concat(F.col(year), F.col(term)))
