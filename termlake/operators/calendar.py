"""The academic calendar: from session rows to terms, and the term running at a moment.

Sessions come from the school's calendar table with unzoned local dates. A term spans the
earliest session start to the latest final-exam end of its sessions. The *current* term
at a moment is the unexpired term that ends first; syncing runs only while it has started.
Between terms the current term is therefore the next one, and the gate stays shut.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlake.functions.terms import term_labels, term_sort_key
from termlake.functions.zones import SCHOOL_ZONE, utc_date, wall_literal, wall_to_instant

CALENDAR_COLUMNS = (
    "ACADEMIC_YEAR",
    "ACADEMIC_TERM",
    "ACADEMIC_SESSION",
    "START_DATE",
    "END_DATE",
    "FINAL_END_DATE",
)
# First supported year and the terms that are synced.
FIRST_YEAR = "2004"
MAIN_TERMS = ("FALL", "SPRING", "SUMMER")
TERM_COLUMNS = ("year", "term", "start_of_term", "end_of_term", "yearterm_sort", "yearterm", "term_tag")


def calendar_predicate(min_year: str = FIRST_YEAR, terms: Sequence[str] = MAIN_TERMS) -> Column:
    return (F.col("ACADEMIC_YEAR") >= F.lit(min_year)) & F.col("ACADEMIC_TERM").isin(*terms)


def filter_calendar(
    df: DataFrame, min_year: str = FIRST_YEAR, terms: Sequence[str] = MAIN_TERMS
) -> DataFrame:
    """Sessions from ``min_year`` on (text order) of the listed terms, matched exactly."""
    return df.where(calendar_predicate(min_year, terms))


def distinct_sessions(df: DataFrame) -> DataFrame:
    """Distinct rows over the six calendar columns; nulls equal nulls."""
    return df.select(*CALENDAR_COLUMNS).distinct()


def term_bounds(sessions: DataFrame) -> DataFrame:
    """Per year and term: earliest start, latest end and latest final end; nulls skipped."""
    return sessions.groupBy("ACADEMIC_YEAR", "ACADEMIC_TERM").agg(
        F.min("START_DATE").alias("START_DATE"),
        F.max("END_DATE").alias("END_DATE"),
        F.max("FINAL_END_DATE").alias("FINAL_END_DATE"),
    )


def project_terms(bounds: DataFrame) -> DataFrame:
    """Rename to the term schema; the end of term is the final-exam end."""
    return bounds.drop("END_DATE").withColumnsRenamed(
        {
            "ACADEMIC_YEAR": "year",
            "ACADEMIC_TERM": "term",
            "START_DATE": "start_of_term",
            "FINAL_END_DATE": "end_of_term",
        }
    ).select("year", "term", "start_of_term", "end_of_term")


def term_table(
    calendar: DataFrame, min_year: str = FIRST_YEAR, terms: Sequence[str] = MAIN_TERMS
) -> DataFrame:
    """One row per academic term with bounds, sort code, label and archive tag."""
    projected = project_terms(term_bounds(distinct_sessions(filter_calendar(calendar, min_year, terms))))
    return term_labels(term_sort_key(projected)).select(*TERM_COLUMNS)


def filter_unexpired(terms: DataFrame, as_of: Column) -> DataFrame:
    """Terms whose end is at or after ``as_of`` (a wall time); a null end never qualifies."""
    return terms.where(F.col("end_of_term") >= as_of)


def filter_in_term(terms: DataFrame, as_of: Column, tz: str = SCHOOL_ZONE) -> DataFrame:
    """Terms running at ``as_of``: both bounds inclusive, compared as instants in ``tz``."""
    now = wall_to_instant(as_of, tz)
    return terms.where(
        (wall_to_instant(F.col("start_of_term"), tz) <= now)
        & (now <= wall_to_instant(F.col("end_of_term"), tz))
    )


def current_term(terms: DataFrame, as_of: Column) -> DataFrame:
    """At most one row: the unexpired term that ends first, ties to the smaller sort code."""
    return filter_unexpired(terms, as_of).orderBy("end_of_term", "yearterm_sort").limit(1)


def resolve_current_term(terms: DataFrame, as_of: Column, tz: str = SCHOOL_ZONE) -> DataFrame:
    """The current term with its bounds and ``as_of`` as UTC instants, and whether it runs."""
    now = wall_to_instant(as_of, tz)
    return current_term(terms, as_of).select(
        "year",
        "term",
        wall_to_instant(F.col("start_of_term"), tz).alias("start_utc"),
        wall_to_instant(F.col("end_of_term"), tz).alias("end_utc"),
        "yearterm_sort",
        "yearterm",
        now.alias("as_of_utc"),
    ).withColumn(
        "in_term",
        F.coalesce(
            (F.col("start_utc") <= F.col("as_of_utc")) & (F.col("as_of_utc") <= F.col("end_utc")),
            F.lit(False),
        ),
    )


def term_gate(spark: SparkSession, terms: DataFrame, moments: Iterable[str | dt.datetime]) -> DataFrame:
    """For each wall-time moment: the current term's label and tag, and whether it runs.

    The moments and the terms are both small, so every moment is ranked against every
    term in one pass and the best term kept per moment.
    """
    rows = [(str(m),) for m in moments]
    asof = spark.createDataFrame(rows, "m string").select(F.to_timestamp_ntz("m").alias("as_of"))
    cand = asof.join(
        F.broadcast(terms.where(F.col("end_of_term").isNotNull())),
        F.col("end_of_term") >= F.col("as_of"),
        "left",
    )
    w = Window.partitionBy("as_of").orderBy(F.col("end_of_term").asc_nulls_last(), "yearterm_sort")
    best = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    running = (F.col("start_of_term") <= F.col("as_of")) & (F.col("as_of") <= F.col("end_of_term"))
    return best.select(
        "as_of", "yearterm", "term_tag", F.coalesce(running, F.lit(False)).alias("in_term")
    )


def utc_terms(terms: DataFrame, tz: str = SCHOOL_ZONE) -> DataFrame:
    """Terms with both bounds as instants (``start_utc``, ``end_utc``); null bounds dropped."""
    return terms.where(F.col("start_of_term").isNotNull() & F.col("end_of_term").isNotNull()).select(
        "*",
        wall_to_instant(F.col("start_of_term"), tz).alias("start_utc"),
        wall_to_instant(F.col("end_of_term"), tz).alias("end_utc"),
    )


def as_of_wall(as_of: str | dt.datetime) -> Column:
    return wall_literal(as_of)


def term_days(terms: DataFrame, tz: str = SCHOOL_ZONE) -> DataFrame:
    """One row per UTC day touched by a term: the day's candidate terms, first-ending first.

    The term table is fixed and small (a few terms a year), so this lookup is too; it lets
    a large table find its term with an equality join on the day instead of a range join.
    """
    t = utc_terms(terms, tz)
    days = F.sequence(utc_date(F.col("start_utc")), utc_date(F.col("end_utc")))
    cand = F.struct(
        F.col("end_utc"), F.col("yearterm_sort"), F.col("start_utc"), F.col("term_tag"), F.col("yearterm")
    )
    return (
        t.select(F.explode(days).alias("_day"), cand.alias("_t"))
        .groupBy("_day")
        .agg(F.array_sort(F.collect_list("_t")).alias("_terms"))
    )


def tag_terms(
    df: DataFrame, ts: Column, terms: DataFrame, out: str = "term_tag", tz: str = SCHOOL_ZONE
) -> DataFrame:
    """Add ``out``: the tag of the term whose UTC bounds contain instant ``ts`` (bounds
    inclusive); if several do, the one ending first, then the smaller sort code."""
    lookup = F.broadcast(term_days(terms, tz))
    with_day = df.withColumn("_ts", ts).withColumn("_tsday", utc_date(F.col("_ts")))
    joined = with_day.join(lookup, F.col("_tsday") == F.col("_day"), "left")
    hits = F.filter(
        F.col("_terms"), lambda t: (t["start_utc"] <= F.col("_ts")) & (F.col("_ts") <= t["end_utc"])
    )
    return joined.withColumn(out, F.get(hits, 0)["term_tag"]).drop("_ts", "_tsday", "_day", "_terms")
