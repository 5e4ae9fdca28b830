import datetime as dt

from pyspark.sql import functions as F

from termlake.functions.zones import wall_literal, wall_to_instant
from termlake.operators import calendar as cal

CAL_SCHEMA = (
    "ACADEMIC_YEAR string, ACADEMIC_TERM string, ACADEMIC_SESSION string, "
    "START_DATE timestamp_ntz, END_DATE timestamp_ntz, FINAL_END_DATE timestamp_ntz"
)
D = dt.datetime


def calendar(spark):
    rows = [
        ("2024", "SPRING", "MAIN", D(2024, 1, 16), D(2024, 5, 1), D(2024, 5, 10)),
        ("2024", "SPRING", "MAIN", D(2024, 1, 16), D(2024, 5, 1), D(2024, 5, 10)),
        ("2024", "SPRING", "A", D(2024, 1, 10), D(2024, 3, 1), None),
        ("2024", "SUMMER", "MAIN", D(2024, 5, 28), D(2024, 8, 20), D(2024, 8, 30)),
        ("2024", "FALL", "MAIN", D(2024, 8, 26), D(2024, 12, 5), D(2024, 12, 13)),
        ("2024", "Fall", "MAIN", D(2024, 8, 1), D(2024, 12, 5), D(2025, 1, 1)),
        ("2024", "WINTER", "MAIN", D(2024, 12, 14), D(2025, 1, 5), D(2025, 1, 6)),
        ("2003", "FALL", "MAIN", D(2003, 8, 26), D(2003, 12, 5), D(2003, 12, 13)),
    ]
    return spark.createDataFrame(rows, CAL_SCHEMA)


def test_term_table(spark):
    terms = {r["term_tag"]: r for r in cal.term_table(calendar(spark)).collect()}
    assert set(terms) == {"2024SPRING", "2024SUMMER", "2024FALL"}
    spring = terms["2024SPRING"]
    assert spring["start_of_term"] == D(2024, 1, 10)  # earliest session start
    assert spring["end_of_term"] == D(2024, 5, 10)  # final exam end
    assert spring["yearterm_sort"] == "202401" and spring["yearterm"] == "2024.Spring"
    assert terms["2024FALL"]["yearterm_sort"] == "202403"


def test_current_term_and_gate(spark):
    terms = cal.term_table(calendar(spark))
    inside = cal.resolve_current_term(terms, wall_literal("2024-02-01 12:00:00")).first()
    assert inside["yearterm"] == "2024.Spring" and inside["in_term"]
    between = cal.resolve_current_term(terms, wall_literal("2024-05-20 12:00:00")).first()
    assert between["yearterm"] == "2024.Summer" and not between["in_term"]
    # Midnight at the end of the term still counts; a second later does not.
    last = cal.filter_in_term(terms, wall_literal("2024-05-10 00:00:00")).count()
    after = cal.filter_in_term(terms, wall_literal("2024-05-10 00:00:01")).count()
    assert (last, after) == (1, 0)
    assert cal.current_term(terms, wall_literal("2030-01-01 00:00:00")).count() == 0


def test_repeated_autumn_hour_reads_as_standard_time(spark):
    df = spark.createDataFrame(
        [(D(2024, 11, 3, 1, 30),), (D(2024, 3, 10, 2, 30),), (D(2024, 7, 1, 12, 0),)], "w timestamp_ntz"
    )
    got = [r[0] for r in df.select(F.unix_seconds(wall_to_instant(F.col("w")))).collect()]
    # 01:30 on the autumn change day is EST (UTC-5); the skipped 02:30 reads with EST too.
    assert got[0] == int(dt.datetime(2024, 11, 3, 6, 30, tzinfo=dt.timezone.utc).timestamp())
    assert got[1] == int(dt.datetime(2024, 3, 10, 7, 30, tzinfo=dt.timezone.utc).timestamp())
    assert got[2] == int(dt.datetime(2024, 7, 1, 16, 0, tzinfo=dt.timezone.utc).timestamp())


def test_tag_terms_matches_a_range_lookup(spark):
    terms = cal.term_table(calendar(spark))
    events = spark.createDataFrame(
        [(1, D(2024, 2, 1)), (2, D(2024, 5, 20)), (3, D(2024, 8, 27)), (4, None)], "id int, ts timestamp"
    )
    tagged = {r["id"]: r["term_tag"] for r in cal.tag_terms(events, F.col("ts"), terms).collect()}
    assert tagged == {1: "2024SPRING", 2: None, 3: "2024SUMMER", 4: None}
