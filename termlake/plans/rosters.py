"""Reports on who takes part in courses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlake.columns import ACTION, KEY, q
from termlake.functions.zones import SCHOOL_ZONE
from termlake.operators import calendar as cal
from termlake.plans.jobs import enrollment_history, live_enrollments, live_users
from termlake.sources.landing import Landing


def _active_student() -> Column:
    return (q("value_type") == "StudentEnrollment") & (q("value_workflow_state") == "active")


def students_without_login(spark: SparkSession, root: str, logins: DataFrame) -> DataFrame:
    """Live users with an active student enrollment none of whose ``logins`` works: it is
    deleted, inactive or has no name."""
    live = ~F.coalesce(q(ACTION) == "D", F.lit(False))
    works = live & (q("value_workflow_state") == "active") & q("value_unique_id").isNotNull()
    names = logins.groupBy(q("value_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("unusable_logins"), F.max(F.coalesce(works, F.lit(False))).alias("works")
    )
    enrolled = live_enrollments(spark, root).where(_active_student())
    enrolled = enrolled.groupBy(q("value_user_id").alias("user_id")).agg(F.countDistinct("value_course_section_id").alias("sections"))
    users = live_users(spark, root).select(q(KEY).alias("user_id"), q("value_sortable_name").alias("user_name"))
    found = users.join(enrolled, "user_id").join(names, "user_id", "left").where("works is null or not works")
    return found.select("user_id", "user_name", "sections", F.coalesce("unusable_logins", F.lit(0)).cast("bigint").alias("unusable_logins"))


def course_headcount(spark: SparkSession, root: str, term_tag: str = "2024SPRING") -> DataFrame:
    """How many students each course had at midnight of every day of a term, and how many were
    added and dropped since the day before."""
    term = cal.term_table(Landing(spark, root).calendar()).where(F.col("term_tag") == term_tag)
    days = term.select(F.to_date("start_of_term").alias("first"), F.to_date("end_of_term").alias("last")).first()
    if days is None:
        return spark.createDataFrame([], "day date, course_id bigint, students bigint, added bigint, dropped bigint")
    return headcount(enrollment_history(spark, root), days["first"], days["last"])


def _days_before(moment: Column) -> Column:
    """The last date whose midnight at the school lies before an instant."""
    wall = F.convert_timezone(None, F.lit(SCHOOL_ZONE), moment.cast("timestamp_ntz"))
    return F.to_date(wall - F.make_dt_interval(secs=F.lit(0.000001)))


def headcount(versions: DataFrame, first: date, last: date) -> DataFrame:
    """``day, course_id, students, added, dropped`` from the ``versions`` of all enrollments, for
    every day from ``first`` to ``last``.

    A version counts on the midnights in its span, so that of a record changed many times a day
    one is left. Spans of one student in one course are joined before they are counted.
    """
    counted = versions.where(_active_student() & ~F.coalesce(q(ACTION) == "D", F.lit(False)))
    spans = counted.where("value_user_id is not null and value_course_id is not null").select(
        q("value_course_id").alias("course_id"),
        q("value_user_id").alias("user_id"),
        F.greatest(F.date_add(_days_before(F.col("valid_from")), 1), F.lit(first)).alias("start"),
        F.least(_days_before(F.col("valid_to")), F.lit(last)).alias("end"),
    ).where("start <= end")
    own = Window.partitionBy("course_id", "user_id").orderBy("start", "end")
    before = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    stay = F.sum(F.when(F.col("before") >= F.date_sub("start", 1), 0).otherwise(1)).over(own)
    stays = spans.withColumn("before", before).withColumn("stay", stay).groupBy("course_id", "user_id", "stay")
    stays = stays.agg(F.min("start").alias("start"), F.max("end").alias("end"))

    moves = F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("added"), F.lit(0).alias("dropped")),
        F.struct(F.date_add("end", 1).alias("day"), F.lit(0).alias("added"), F.lit(1).alias("dropped")),
    )
    by_day = stays.select("course_id", F.inline(moves)).groupBy("course_id", "day").agg(F.sum("added").alias("added"), F.sum("dropped").alias("dropped"))
    course = Window.partitionBy("course_id").orderBy("day")
    # A course keeps its students until the next day on which some are added or dropped.
    kept = by_day.select(
        "*",
        F.sum(F.col("added") - F.col("dropped")).over(course).alias("students"),
        F.least(F.coalesce(F.date_sub(F.lead("day").over(course), 1), "day"), F.lit(last)).alias("until"),
    ).where(F.col("day") <= F.lit(last))
    daily = kept.select("course_id", "students", "added", "dropped", F.posexplode(F.sequence("day", "until")).alias("since", "day"))
    moved = (F.col("since") == 0) & (F.col("day") > F.lit(first))
    return daily.where("students > 0 or since = 0 and dropped > 0").select(
        "day", "course_id", "students", *[F.when(moved, F.col(c)).otherwise(0).alias(c) for c in ("added", "dropped")]
    )
