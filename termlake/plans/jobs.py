"""Ready-made jobs over a landing root: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder of landing tables (see :mod:`termlake.sources.landing`). These are
the jobs a data team runs day to day: typed reads, merges, live tables and audits. The
sync jobs that write current copies and archives are in :mod:`termlake.plans.sync`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.columns import ACTION, BATCH, EXPORT_FILE, KEY as KEY_ID, LINE, TS, q
from termlake.functions import nulls, parsing, zones
from termlake.functions import terms as terms_fn
from termlake.functions.zones import instant_literal, wall_literal
from termlake.operators import audit
from termlake.operators import calendar as cal
from termlake.operators import merge as mg
from termlake.operators import schema as sch
from termlake.sources import relational as rel
from termlake.sources.landing import TABLE_NAMES, Landing

ENROLLMENTS = "enrollments"
USERS = "users"
SECTIONS = "course_sections"


def _record_columns(landing: Landing, table_name: str, with_action: bool = True) -> list[str]:
    cols = [c.name for c in landing.columns(table_name)]
    return cols + [ACTION] if with_action else cols


def merged_table(spark: SparkSession, root: str, table_name: str, key_match: str = "prefix") -> DataFrame:
    """The snapshot with every landed change batch merged in, one row per key."""
    landing = Landing(spark, root)
    merged = mg.merge_changes(landing.snapshot(table_name), landing.changes(table_name), key_match=key_match, skip_empty=False)
    return merged.select(*[q(c) for c in _record_columns(landing, table_name)])


def merge_changes(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments: the snapshot upserted with the whole change feed."""
    return merged_table(spark, root, ENROLLMENTS)


def merge_users(spark: SparkSession, root: str) -> DataFrame:
    """Users: the snapshot upserted with the whole change feed."""
    return merged_table(spark, root, USERS)


def merge_sections(spark: SparkSession, root: str) -> DataFrame:
    """Course sections: the snapshot upserted with the whole change feed."""
    return merged_table(spark, root, SECTIONS)


def merge_substring_keys(spark: SparkSession, root: str) -> DataFrame:
    """Course sections merged with every column whose name contains ``key`` as the key."""
    return merged_table(spark, root, SECTIONS, key_match="substring")


def live_users(spark: SparkSession, root: str) -> DataFrame:
    return mg.live_rows(merge_users(spark, root))


def live_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return mg.live_rows(merge_changes(spark, root))


def live_sections(spark: SparkSession, root: str) -> DataFrame:
    return mg.live_rows(merge_sections(spark, root))


def apply_schema(spark: SparkSession, root: str) -> DataFrame:
    """User changes typed by the newest users schema, with action and arrival columns."""
    return Landing(spark, root).changes(USERS)


def scan_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every exported line of the enrollment snapshot, typed, with file and line."""
    return Landing(spark, root).snapshot(ENROLLMENTS)


def scan_change_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every landed course-section change line, typed, with action and arrival order."""
    return Landing(spark, root).changes(SECTIONS)


def scan_changes(
    spark: SparkSession,
    root: str,
    since: str = "2024-03-01 00:00:00",
    until: str | None = "2024-04-01 00:00:00",
) -> DataFrame:
    """Enrollment changes with ``since <= meta_ts < until`` (UTC), null times included."""
    changes = Landing(spark, root).changes(ENROLLMENTS)
    cond = q(TS) >= instant_literal(since)
    if until is not None:
        cond = cond & (q(TS) < instant_literal(until))
    return changes.where(q(TS).isNull() | cond)


def union_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed user snapshot and changes stacked by name, with ``source`` 0 or 1."""
    landing = Landing(spark, root)
    stacked = mg.union_changes(landing.snapshot(USERS), landing.changes(USERS), source="source")
    cols = _record_columns(landing, USERS) + [EXPORT_FILE, BATCH, LINE, "source"]
    return stacked.select(*[q(c) for c in cols])


def merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of each stage of the enrollment merge."""
    landing = Landing(spark, root)
    base = landing.snapshot(ENROLLMENTS)
    changes = landing.changes(ENROLLMENTS)
    result = mg.merge_changes(base, changes, skip_empty=False)
    return mg.merge_counts(base, changes, result)


def sort_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Merged users in the row order of a merged export, with their 1-based position."""
    return mg.sort_by_key(merge_users(spark, root), position="position")


# --- Typing and cleaning -------------------------------------------------------------


def normalize_nulls(spark: SparkSession, root: str) -> DataFrame:
    """User changes as text, with null tokens in value and meta cells made null."""
    raw = Landing(spark, root).changes_raw(USERS)
    cols = [c for c in raw.columns if c.startswith("value_") or c.startswith("meta_")]
    return nulls.normalize_nulls(raw, cols)


def parse_booleans(spark: SparkSession, root: str) -> DataFrame:
    """The enrollment privilege flag parsed as a boolean; bad cells null and flagged."""
    raw = Landing(spark, root).changes_raw(ENROLLMENTS)
    cell = "value_limit_privileges_to_course_section"
    value, bad = parsing.parse_boolean(nulls.null_if_token(q(cell)))
    return raw.select(BATCH, LINE, q(KEY_ID), q(cell).alias("raw"), value.alias("parsed"), bad.alias("bad"))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """The change time and date-time cells of user changes as instants, with a bad flag."""
    raw = Landing(spark, root).changes_raw(USERS)
    cells = [TS, "value_created_at", "value_updated_at", "value_deleted_at"]
    parsed = parsing.parse_timestamps(raw, cells, on_error="null", flag="bad")
    return parsed.select(BATCH, LINE, KEY_ID, *cells, "bad")


def schema_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each schema version's output columns and types, in order."""
    return sch.schema_columns(Landing(spark, root).schemas())


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns added, removed or retyped between consecutive schema versions."""
    return sch.schema_drift(Landing(spark, root).schemas())


# --- Calendar and terms --------------------------------------------------------------


def scan_relational(spark: SparkSession, root: str) -> DataFrame:
    """The calendar read as a relational table with a column list, predicate and distinct."""
    Landing(spark, root).calendar().createOrReplaceTempView("academic_calendar")
    return rel.scan_relational(
        spark,
        "academic_calendar",
        list(cal.CALENDAR_COLUMNS),
        "ACADEMIC_YEAR >= '2004' AND ACADEMIC_TERM IN ('FALL', 'SPRING', 'SUMMER')",
        distinct=True,
    )


def filter_calendar(spark: SparkSession, root: str) -> DataFrame:
    return cal.filter_calendar(Landing(spark, root).calendar())


def distinct_sessions(spark: SparkSession, root: str) -> DataFrame:
    return cal.distinct_sessions(filter_calendar(spark, root))


def term_bounds(spark: SparkSession, root: str) -> DataFrame:
    return cal.term_bounds(distinct_sessions(spark, root))


def project_terms(spark: SparkSession, root: str) -> DataFrame:
    return cal.project_terms(term_bounds(spark, root))


def term_sort_key(spark: SparkSession, root: str) -> DataFrame:
    return terms_fn.term_sort_key(project_terms(spark, root))


def term_labels(spark: SparkSession, root: str) -> DataFrame:
    return terms_fn.term_labels(term_sort_key(spark, root))


def term_table(spark: SparkSession, root: str) -> DataFrame:
    return cal.term_table(Landing(spark, root).calendar())


def filter_unexpired(spark: SparkSession, root: str, as_of: str = "2024-05-10 00:00:01") -> DataFrame:
    """Terms not ended at ``as_of`` (US/Eastern wall time), future ones included."""
    return cal.filter_unexpired(term_table(spark, root), wall_literal(as_of))


def filter_in_term(spark: SparkSession, root: str, as_of: str = "2024-08-28 12:00:00") -> DataFrame:
    """Terms running at ``as_of`` (US/Eastern wall time), bounds inclusive."""
    return cal.filter_in_term(term_table(spark, root), wall_literal(as_of))


def current_term(spark: SparkSession, root: str, as_of: str = "2024-02-01 12:00:00") -> DataFrame:
    """The unexpired term that ends first at ``as_of`` (US/Eastern wall time)."""
    return cal.current_term(term_table(spark, root), wall_literal(as_of))


def resolve_current_term(spark: SparkSession, root: str, as_of: str = "2024-02-01 12:00:00") -> DataFrame:
    """The current term at ``as_of`` with UTC bounds and whether it is running."""
    return cal.resolve_current_term(term_table(spark, root), wall_literal(as_of))


GATE_MOMENTS = (
    "2024-01-05 12:00:00",
    "2024-01-16 00:00:00",
    "2024-05-10 00:00:00",
    "2024-05-10 00:00:01",
    "2024-08-28 12:00:00",
    "2024-10-01 12:00:00",
    "2026-02-01 12:00:00",
)


def term_gate(spark: SparkSession, root: str, moments=GATE_MOMENTS) -> DataFrame:
    """For each moment: the current term and whether syncing may run."""
    return cal.term_gate(spark, term_table(spark, root), moments)


def localize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dates read as US/Eastern wall time, as UTC instants."""
    return zones.localize_timestamps(
        Landing(spark, root).calendar(), ["START_DATE", "END_DATE", "FINAL_END_DATE"]
    )


# --- Audits of the change feed -------------------------------------------------------


def batch_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.batch_audit(Landing(spark, root).all_change_events())


def redelivered_batches(spark: SparkSession, root: str) -> DataFrame:
    return audit.redelivered_batches(Landing(spark, root).all_change_events())


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return audit.late_changes(landing.all_change_events(), landing.all_snapshot_events())


def stale_changes(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return audit.stale_changes(landing.all_change_events(), landing.all_snapshot_events())


def hot_keys(spark: SparkSession, root: str) -> DataFrame:
    return audit.hot_keys(Landing(spark, root).all_change_events())


def changes_by_term(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    terms = cal.term_table(landing.calendar())
    tagged = cal.tag_terms(landing.all_change_events(), F.col(TS), terms)
    return audit.changes_by_term(tagged)


def changes_between_terms(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    terms = cal.term_table(landing.calendar())
    batches = (
        landing.all_change_events()
        .groupBy("table_name", BATCH)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("landed", zones.landed_at(F.col(BATCH)))
    )
    return audit.changes_between_terms(cal.tag_terms(batches, F.col("landed"), terms))


def cursor_status(spark: SparkSession, root: str) -> DataFrame:
    return audit.cursor_status(Landing(spark, root).cursors())


def changed_keys_per_day_approx(spark: SparkSession, root: str) -> DataFrame:
    return audit.changed_keys_per_day(Landing(spark, root).all_change_events())


def change_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return audit.change_count_quantiles(Landing(spark, root).all_change_events())


def snapshot_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return audit.snapshot_duplicates(Landing(spark, root).all_snapshot_events())


def key_change_summary(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return audit.key_change_summary(
        landing.change_events(ENROLLMENTS),
        landing.snapshot_raw(ENROLLMENTS),
        merge_changes(spark, root),
    )


def replay_change_batches(spark: SparkSession, root: str) -> DataFrame:
    landing = Landing(spark, root)
    return audit.replay_audit(landing.change_events(SECTIONS), landing.snapshot_events(SECTIONS))


def tombstoned_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per table, keys whose winning row is a delete, with its time and batch."""
    landing = Landing(spark, root)
    frames = []
    for name in TABLE_NAMES:
        merged = mg.merge_changes(landing.snapshot(name), landing.changes(name), skip_empty=False, keep_landing=True)
        frames.append(
            mg.deleted_rows(merged).select(
                F.lit(name).alias("table_name"), KEY_ID, F.col(TS).alias("deleted_ts"), BATCH
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Latest enrollment change per (user, section); null key cells form one group."""
    changes = Landing(spark, root).changes(ENROLLMENTS)
    keys = ["value_user_id", "value_course_section_id"]
    return mg.latest_per_key(changes, keys, TS, [F.col(BATCH).desc(), F.col(LINE).desc()])


def state_as_of(spark: SparkSession, root: str, at: str = "2024-03-31 00:00:00") -> DataFrame:
    """Enrollments as they stood at UTC instant ``at``: batches landed by then applied."""
    landing = Landing(spark, root)
    changes = landing.changes(ENROLLMENTS).where(zones.landed_at(q(BATCH)) <= instant_literal(at))
    merged = mg.merge_changes(landing.snapshot(ENROLLMENTS), changes, skip_empty=False)
    return merged.select(*[q(c) for c in _record_columns(landing, ENROLLMENTS)])


def state_diff(
    spark: SparkSession, root: str, t1: str = "2024-02-01 00:00:00", t2: str = "2024-03-01 00:00:00"
) -> DataFrame:
    """Enrollment records inserted, updated or deleted between UTC instants t1 and t2
    (the states of :func:`state_as_of` at both), compared in one aggregation per key."""
    landing = Landing(spark, root)
    return mg.diff_between(
        landing.snapshot(ENROLLMENTS),
        landing.changes(ENROLLMENTS),
        zones.landed_at(q(BATCH)),
        instant_literal(t1),
        instant_literal(t2),
    )


def schema_versions_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """The schema version each change batch was exported under, by its landing time."""
    landing = Landing(spark, root)
    batches = landing.all_change_events().select("table_name", BATCH).distinct()
    return sch.schemas_of_batches(batches.withColumn("landed_at", zones.landed_at(F.col(BATCH))), landing.schemas())


def section_roster(spark: SparkSession, root: str) -> DataFrame:
    """Who is enrolled in each live section, with section and user names."""
    enrolled = live_enrollments(spark, root).select(
        F.col(KEY_ID).alias("enrollment_id"),
        F.col("value_course_section_id").alias("section_id"),
        F.col("value_user_id").alias("user_id"),
        F.col("value_type").alias("enrollment_type"),
        F.col("value_workflow_state").alias("enrollment_state"),
    )
    sections = live_sections(spark, root).select(F.col(KEY_ID).alias("section_id"), F.col("value_name").alias("section_name"))
    users = live_users(spark, root).select(F.col(KEY_ID).alias("user_id"), F.col("value_sortable_name").alias("user_name"))
    return enrolled.join(sections, "section_id").join(users, "user_id").select(
        "enrollment_id", "section_id", "section_name", "user_id", "user_name", "enrollment_type", "enrollment_state"
    )


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Live enrollments whose user or section is deleted or was never exported."""
    references = {"value_user_id": merge_users, "value_course_section_id": merge_sections}
    pointers = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("referenced_id")) for c in references])
    pointing = live_enrollments(spark, root).select(F.col(KEY_ID).alias("enrollment_id"), F.inline(pointers))
    deleted = F.coalesce(F.col(ACTION) == "D", F.lit(False)).alias("deleted")
    users, sections = (
        merged(spark, root).select(F.lit(c).alias("column_name"), F.col(KEY_ID).alias("referenced_id"), deleted)
        for c, merged in references.items()
    )
    found = pointing.where("referenced_id is not null").join(users.union(sections), ["column_name", "referenced_id"], "left")
    return found.where("deleted is null or deleted").select(
        "enrollment_id", "column_name", "referenced_id", F.when(F.col("deleted"), "deleted").otherwise("unknown").alias("reason")
    )


def enrollment_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each enrollment with the span of time in which it was valid."""
    landing = Landing(spark, root)
    return mg.history(landing.snapshot(ENROLLMENTS), landing.changes(ENROLLMENTS))


def null_token_report(spark: SparkSession, root: str) -> DataFrame:
    """Text cells erased by the null rule although they are not the export's own token."""
    landing = Landing(spark, root)
    frames = []
    for name in TABLE_NAMES:
        frames.append(audit.null_token_report(landing.snapshot_raw(name), name, "snapshot"))
        frames.append(audit.null_token_report(landing.changes_raw(name), name, "changes"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def validate_export_columns(spark: SparkSession, root: str) -> DataFrame:
    """Change batches lacking a value column that their schema version declares."""
    landing = Landing(spark, root)
    schemas = landing.schemas()
    declared = (
        sch.schema_columns(schemas)
        .where(F.col("column_name").startswith("value_"))
        .select("table_name", "version", "column_name")
    )
    frames = []
    for name in TABLE_NAMES:
        raw = landing.changes_raw(name)
        batches = raw.select(BATCH).distinct().select(
            F.lit(name).alias("table_name"), BATCH, zones.landed_at(F.col(BATCH)).alias("landed")
        )
        versions = sch.batch_schema_versions(batches, schemas)
        frames.append(sch.absent_columns(raw, name, declared, versions))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
