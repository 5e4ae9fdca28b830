import logging
import random

import pytest
from pyspark.sql import functions as F

from termlake.operators import merge as mg
from termlake.operators import ordered
from termlake.operators import schema as sch
from termlake.plans import jobs, sync
from termlake.sources.lake import Lake
from termlake.sources.landing import Landing

SECTIONS = "course_sections"


def landed(spark, small, root, changes):
    """A landing root with the sections of ``small``, and ``changes`` applied to its tables."""
    for name in ("section_snapshot", "section_changes", "export_schemas", "academic_calendar"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        changes.get(name, lambda t: t)(table).write.parquet(f"{root}/{name}.parquet")
    return root


def test_a_merge_with_an_empty_feed_still_has_one_row_per_key(spark, small, scratch):
    root = landed(spark, small, scratch, {"section_changes": lambda t: t.where("false")})
    merged = jobs.merge_sections(spark, root)
    keys = Landing(spark, root).snapshot(SECTIONS).select("key_id").distinct().count()
    assert merged.count() == keys == merged.select("key_id").distinct().count()
    assert merged.where("meta_action is not null").count() == 0


def test_a_column_gained_before_an_empty_run_is_null_in_the_new_copy(spark, small, scratch):
    landing, lake = Landing(spark, small), Lake(spark, f"{scratch}/lake")
    term = sync.resolve_term(spark, landing, "2024-02-01 12:00:00")
    sync.sync_one(spark, landing, lake, SECTIONS, term, 1)
    gained = f"{scratch}/gained"
    new_schema = F.replace("schema_json", F.lit('"name":'), F.lit('"colour": {"type": "string"}, "name":'))
    landed(spark, small, gained, {"section_changes": lambda t: t.where("false"), "export_schemas": lambda t: t.withColumn("schema_json", new_schema)})
    later = Landing(spark, gained)
    assert "value_colour" in [c.name for c in later.columns(SECTIONS)]
    result = sync.sync_one(spark, later, lake, SECTIONS, term, 2)
    assert result.status["mode"] == "incremental"
    assert result.current.where("value_colour is not null").count() == 0


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_a_later_merge_shuffles_the_changes_alone(spark, small, scratch):
    landing, lake = Landing(spark, small), Lake(spark, f"{scratch}/lake", buckets=6)
    for run, day in enumerate(["2024-02-01", "2024-03-01", "2024-04-01"]):
        term = sync.resolve_term(spark, landing, f"{day} 12:00:00")
        result = sync.sync_one(spark, landing, lake, SECTIONS, term, run)
        assert result.status["rows_current"] == result.current.count()
    assert result.status["mode"] == "incremental" and result.status["changes_read"] > 0
    base, changes = lake.read_current(SECTIONS), lake.read_staged(SECTIONS)
    merged = mg.merge_bucketed(base, changes, 6)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    # Both exchanges stand below the union's second branch, the changes.
    assert exchanges(merged) == 2 and plan.index("Bucketed: true") < plan.index("Exchange ")
    assert merged.exceptAll(base).count() == 0 == base.exceptAll(merged).count()


def test_a_table_without_schema_is_reported_with_its_mode(spark, small, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    sync.sync_all(spark, Landing(spark, small), lake, "2024-02-01 12:00:00", [SECTIONS])
    root = landed(spark, small, f"{scratch}/bare", {"export_schemas": lambda t: t.where("false")})
    failed = sync.sync_all(spark, Landing(spark, root), lake, "2024-03-01 12:00:00", [SECTIONS]).first()
    assert (failed["mode"], failed["status"]) == ("incremental", "failed") and failed["since"] is not None


def test_a_failed_table_keeps_its_mode_and_cursor_and_catches_up(spark, small, scratch, monkeypatch, caplog):
    landing, lake = Landing(spark, small), Lake(spark, f"{scratch}/lake")
    first = sync.sync_all(spark, landing, lake, "2024-02-01 12:00:00", [SECTIONS]).first()
    assert (first["mode"], first["status"]) == ("snapshot", "ok")

    def broken(*_):
        raise OSError("made-up fault")

    with monkeypatch.context() as patch, caplog.at_level(logging.ERROR):
        patch.setattr(Landing, "changes", broken)
        failed = sync.sync_all(spark, landing, lake, "2024-03-01 12:00:00", [SECTIONS]).first()
    assert (failed["mode"], failed["status"], failed["changes_read"]) == ("incremental", "failed", 0)
    assert "made-up fault" in caplog.text
    again = sync.sync_all(spark, landing, lake, "2024-03-01 12:00:00", [SECTIONS]).first()
    assert (again["since"], again["status"]) == (failed["since"], "ok")
    assert again["changes_read"] > 0


def test_history_orders_versions_by_change_time(spark):
    base = spark.createDataFrame([(1, "a", "2024-01-01"), (2, "x", None)], "key_id long, v string, ts string")
    changes = spark.createDataFrame(
        [(1, "late", "2024-01-03", "U", "b2", 1), (1, "b", "2024-01-02", "U", "b3", 1), (1, "tie", "2024-01-01", "U", "b1", 1), (1, None, "2024-01-05", "D", "b4", 1), (3, "n", "2024-01-01", "U", "b1", 2)],
        "key_id long, v string, ts string, meta_action string, batch string, line long",
    )
    dated = [t.withColumn("meta_ts", F.col("ts").cast("timestamp")).drop("ts") for t in (base, changes)]
    rows = mg.history(*dated).select("key_id", "version", F.day("valid_from"), F.day("valid_to"), "v", "meta_action").collect()
    assert sorted(map(tuple, rows)) == [
        (1, 1, 1, 2, "tie", "U"), (1, 2, 2, 3, "b", "U"), (1, 3, 3, 5, "late", "U"), (1, 4, 5, None, None, "D"), (3, 1, 1, None, "n", "U")
    ]


def test_history_shuffles_rows_once_unless_a_record_is_large(spark, monkeypatch):
    rng, rows = random.Random(5), []
    for n in range(400):
        key = 1 if n % 2 else rng.choice([None, *range(2, 30)])
        rows.append((key, f"v{n}", rng.choice([None, *range(200)]), "U", f"b{n % 7}", n))
    rows += rows[:40]  # a batch that landed twice
    changes = spark.createDataFrame(rows, "key_id long, v string, at long, meta_action string, batch string, line long")
    changes = changes.withColumn("meta_ts", F.timestamp_seconds("at")).drop("at")
    base = changes.where("line % 50 = 0").select("key_id", F.lit("exported").alias("v"), "meta_ts", F.lit("f").alias("export_file"), "line")
    best = {}
    for key, v, at, _, batch, line in rows:
        if at is not None:
            best[key, at] = max(best.get((key, at), ("",)), (batch, line, v))
    expected = set()
    for key in {key for key, _ in best}:
        times = sorted(at for k, at in best if k == key)
        expected |= {(key, n, at, to, best[key, at][2]) for n, (at, to) in enumerate(zip(times, [*times[1:], None]), 1)}

    def found(history):
        got = history.select("key_id", "version", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "v").collect()
        assert len(got) == len(expected)
        return {tuple(r) for r in got}

    once = mg.history(base, changes)
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found(once) == expected
    monkeypatch.setattr(ordered, "SMALL_GROUP", 50)
    assert found(mg.history(base, changes)) == expected


def test_batches_have_the_schema_fetched_last_before_them(spark):
    schemas = spark.sql("select * from values (1L, 't', 1L, timestamp'2024-01-02'), (2L, 't', 2L, timestamp'2024-02-02') as s(schema_id, table_name, version, fetched_at)")
    batches = spark.sql("select * from values ('t', 'a', timestamp'2024-01-01'), ('t', 'b', timestamp'2024-01-09'), ('t', 'c', timestamp'2024-02-02'), ('u', 'd', timestamp'2024-02-02') as b(table_name, batch, landed_at)")
    found = {r["batch"]: r["version"] for r in sch.schemas_of_batches(batches, schemas).collect()}
    assert found == {"a": 1, "b": 1, "c": 2, "d": None}


@pytest.mark.parametrize("cell, kind", [("12\n", "bigint"), ("2024-01-02 03:04:05.678000+05:30", "timestamp"), ("1.5\n", "double")])
def test_malformed_cells_are_flagged(spark, cell, kind):
    value, bad = sch.typed_cell(F.lit(cell), kind)
    assert tuple(spark.range(1).select(value, bad).first()) == (None, True)
