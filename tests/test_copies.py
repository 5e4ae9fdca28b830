"""Published copies: their history against merging run by run, and comparisons."""

import pytest
from pyspark.sql import functions as F

from termlake.functions.zones import landed_at
from termlake.operators import merge as mg
from termlake.operators.compare import record_differences
from termlake.plans import copies, sync
from termlake.sources.landing import Landing, TABLE_NAMES


@pytest.fixture()
def odd(data_dir):
    return f"{data_dir}/odd"


def test_history_equals_merging_run_by_run(spark, odd):
    landing, found = Landing(spark, odd), {}
    report = copies.archive_history(spark, odd).collect()
    assert len(report) == landing.cursors().distinct().count()
    for r in report:
        if r["term_tag"] != "2024SPRING":
            assert (r["changes_read"], r["rows_held"], r["rows_deleted"], r["newest_ts"]) == (None,) * 4
        else:
            found.setdefault(r["table_name"], []).append(r)
    assert set(found) <= set(TABLE_NAMES) and found
    for table, runs in found.items():
        runs.sort(key=lambda r: (r["last_seen"], r["run_id"], r["current_path"]))
        copy, changes = landing.snapshot(table).cache(), landing.changes(table).cache()
        expected = []
        for n, run in enumerate(runs[:4]):
            read = 0
            if n:
                new = sync.select_changes(changes, runs[n - 1]["last_seen"], run["last_seen"])
                read = new.count()
                if read:
                    copy = mg.merge_changes(copy, new, keep_landing=True).checkpoint()
            deleted = F.count_if(F.col("meta_action") == "D") if "meta_action" in copy.columns else F.lit(0)
            expected.append((read, *copy.agg(F.count(F.lit(1)), deleted, F.max("meta_ts")).first()))
        assert [tuple(r)[5:] for r in runs[:4]] == expected, table


def test_differences_of_two_copies_written_by_hand(spark):
    schema = "key_id long, meta_ts string, meta_action string, value_a string, value_at string"
    left = [
        (1, "2024-01-01", None, "same", "2024-01-01 00:00:00.123456"), (2, None, "U", "old", None), (3, "2024-01-03", "U", "gone", None),
        (4, "2024-01-04", "D", None, None), (None, "2024-01-05", "U", "no key", None),
    ]
    right = [
        (1, "2024-02-01", "U", "same", "2024-01-01 00:00:00.123"), (2, "2024-02-02", "U", "Old", "2024-01-01"), (4, "2024-02-04", "U", "back", None),
        (5, "2024-02-05", "D", "never seen", None), (None, "2024-02-06", "U", "no key", None),
    ]
    times = {c: F.col(c).cast("timestamp") for c in ("meta_ts", "value_at")}
    one, other = (spark.createDataFrame(rows, schema).withColumns(times) for rows in (left, right))
    found = record_differences(one, other, ["value_a", "value_at", "value_gained"])
    rows = [(r["key_id"], r["side"], r["columns"], r["left_ts"] and r["left_ts"].day, r["right_ts"] and r["right_ts"].day) for r in found.collect()]
    assert sorted(rows) == [
        (2, "different", ["value_a", "value_at"], None, 2), (3, "left_only", None, 3, None), (4, "right_only", None, None, 4)
    ]
    gained = other.withColumn("value_gained", F.lit("x"))
    assert record_differences(other, gained, ["value_gained"]).select("columns").distinct().collect() == [(["value_gained"],)]


def test_drift_lists_each_disagreement_once(spark, odd):
    drift = copies.snapshot_drift(spark, odd).cache()
    assert drift.count() == drift.select("table_name", "key_id").distinct().count() > 0
    assert drift.where("problem = 'missing' and maintained_ts is not null or problem = 'extra' and export_ts is not null").count() == 0
    assert drift.where("(problem = 'different') != (columns is not null)").count() == 0
    # A column that the schema gained mid-term is missing from versions exported before.
    assert drift.where("table_name = 'users' and array_contains(columns, 'value_pronouns')").count() > 0


def test_the_archive_freezes_at_term_end(spark, odd):
    later = copies.current_vs_archive(spark, odd)
    assert later.count() > 0
    assert copies.current_vs_archive(spark, odd, "2024-05-15 12:00:00").count() == 0
    sooner = copies.current_vs_archive(spark, odd, "2024-06-01 12:00:00")
    archived = {r["key_id"]: r["archive_ts"] for r in sooner.collect() if r["difference"] != "current_only"}
    again = {r["key_id"]: r["archive_ts"] for r in later.collect() if r["difference"] != "current_only"}
    shared = archived.keys() & again.keys()
    assert shared and all(archived[k] == again[k] for k in shared)


def test_missed_changes_are_those_the_runs_never_read(spark, odd):
    landing = Landing(spark, odd)
    found = copies.repair_missed_changes(spark, odd).cache()
    assert found.count() == found.select("table_name", "key_id").distinct().count() > 0
    table = "users"
    times = copies.run_times(landing, "2024SPRING").where(F.col("table_name") == table).first()["seen"]
    snapshot, changes = landing.snapshot(table), landing.changes(table).cache()
    held = snapshot
    for since, until in zip(times, times[1:]):
        held = mg.merge_changes(held, sync.select_changes(changes, since, until), keep_landing=True).checkpoint()
    every = changes.where(landed_at(F.col("batch")) <= F.lit(times[-1]))
    one, whole = mg.merge_changes(held, changes.limit(0), skip_empty=False), mg.merge_changes(snapshot, every, skip_empty=False)
    names = one.columns
    differing = whole.select(names).exceptAll(one.select(names)).select("key_id")
    assert sorted(differing.collect()) == sorted(found.where(F.col("table_name") == table).select("key_id").collect())
