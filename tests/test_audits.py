import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from termlake.operators import audit
from termlake.operators import merge as mg
from termlake.operators import ordered
from termlake.plans import jobs
from termlake.sources.landing import Landing


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_changed_keys_per_day_within_tolerance(spark, root):
    got = {(r["table_name"], r["day"]): (r["keys"], r["rows"]) for r in jobs.changed_keys_per_day_approx(spark, root).collect()}
    events = Landing(spark, root).all_change_events().where(F.col("meta_ts").isNotNull())
    exact = events.groupBy("table_name", F.to_date(F.col("meta_ts")).alias("day")).agg(
        F.count_distinct("key_id").alias("keys"), F.count(F.lit(1)).alias("rows")
    )
    exact = {(r["table_name"], r["day"]): (r["keys"], r["rows"]) for r in exact.collect()}
    assert set(got) == set(exact)
    for k, (keys, rows) in exact.items():
        assert got[k][1] == rows
        assert abs(got[k][0] - keys) <= 0.1 * keys


def test_change_count_quantiles_within_rank_tolerance(spark, root):
    events = Landing(spark, root).all_change_events()
    counts = events.groupBy("table_name", "key_id").count().collect()
    per_table = {}
    for r in counts:
        per_table.setdefault(r["table_name"], []).append(r["count"])
    for r in jobs.change_count_quantiles(spark, root).collect():
        values = sorted(per_table[r["table_name"]])
        n = len(values)
        assert r["keys"] == n and r["max_rows"] == values[-1]
        target = r["q"] * n
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks, "the value is one of the per-key counts"
        # Some rank of the value lies within 1% of the number of keys from q * n.
        assert min(abs(rank - target) for rank in ranks) <= max(0.01 * n, 1)


def test_replay_matches_merging_batch_by_batch(spark, root):
    landing = Landing(spark, root)
    table = "course_sections"
    cols = [c.name for c in landing.columns(table)] + ["meta_action"]
    state = mg.merge_changes(landing.snapshot(table), landing.changes(table).limit(0), skip_empty=False, keep_landing=True)
    changes = landing.changes(table)
    batches = sorted(r["batch"] for r in changes.select("batch").distinct().collect())
    expected = {}
    for b in batches:
        rows = changes.where(F.col("batch") == b)
        state = mg.merge_changes(state, rows, skip_empty=False, keep_landing=True).cache()
        expected[b] = (
            rows.count(),
            state.count(),
            state.where(F.col("batch") == b).count(),
            mg.live_rows(state).count(),
        )
    got = {r["batch"]: (r["rows_in"], r["keys_after"], r["keys_changed"], r["live_after"]) for r in jobs.replay_change_batches(spark, root).collect()}
    assert got == expected
    final = state.select(*cols)
    merged = jobs.merge_sections(spark, root)
    assert final.exceptAll(merged).count() == 0 and merged.exceptAll(final).count() == 0


def test_batch_audit_spreads_distinct_values_by_their_number(spark, monkeypatch):
    names = ["20240102T000000Z-001-00001", "20240103T000000Z-001-00002"]
    rows = [("t", n % 7 or None, names[n % 2], n % 50, dt.datetime(2024, 1, 1 + n % 3), "x", n % 5 == 0) for n in range(400)]
    events = spark.createDataFrame(rows, "table_name string, key_id long, batch string, line long, meta_ts timestamp, ts_cell string, is_delete boolean")
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 10)
    found = audit.batch_audit(events)
    assert found._jdf.queryExecution().executedPlan().toString().count(", 41), REPARTITION_BY_NUM") >= 2
    counts = ("rows", "distinct_rows", "keys", "deletes", "null_ts", "late_rows")
    got = {r["batch"]: tuple(r[c] for c in counts) for r in found.collect()}
    late = sum(r[4] < dt.datetime(2024, 1, 2) for r in rows if r[2] == names[1])
    assert got == {names[0]: (200, 25, 6, 40, 0, 0), names[1]: (200, 25, 6, 40, 0, late)}


def test_late_changes_shuffle_rows_once_unless_a_record_is_large(spark, monkeypatch):
    rng = random.Random(3)
    changes = [("t", 1 if n % 2 else rng.choice([None, *range(2, 30)]), f"b{n % 5}", n, rng.choice([None, *range(99)])) for n in range(400)]
    exported = [("t", key, rng.choice([None, *range(99)])) for key in [None, *range(25)] * 2]
    expected = set()
    for table, key, batch, line, at in changes:
        earlier = [a for _, k, a in exported if k == key] + [a for _, k, b, n, a in changes if k == key and (b, n) < (batch, line)]
        newer = max((a for a in earlier if a is not None), default=-1)
        if at is not None and at < newer:
            expected.add((table, key, batch, line, at, newer))

    def found(events):
        rows = events.select("table_name", "key_id", "batch", "line", F.unix_seconds("meta_ts"), F.unix_seconds("newer_ts")).collect()
        assert len(rows) == len(expected)
        return {tuple(r) for r in rows}

    landed = spark.createDataFrame(changes + changes[:90], "table_name string, key_id long, batch string, line long, at long")
    snapshot = spark.createDataFrame(exported, "table_name string, key_id long, at long")
    events = [d.withColumn("meta_ts", F.timestamp_seconds("at")) for d in (landed, snapshot)]
    once = audit.late_changes(*events)
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert found(once) == expected
    monkeypatch.setattr(ordered, "SMALL_GROUP", 50)
    assert found(audit.late_changes(*events)) == expected
