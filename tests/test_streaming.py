import datetime as dt
import glob
import json
import os
from dataclasses import replace

from termlake.operators import merge as mg
from termlake.operators.schema import apply_schema, columns_of
from termlake.sources.lake import Lake
from termlake.streaming import feeds

SCHEMA = json.dumps({"properties": {"value": {"properties": {"name": {"type": "string"}, "n": {"type": "integer"}}}}})
RAW = "key_id bigint, value_name string, value_n string, meta_ts string, meta_action string, batch string, line bigint"
SNAP = "key_id bigint, value_name string, value_n string, meta_ts string, export_file string, line bigint"


def ts(day):
    return f"2024-01-{day:02d}T00:00:00.000Z"


BATCHES = {
    "20240102T000000Z-001-00001": [(1, "a2", "2", ts(2), "U", 1), (2, None, "\\N", ts(2), "D", 2)],
    "20240103T000000Z-001-00002": [(1, "a-old", "0", ts(1), "U", 1), (3, "c", "3", "\\N", "U", 2)],
    "20240104T000000Z-001-00003": [(3, "c2", "4", ts(4), "U", 1), (2, "b-back", "5", ts(4), "U", 2)],
}


def land(spark, folder, names):
    for name in names:
        rows = [(k, v, n, t, a, name, line) for k, v, n, t, a, line in BATCHES[name]]
        spark.createDataFrame(rows, RAW).coalesce(1).write.parquet(f"{folder}/{name}")


def test_stream_equals_batch_merge_across_restart_and_redelivery(spark, scratch):
    columns = columns_of(SCHEMA)
    snapshot = spark.createDataFrame(
        [(1, "a", "1", ts(1), "f1", 1), (1, "a-dup", "1", ts(1), "f1", 2), (2, "b", "2", ts(1), "f1", 3)], SNAP
    )
    base = apply_schema(snapshot, columns, keep=("export_file", "line"))
    lake = Lake(spark, f"{scratch}/lake")
    applier = feeds.ChangeApplier(lake, "t", columns, base, "2024SPRING")
    names = sorted(BATCHES)
    raw_schema = spark.createDataFrame([], RAW).schema

    def run():
        stream = feeds.read_change_stream(spark, f"{scratch}/landing", raw_schema, files_per_trigger=1)
        feeds.apply_change_stream(stream, applier, f"{scratch}/checkpoint").awaitTermination()

    land(spark, f"{scratch}/landing/w1", names[:1])
    run()
    land(spark, f"{scratch}/landing/w2", names[1:])
    land(spark, f"{scratch}/landing/again", names[1:2])  # a batch landed twice
    run()

    record = [c.name for c in columns] + ["meta_action"]
    streamed = feeds.current_of(lake, "t", record)
    all_raw = spark.createDataFrame(
        [(k, v, n, t, a, name, line) for name in names for k, v, n, t, a, line in BATCHES[name]], RAW
    )
    changes = apply_schema(all_raw, columns, keep=("batch", "line"), with_action=True)
    batch = mg.merge_changes(base, changes).select(*record)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    got = {r["key_id"]: r["value_name"] for r in streamed.collect()}
    assert got == {1: "a2", 2: "b-back", 3: "c"}
    # Each applied micro-batch published a copy and logged it, archive included.
    assert lake.cursors().count() >= 2
    assert lake.read_archive("t", "2024SPRING").count() == 3


def test_a_trigger_writes_its_own_rows_and_compaction_changes_none(spark, scratch):
    columns, names = columns_of(SCHEMA), sorted(BATCHES)
    snapshot = spark.createDataFrame([(i, "a", "1", ts(1), "f1", i) for i in range(1, 500)], SNAP)
    base = apply_schema(snapshot, columns, keep=("export_file", "line"))
    lake = Lake(spark, f"{scratch}/lake")
    applier = feeds.ChangeApplier(lake, "t", columns, base, "2024SPRING", compact_after=3, expire=True)
    batches = [
        spark.createDataFrame([(k, v, n, t, a, name, line) for k, v, n, t, a, line in BATCHES[name]], RAW) for name in names
    ]
    record = [c.name for c in columns] + ["meta_action"]
    applier(batches[0], 0)
    applier(batches[1], 1)
    layered = lake.latest("t", "current")
    assert len(layered.layers) == 2
    assert spark.read.parquet(layered.newest_path).count() == len(BATCHES[names[1]])
    before = sorted(map(tuple, feeds.current_of(lake, "t", record).collect()), key=repr)
    applier(batches[1], 1)  # delivered again; the third layer leads to a compaction
    whole = lake.latest("t", "current")
    assert whole.layers == () and whole.path != layered.path
    assert sorted(map(tuple, feeds.current_of(lake, "t", record).collect()), key=repr) == before
    assert len(before) == 499 == lake.read_archive("t", "2024SPRING").count()
    assert not any(os.path.exists(path) for path in (layered.path, *layered.layers))
    applier(batches[2], 2)
    assert feeds.current_of(lake, "t", record).where("value_name = 'c2'").count() == 0  # older than a null time
    assert feeds.current_of(lake, "t", record).where("value_name = 'b-back'").count() == 1


def test_a_trigger_of_many_batches_publishes_a_copy_after_each(spark, scratch):
    columns, names = columns_of(SCHEMA), sorted(BATCHES)
    base = apply_schema(spark.createDataFrame([(1, "a", "1", ts(1), "f1", 1)], SNAP), columns, keep=("export_file", "line"))
    lake = Lake(spark, f"{scratch}/lake")
    rows = [(k, v, n, t, a, name, line) for name in names for k, v, n, t, a, line in BATCHES[name]]
    feeds.ChangeApplier(lake, "t", columns, base, "2024SPRING")(spark.createDataFrame(rows, RAW), 0)
    newest = lake.latest("t", "current")
    assert newest.through is None
    logged = lake.manifest().where("size(layers) > 0").select("kind", "through").collect()
    assert sorted(map(tuple, logged), key=repr) == sorted([(k, b) for k in ("archive", "current") for b in (*names[:-1], None)], key=repr)
    assert lake.cursors().where("table_name = 't'").count() == len(names)
    record = [c.name for c in columns] + ["meta_action"]
    for done, name in enumerate(names, start=1):
        changes = apply_schema(spark.createDataFrame([r for r in rows if r[5] <= name], RAW), columns, keep=("batch", "line"), with_action=True)
        copy = newest if done == len(names) else replace(newest, through=name)
        held = lake.read(copy).select(*record).collect()
        assert sorted(map(tuple, held)) == sorted(map(tuple, mg.merge_changes(base, changes).select(*record).collect()))


def test_a_trigger_takes_waiting_files_by_their_size(spark, scratch):
    rows = spark.range(150).selectExpr("id AS key_id", "CAST(id AS string) AS batch")
    rows.repartitionByRange(150, "key_id").write.parquet(f"{scratch}/landing")
    assert len(glob.glob(f"{scratch}/landing/*.parquet")) > 100

    def triggers(name, **limit):
        stream = feeds.read_change_stream(spark, f"{scratch}/landing", rows.schema, **limit)
        writer = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/{name}-checkpoint")
        writer.trigger(availableNow=True).start(f"{scratch}/{name}").awaitTermination()
        assert sorted(r["key_id"] for r in spark.read.parquet(f"{scratch}/{name}").collect()) == list(range(150))
        return len(glob.glob(f"{scratch}/{name}-checkpoint/commits/[0-9]*"))

    size = sum(map(os.path.getsize, glob.glob(f"{scratch}/landing/*.parquet")))
    assert triggers("all") == 1
    assert 3 <= triggers("thirds", bytes_per_trigger=size // 3) <= 5


def test_an_older_terms_archive_outlives_expired_copies(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    for run, term in enumerate(["2023FALL", "2023FALL", "2024SPRING", "2024SPRING"]):
        copy = lake.write_current(spark.createDataFrame([(run, term)], "key_id long, v string"), "t", run)
        lake.archive_published(copy, "t", term, run)
    gone = lake.expire()
    assert [os.path.basename(path) for path in gone] == ["0", "2"]
    assert sorted(r["key_id"] for r in lake.read_archive("t").collect()) == [1, 3]
    assert lake.expire() == []


def test_audit_stream_equals_batch_audit(spark, scratch):
    from termlake.operators import audit as au
    from termlake.sources.landing import change_events

    names = sorted(BATCHES)
    raw_schema = spark.createDataFrame([], RAW).schema
    updater = feeds.AuditUpdater(f"{scratch}/audit")

    def run():
        stream = feeds.read_change_stream(spark, f"{scratch}/landing", raw_schema, files_per_trigger=1)
        feeds.audit_stream({"t": stream}, updater, f"{scratch}/checkpoint").awaitTermination()

    # The later batches arrive first: the earlier one changes their late-row counts.
    land(spark, f"{scratch}/landing/w1", names[1:])
    run()
    land(spark, f"{scratch}/landing/w2", names[:1])
    run()
    all_raw = spark.createDataFrame(
        [(k, v, n, t, a, name, line) for name in names for k, v, n, t, a, line in BATCHES[name]], RAW
    )
    expected = au.batch_audit(change_events(all_raw, "t"))
    got = feeds.published_audit(spark, updater)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))
    assert dt is not None


def test_audit_log_has_one_folder_for_a_days_batches(spark, scratch):
    from termlake.operators import audit as au
    from termlake.sources.landing import change_events

    names = [f"20240102T{hour:02d}0000Z-001-{hour:05d}" for hour in range(12)]
    rows = [(k, "a", "1", ts(1), "U", name, k) for name in names for k in range(3)]
    updater = feeds.AuditUpdater(f"{scratch}/audit")
    late = change_events(spark.createDataFrame(rows[18:], RAW), "t")
    early = change_events(spark.createDataFrame(rows[:18], RAW), "t")
    for epoch, events in enumerate([late, early, early]):
        updater(events, min(epoch, 1))  # the last one is delivered again
    folders = {os.path.relpath(path, updater.events_path) for path, _, files in os.walk(updater.events_path) if any(f.endswith(".parquet") for f in files)}
    assert folders == {"day=2024-01-02/epoch=0", "day=2024-01-02/epoch=1"}
    got, expected = feeds.published_audit(spark, updater), au.batch_audit(late.union(early))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))
