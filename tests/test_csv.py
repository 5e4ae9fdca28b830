import pathlib

import pytest
from pyspark.sql import functions as F

from termlake.operators.schema import ColumnSpec
from termlake.plans import exports
from termlake.sources import csv_files
from termlake.sources.lake import Lake
from termlake.sources.landing import Landing

# Texts made up for the test: the awkward cases of a CSV export.
ODD_TEXTS = [
    'a "quoted" word, and a comma',
    "two\nlines\r\nand a CR",
    "  outer spaces  ",
    "back\\slash \\N inside",
    "Ünïcödé ✓ 中文 кириллица é",
    "",
    "NA",
    None,
]
COLUMNS = [ColumnSpec("id", "integer", "bigint"), ColumnSpec("text", "string", "string"), ColumnSpec("flag", "boolean", "boolean")]


def test_text_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame([(i, t, i % 2 == 0) for i, t in enumerate(ODD_TEXTS)], "id bigint, text string, flag boolean")
    path = csv_files.write_csv(df.repartition(3), f"{scratch}/out")
    back = {r["id"]: r for r in csv_files.read_typed_csv(spark, path, COLUMNS).collect()}
    assert len(back) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        expected = None if text in ("", "NA") else text
        assert back[i]["text"] == expected
        assert back[i]["flag"] == (i % 2 == 0)


def test_booleans_are_written_title_case(spark, scratch):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id bigint, flag boolean")
    path = csv_files.write_csv(df, f"{scratch}/b")
    back = {r["id"]: r["flag"] for r in csv_files.read_csv_text(spark, path, ["id", "flag"]).collect()}
    assert back == {"1": "True", "2": "False", "3": None}


def test_reordered_header_binds_by_name(spark, scratch):
    first = spark.createDataFrame([(1, "one", True)], "id bigint, text string, flag boolean")
    second = spark.createDataFrame([(False, "two", 2)], "flag boolean, text string, id bigint")
    csv_files.write_csv(first, f"{scratch}/mixed/a")
    csv_files.write_csv(second, f"{scratch}/mixed/b")
    back = csv_files.read_typed_csv(spark, f"{scratch}/mixed/*", COLUMNS).orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, "one", True), (2, "two", False)]


def test_timestamps_keep_their_instant(spark, scratch):
    df = spark.createDataFrame([(1,)], "id bigint").select("id", F.to_timestamp(F.lit("2024-01-02 03:04:05.678901")).alias("ts"))
    path = csv_files.write_csv(df, f"{scratch}/t")
    cols = [ColumnSpec("id", "integer", "bigint"), ColumnSpec("ts", "string/date-time", "timestamp")]
    text = csv_files.read_csv_text(spark, path, ["id", "ts"]).first()["ts"]
    assert text.endswith("Z") or "+" in text
    back = csv_files.read_typed_csv(spark, path, cols)
    assert back.select(F.unix_micros("ts")).first()[0] == df.select(F.unix_micros("ts")).first()[0]


def test_compressed_parts_are_read(spark, scratch):
    df = spark.createDataFrame([(i, t, i % 2 == 0) for i, t in enumerate(ODD_TEXTS)], "id bigint, text string, flag boolean")
    path = f"{scratch}/gz"
    csv_files.export_text(df.repartition(3)).write.options(**csv_files.WRITE_OPTIONS).option("compression", "gzip").csv(path)
    back = {r["id"]: r["text"] for r in csv_files.read_typed_csv(spark, path, COLUMNS).collect()}
    assert back == {i: (None if t in ("", "NA") else t) for i, t in enumerate(ODD_TEXTS)}


def test_the_last_column_of_a_wide_file_is_read(spark, scratch):
    wide = spark.createDataFrame([tuple(range(30))], ", ".join(f"c{i} long" for i in range(30)))
    path = csv_files.write_csv(wide, f"{scratch}/wide")
    assert csv_files.read_csv_by_name(spark, path, ["c29", "c3", "none"]).collect() == [("29", "3", None)]


def land(folder, files):
    for path, content in files:
        place = pathlib.Path(folder, path)
        place.parent.mkdir(parents=True, exist_ok=True)
        place.write_text(content, encoding="utf-8", newline="")


def test_export_files_merge_by_their_own_headers(spark, scratch):
    # Made-up export files: columns in other orders, quoted cells, a column that appears later.
    files = [
        ("t/snapshot/a.csv", 'key.id,value.name,meta.ts\n1,"a, ""b""\nc",2024-01-01T00:00:00.000Z\n2,two,\\N\n'),
        ("t/snapshot/b.csv", 'meta.action,key.id,value.name,meta.ts\nU,5,"a, ""b""\nc ",2024-01-01T00:00:00.000Z\n'),
        ("t/changes/b1/part-0.csv", "meta.action,meta.ts,key.id,value.name\nU,2024-01-01T00:00:00.000Z,1,new\nD,2024-02-01T00:00:00.000Z,2,\\N\n\\N,2023-02-01T00:00:00.000Z,4,four\n"),
        ("t/changes/b2/part-0.csv", "value.kind,meta.action,meta.ts,key.id\nk,U,2023-01-01 00:00:00.000000+00:00,3\nx,U,2023-01-01 00:00:00.000000+00:00,3\n"),
        ("t/changes/b3/part-0.csv", "key.id,meta.ts,meta.action\n"),
        ("other/snapshot/a.csv", "id\n9\n"),
        ("t/changes/b4/part-0.csv", ""),
    ]
    columns = (
        ColumnSpec("key_id", "integer", "bigint"),
        ColumnSpec("value_name", "string", "string"),
        ColumnSpec("value_kind", "string", "string"),
        ColumnSpec("meta_ts", "string/date-time", "timestamp"),
    )
    land(scratch, files)
    merged = exports.merged_exports(spark, scratch, "t", columns)
    rows = sorted(tuple(r) for r in merged.select("key_id", "value_name", "value_kind", "meta_action").collect())
    # A null token is no action, and a snapshot has none.
    assert rows == [
        (1, "new", None, "U"), (2, "two", None, None), (3, None, "x", "U"), (4, "four", None, None), (5, 'a, "b"\nc ', None, None)
    ]
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan
    with pytest.raises(Exception, match="has no column key_id"):
        exports.merged_exports(spark, scratch, "other", columns).collect()


def test_any_table_is_synced_from_its_files_over_a_term(spark, data_dir, scratch):
    # Made-up files of a table that the library doesn't know.
    def day(d):
        return f"2024-{d}T00:00:00.000Z"

    land(scratch, [
        ("accounts/snapshot/2024SPRING/a.csv", f"key.id,value.name,meta.ts\n1,one,{day('01-01')}\n1,copy,{day('01-01')}\n2,two,{day('01-01')}\n"),
        ("accounts/changes/20240105T000000Z-001-00001/a.csv", f"meta.ts,key.id,value.name,meta.action\n{day('01-02')},2,early,U\n"),
        ("accounts/changes/20240301T000000Z-001-00002/a.csv", f"meta.ts,key.id,meta.action,value.name\n{day('02-02')},1,D,\\N\n{day('01-01')},2,U,stale\n"),
        ("accounts/changes/20240601T000000Z-001-00003/a.csv", f"key.id,meta.ts,meta.action,value.name\n3,{day('05-30')},U,summer\n"),
    ])
    columns = [ColumnSpec("key_id", "integer", "bigint"), ColumnSpec("value_name", "string", "string"), ColumnSpec("meta_ts", "string/date-time", "timestamp")]
    landing = Landing(spark, f"{data_dir}/sf0.001")

    def after(*moments):
        lake = Lake(spark, f"{scratch}/lake-{len(moments)}-{moments[-1]}")
        ran = [exports.sync_export(landing, lake, scratch, f"2024-{m} 12:00:00", "accounts", columns) for m in moments]
        current = lake.read_current("accounts")
        return ran, current and sorted(map(tuple, current.select("key_id", "value_name", "meta_action").collect()), key=repr)

    assert after("01-10") == ([False], None)
    assert after("01-10", "02-01")[1] == [(1, "copy", None), (1, "one", None), (2, "two", None)]
    merged = [(1, None, "D"), (2, "early", "U")]
    assert after("02-01", "05-01") == ([True, True], merged)
    assert after("02-01", "02-10", "04-01", "04-02", "05-01", "05-20") == ([True] * 5 + [False], merged)
