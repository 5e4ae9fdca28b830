from termlake.sources.lake import Lake, new_run_id


def test_current_copies_are_new_folders(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    assert lake.read_current("t") is None
    one = spark.createDataFrame([(1, "a")], "key_id bigint, v string")
    p1 = lake.write_current(one, "t", new_run_id())
    p2 = lake.write_current(spark.createDataFrame([(2, "b")], "key_id bigint, v string"), "t", new_run_id())
    assert p1.path != p2.path and p1.rows == p2.rows == 1
    assert [r["key_id"] for r in lake.read_current("t").collect()] == [2]
    # The first copy is still readable as it was.
    assert [r["key_id"] for r in lake.read(p1).collect()] == [1]


def test_archive_refresh_leaves_other_terms(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    schema = "key_id bigint, v string"
    lake.archive(spark.createDataFrame([(1, "fall")], schema), "t", "2023FALL", new_run_id())
    lake.archive(spark.createDataFrame([(2, "spring")], schema), "t", "2024SPRING", new_run_id())
    assert not lake.archive(spark.createDataFrame([(3, "x")], schema), "t", "2024SPRING", new_run_id(), overwrite=False)
    lake.archive(spark.createDataFrame([], schema), "t", "2024SPRING", new_run_id(), overwrite=True)
    got = sorted((r["term_tag"], r["key_id"]) for r in lake.read_archive("t").collect())
    assert got == [("2023FALL", 1)]


def test_cursors_append(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    assert lake.cursors().count() == 0
    row = spark.createDataFrame(
        [(1, "t", "2024SPRING", None, "/x")],
        "run_id bigint, table_name string, term_tag string, last_seen timestamp, current_path string",
    )
    lake.append_cursors(row)
    lake.append_cursors(row)
    assert lake.cursors().count() == 2
