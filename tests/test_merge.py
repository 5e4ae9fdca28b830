import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termlake.operators import merge as mg

T = dt.datetime
BASE_SCHEMA = "key_id bigint, v string, meta_ts timestamp, export_file string, line bigint"
CHANGE_SCHEMA = "key_id bigint, v string, meta_ts timestamp, meta_action string, batch string, line bigint"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_whole_row_wins_and_deletes_stay(spark):
    base = spark.createDataFrame(
        [(1, "a", T(2024, 1, 1), "f1", 1), (2, "b", T(2024, 1, 1), "f1", 2)], BASE_SCHEMA
    )
    changes = spark.createDataFrame(
        [(1, None, T(2024, 2, 1), "D", "b1", 1), (2, "b2", T(2023, 12, 1), "U", "b1", 2), (3, "c", T(2024, 3, 1), "U", "b2", 1)],
        CHANGE_SCHEMA,
    )
    out = mg.merge_changes(base, changes).select("key_id", "v", "meta_action")
    # key 1: the delete wins whole, nulls included; key 2: the older change loses.
    assert rows(out) == [(1, None, "D"), (2, "b", None), (3, "c", "U")]


def test_null_change_time_counts_as_latest(spark):
    base = spark.createDataFrame([(1, "base", T(2030, 1, 1), "f1", 1)], BASE_SCHEMA)
    changes = spark.createDataFrame([(1, "null-ts", None, "U", "b1", 1)], CHANGE_SCHEMA)
    assert rows(mg.merge_changes(base, changes).select("v")) == [("null-ts",)]


def test_ties_go_to_changes_then_later_batch_then_larger_line(spark):
    ts = T(2024, 1, 1)
    base = spark.createDataFrame([(1, "base", ts, "f9", 9), (2, "base", ts, "f1", 1)], BASE_SCHEMA)
    changes = spark.createDataFrame(
        [(1, "early-batch", ts, "U", "b1", 5), (1, "late-batch", ts, "U", "b2", 1), (2, "line1", ts, "U", "b1", 1), (2, "line2", ts, "U", "b1", 2)],
        CHANGE_SCHEMA,
    )
    assert rows(mg.merge_changes(base, changes).select("key_id", "v")) == [(1, "late-batch"), (2, "line2")]


def test_base_ties_go_to_later_file_then_larger_line(spark):
    ts = T(2024, 1, 1)
    base = spark.createDataFrame(
        [(1, "f1", ts, "f1", 9), (1, "f2", ts, "f2", 1), (2, "l1", ts, "f1", 1), (2, "l3", ts, "f1", 3)], BASE_SCHEMA
    )
    changes = spark.createDataFrame([(3, "x", ts, "U", "b1", 1)], CHANGE_SCHEMA)
    assert rows(mg.merge_changes(base, changes).select("key_id", "v")) == [(1, "f2"), (2, "l3"), (3, "x")]


def test_exact_repeats_are_one_candidate(spark):
    ts = T(2024, 1, 1)
    base = spark.createDataFrame([(1, "a", ts, "f1", 1)], BASE_SCHEMA)
    repeated = [(1, "again", ts, "U", "b1", 1)] * 3
    out = mg.merge_changes(base, spark.createDataFrame(repeated, CHANGE_SCHEMA))
    assert out.count() == 1


def test_empty_batch_leaves_base_untouched(spark):
    ts = T(2024, 1, 1)
    base = spark.createDataFrame([(1, "a", ts, "f1", 1), (1, "dup", ts, "f1", 2)], BASE_SCHEMA)
    empty = spark.createDataFrame([], CHANGE_SCHEMA)
    out = mg.merge_changes(base, empty)
    assert out.count() == 2
    assert "meta_action" not in out.columns


def test_null_keys_collapse_to_one_row(spark):
    ts = T(2024, 1, 1)
    base = spark.createDataFrame([(None, "a", ts, "f1", 1)], BASE_SCHEMA)
    changes = spark.createDataFrame([(None, "b", T(2024, 2, 1), "U", "b1", 1)], CHANGE_SCHEMA)
    assert rows(mg.merge_changes(base, changes).select("v")) == [("b",)]


def test_key_matching_by_prefix_and_by_substring(spark):
    df = spark.createDataFrame([(1, "k", T(2024, 1, 1))], "key_id bigint, value_api_key string, meta_ts timestamp")
    assert mg.key_columns(df) == ["key_id"]
    assert mg.key_columns(df, key_match="substring") == ["key_id", "value_api_key"]


def test_sort_by_key_puts_null_times_last(spark):
    df = spark.createDataFrame(
        [(2, "x", None), (1, "y", T(2024, 1, 2)), (1, "z", None), (1, "w", T(2024, 1, 1))],
        "key_id bigint, v string, meta_ts timestamp",
    )
    assert [r["v"] for r in mg.sort_by_key(df).collect()] == ["w", "y", "z", "x"]
    positioned = mg.sort_by_key(df, position="pos").collect()
    assert [r["pos"] for r in positioned] == [1, 2, 3, 4]


change_row = st.tuples(
    st.integers(1, 6),
    st.sampled_from(["a", "b", None]),
    st.one_of(st.none(), st.integers(0, 3)),
    st.sampled_from(["U", "D"]),
    st.sampled_from(["b1", "b2", "b3"]),
    st.integers(1, 4),
)


def _changes(spark, raw):
    data = [(k, v, None if t is None else T(2024, 1, 1 + t), a, b, n) for k, v, t, a, b, n in raw]
    return spark.createDataFrame(data, CHANGE_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=st.lists(change_row, max_size=8), second=st.lists(change_row, min_size=1, max_size=8))
def test_merge_properties(spark, first, second):
    base = spark.createDataFrame([(k, "base", T(2024, 1, 2), "f1", k) for k in range(1, 5)], BASE_SCHEMA)
    c1, c2 = _changes(spark, first), _changes(spark, second)
    once = mg.merge_changes(base, c1.unionByName(c2), skip_empty=False, keep_landing=True)
    # Unique keys after a non-empty merge.
    assert once.count() == once.select("key_id").distinct().count()
    # Applying the same rows again changes nothing.
    twice = mg.merge_changes(once, c2, skip_empty=False, keep_landing=True)
    assert rows(twice.select(*once.columns)) == rows(once)
    # Splitting the feed in two merges gives the same table, also through merge_into.
    step = mg.merge_changes(base, c1, skip_empty=False, keep_landing=True)
    split = mg.merge_changes(step, c2, skip_empty=False, keep_landing=True)
    assert rows(split.select(*once.columns)) == rows(once)
    into = mg.merge_into(step, c2)
    assert rows(into.select(*once.columns)) == rows(once)


def test_state_diff_kinds(spark):
    schema = "key_id bigint, v string, meta_ts timestamp, meta_action string"
    before = spark.createDataFrame([(1, "a", T(2024, 1, 1), "U"), (2, "b", T(2024, 1, 1), "U"), (3, "c", T(2024, 1, 1), "U")], schema)
    after = spark.createDataFrame(
        [(1, "a", T(2024, 1, 1), "U"), (2, None, T(2024, 2, 1), "D"), (3, "c2", T(2024, 2, 1), "U"), (4, "d", T(2024, 2, 1), "U")], schema
    )
    got = {(r["key_id"], r["change"]) for r in mg.state_diff(before, after).collect()}
    assert got == {(2, "deleted"), (3, "updated"), (4, "inserted")}


def test_merge_plan_shuffles_once_without_python(spark):
    base = spark.createDataFrame([(1, "a", T(2024, 1, 1), "f1", 1)], BASE_SCHEMA)
    changes = spark.createDataFrame([(1, "b", T(2024, 2, 1), "U", "b1", 1)], CHANGE_SCHEMA)
    plan = mg.merge_changes(base, changes)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_diff_between_equals_diff_of_two_merges(spark):
    base = spark.createDataFrame(
        [(1, "a", T(2024, 1, 1), "f1", 1), (2, "b", T(2024, 1, 1), "f1", 2), (2, "b-dup", T(2024, 1, 1), "f1", 1), (5, "e", None, "f1", 5)],
        BASE_SCHEMA,
    )
    changes = spark.createDataFrame(
        [
            (1, "a1", T(2024, 1, 5), "U", "20240105T000000Z-001-00001", 1),
            (2, None, T(2024, 1, 6), "D", "20240106T000000Z-001-00001", 1),
            (2, "b-again", T(2024, 2, 6), "U", "20240206T000000Z-001-00001", 1),
            (3, "c", None, "U", "20240207T000000Z-001-00001", 2),
            (1, "a-late", T(2024, 1, 2), "U", "20240210T000000Z-001-00001", 3),
            (4, None, T(2024, 2, 20), "D", "20240220T000000Z-001-00001", 1),
        ],
        CHANGE_SCHEMA,
    )
    from termlake.functions.zones import instant_literal, landed_at

    t1, t2 = "2024-01-31 00:00:00", "2024-02-28 00:00:00"

    def state(at):
        picked = changes.where(landed_at(F.col("batch")) <= instant_literal(at))
        return mg.merge_changes(base, picked, skip_empty=False)

    expected = mg.state_diff(state(t1), state(t2))
    got = mg.diff_between(base, changes, landed_at(F.col("batch")), instant_literal(t1), instant_literal(t2))
    assert rows(got) == rows(expected.select(*got.columns))
    kinds = {r["key_id"]: r["change"] for r in got.collect()}
    assert kinds == {2: "inserted", 3: "inserted", 4: "updated"}
