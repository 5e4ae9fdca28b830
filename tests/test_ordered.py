"""Ordered scans against a brute-force answer, with one group spread over many ranges."""

import random

import pytest
from pyspark.sql import functions as F

from termlake.operators import ordered
from termlake.operators.ordered import prior_max, previous_value, running_sum, running_sums, with_position

BOTH_WAYS = pytest.mark.parametrize("how", [{"partitions": 6}, {"spread": False}], ids=["ranges", "whole groups"])


def _rows():
    rng = random.Random(7)
    rows = []
    # Group "hot" holds most rows so that it spans several ranges; values include nulls.
    for i in range(400):
        rows.append(("hot", i, rng.choice([None, rng.randint(-50, 50)])))
    for g in ("a", "b", "c"):
        for i in range(rng.randint(1, 12)):
            rows.append((g, i, rng.choice([None, rng.randint(-50, 50)])))
    rows.append(("lone", 0, None))
    rng.shuffle(rows)
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "g string, o int, v int")


def _by_group(rows):
    groups = {}
    for g, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        groups.setdefault(g, []).append((o, v))
    return groups


@BOTH_WAYS
def test_prior_max_matches_brute_force(spark, how):
    got = {
        (r["g"], r["o"]): r["pm"]
        for r in prior_max(_frame(spark), ["g"], ["o"], "v", "pm", **how).collect()
    }
    want = {}
    for g, seq in _by_group(_rows()).items():
        best = None
        for o, v in seq:
            want[(g, o)] = best
            if v is not None:
                best = v if best is None else max(best, v)
    assert got == want


@BOTH_WAYS
def test_previous_value_matches_brute_force(spark, how):
    got = {
        (r["g"], r["o"]): r["pv"]
        for r in previous_value(_frame(spark), ["g"], ["o"], "v", "pv", **how).collect()
    }
    want = {}
    for g, seq in _by_group(_rows()).items():
        prev = None
        for o, v in seq:
            want[(g, o)] = prev
            prev = v
    assert got == want


@BOTH_WAYS
def test_previous_value_read_backwards_is_the_next(spark, how):
    got = previous_value(_frame(spark), ["g"], ["o"], "v", "nv", backwards=True, **how).collect()
    want = {}
    for g, seq in _by_group(_rows()).items():
        for (o, _), (_, following) in zip(seq, [*seq[1:], (None, None)]):
            want[(g, o)] = following
    assert {(r["g"], r["o"]): r["nv"] for r in got} == want


@BOTH_WAYS
def test_running_sum_matches_brute_force(spark, how):
    df = _frame(spark).withColumn("v", F.coalesce("v", F.lit(0)))
    got = {(r["g"], r["o"]): r["rs"] for r in running_sum(df, ["g"], ["o"], "v", "rs", **how).collect()}
    want = {}
    for g, seq in _by_group(_rows()).items():
        total = 0
        for o, v in seq:
            total += v or 0
            want[(g, o)] = total
    assert got == want


@BOTH_WAYS
def test_running_sums_match_brute_force(spark, how):
    df = _frame(spark).withColumn("v", F.coalesce("v", F.lit(0))).withColumn("one", F.lit(1))
    out = running_sums(df, ["g"], ["o"], {"rs": "v", "n": "one"}, **how).collect()
    got = {(r["g"], r["o"]): (r["rs"], r["n"]) for r in out}
    want = {}
    for g, seq in _by_group(_rows()).items():
        total = 0
        for n, (o, v) in enumerate(seq, start=1):
            total += v or 0
            want[(g, o)] = (total, n)
    assert got == want
    assert set(out[0].asDict()) == {"g", "o", "v", "one", "rs", "n"}


def test_with_position_numbers_rows_in_order(spark):
    out = with_position(_frame(spark), [F.col("g"), F.col("o")], "pos").collect()
    want = sorted((g, o) for g, o, _ in _rows())
    assert [(r["g"], r["o"]) for r in sorted(out, key=lambda r: r["pos"])] == want
    # The partitions, read in turn, already hold the rows in order.
    assert [(r["g"], r["o"]) for r in out] == want
    assert sorted(r["pos"] for r in out) == list(range(1, len(want) + 1))


def test_only_groups_above_a_share_of_the_rows_are_large(spark, monkeypatch):
    df = _frame(spark)
    assert ordered.large_groups(df, ["g"]) is None
    monkeypatch.setattr(ordered, "SMALL_GROUP", 2)
    assert [r["g"] for r in df.where(ordered.large_groups(df, ["g"])).select("g").distinct().collect()] == ["hot"]
    assert ordered.large_groups(df.limit(0), ["g"]) is None
