import hashlib

from termlake.llm.exact_dedup import DigestIndex

SCHEMA = "doc_id long, text string, digest string"


def admitted(spark, index, rows):
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], SCHEMA)
    return sorted((tuple(r) for r in index.admit(docs).collect()), key=str)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_smallest_id_stays_and_white_space_is_ignored(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", buckets=4)
    rows = [(3, "a  b"), (2, "a\n\tb"), (5, "a b "), (7, None), (6, ""), (None, "a b"), (9, "a b"), (9, "a b")]
    assert admitted(spark, index, rows) == sorted(
        [
            (3, 2, 3, False, sha("a b")),
            (2, 2, 3, True, sha("a b")),
            (None, 2, 3, False, sha("a b")),
            (5, 5, 1, True, sha("a b ")),
            (7, 6, 2, False, sha("")),
            (6, 6, 2, True, sha("")),
            (9, 9, 2, True, sha("a b")),
            (9, 9, 2, True, sha("a b")),
        ],
        key=str,
    )


def test_later_batches_meet_the_stored_index(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", buckets=4)
    admitted(spark, index, [(10, "old"), (11, "other")])
    again = DigestIndex(spark, f"{scratch}/index", buckets=4)
    assert admitted(spark, again, [(1, "old"), (2, "new")]) == [(1, 10, 1, False, sha("old")), (2, 2, 1, True, sha("new"))]
    admitted(spark, again, [(1, "old"), (2, "new")])
    assert index.table().count() == 3


def test_no_table_is_left_in_the_catalog(spark, scratch):
    before = spark.catalog.listTables()
    admitted(spark, DigestIndex(spark, f"{scratch}/index", buckets=2), [(1, "a")])
    assert spark.catalog.listTables() == before


def test_no_rows(spark, scratch):
    assert admitted(spark, DigestIndex(spark, f"{scratch}/index", buckets=2), []) == []


def test_the_index_is_joined_without_a_shuffle_of_its_own(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", buckets=4)
    admitted(spark, index, [(i, f"text {i}") for i in range(50)])
    new = spark.range(5).selectExpr("sha2(cast(id as string), 256) digest").repartition(4, "digest")
    joined = new.join(index.table().hint("merge"), "digest", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" in plan
