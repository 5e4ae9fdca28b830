import random
import re

from termlake.llm import substrings

SCHEMA = "doc_id long, text string, at string"


def removed_by_hand(rows, size=13):
    """The words each document keeps, found by looking every window up in all others."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    order = lambda i: (i is None, i)
    least = {}
    for i, ws in words:
        for k in range(len(ws) - size + 1):
            window = tuple(ws[k : k + size])
            least[window] = min(least.get(window, i), i, key=order)
    out = []
    for i, ws in words:
        gone = {k + j for k in range(len(ws) - size + 1) if order(least[tuple(ws[k : k + size])]) < order(i) for j in range(size)}
        out.append((i, len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone)))
    return sorted(out, key=str)


def test_equals_a_search_of_every_window(spark, monkeypatch):
    rng = random.Random(3)
    passages = [[f"w{rng.randrange(40)}" for _ in range(n)] for n in (12, 13, 14, 30, 80)]
    rows = []
    for i in range(120):
        parts = [[f"u{rng.randrange(9)}" for _ in range(rng.randrange(12))] for _ in range(3)]
        for part in rng.sample(passages, 2):
            a = rng.randrange(4)
            parts.insert(rng.randrange(4), part[a : len(part) - rng.randrange(4)])
        rows.append((i * 3 % 127, rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p)))
    rows += [(500 + i, " ".join(passages[3])) for i in range(200)]  # one passage that many documents hold
    rows += [(7, None), (8, ""), (9, "é " * 20), (None, " ".join(passages[4])), (5, rows[5][1]), (5, rows[5][1])]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], SCHEMA).repartition(3)
    # Small batches and many partitions, so that keys lie across the edges of both.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        found = sorted(map(tuple, substrings.without_repeats(docs).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert found == removed_by_hand(rows)
    assert sum(r[2] for r in found) > 5000


def test_no_documents(spark):
    assert substrings.repeats_report(spark.createDataFrame([], SCHEMA)).count() == 0
