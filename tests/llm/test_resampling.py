import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st

from termlake.llm import resampling


def buckets(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aZ9éÉß東\x80\x7f\x00 _-'\n\U0001f600", max_size=40))
def test_features_equal_those_of_a_plain_reading(text):
    n, found = resampling.features(text.encode())
    assert (n, sorted(found.tolist())) == (buckets(text)[0], sorted(buckets(text)[1]))


def test_long_texts_are_read_in_blocks_without_cutting_words(monkeypatch):
    monkeypatch.setattr(resampling, "_BLOCK", 7)
    text = "Some words, longer-than-blocks incomprehensibilities 東京都 a b"
    assert sorted(resampling.features(text.encode())[1].tolist()) == sorted(buckets(text)[1])


def expected(docs, target, percent=25):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(buckets(text)[1])
    for text in target:
        t.update(buckets(text)[1])
    n_s, n_t = s.total(), t.total()
    rows = []
    for i, text in docs:
        n, found = buckets(text)
        gain = [floor(1000 * log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), n])
    ready = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k for k, r in enumerate(ready[: percent * len(ready) // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_the_draw_equals_one_by_hand_and_prefers_the_target(spark):
    docs = [(i, " ".join(f"{'maths' if i % 4 == 0 else 'gossip'}{(i * k) % 7}" for k in range(i % 60))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "東京 " * 50)]
    target = [" ".join(f"maths{k}" for k in range(7))] * 30 + [None]
    table = spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, rank string")
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.importance(table, aim).drop("digest")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected(docs, target)
    drawn = resampling.resampled(table, aim)
    assert drawn.columns == table.columns and {r["rank"] for r in drawn.collect()} == {"own"}
    share = [r["doc_id"] % 4 == 0 for r in drawn.collect()]
    assert sum(share) / len(share) > 0.5


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, text + " x")], "doc_id long, text string")
    aim = spark.createDataFrame([], "text string")
    found = resampling.importance(docs, aim, percent=100).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
    assert resampling.importance(docs.limit(0), aim).count() == 0
