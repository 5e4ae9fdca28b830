import random

from termlake.llm import simhash
from termlake.llm.components import components


def reachable(nodes, linked):
    """The smallest node each one reaches, found by walking."""
    least = {}
    for start in sorted(nodes):
        if start in least:
            continue
        todo = [start]
        least[start] = start
        while todo:
            a = todo.pop()
            for b in nodes:
                if b not in least and linked(a, b):
                    least[b] = start
                    todo.append(b)
    return least


def test_links_reach_what_all_pairs_within_two_bits_reach(spark):
    rng = random.Random(7)
    prints = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        fp = rng.getrandbits(64)
        for _ in range(12):  # a chain whose ends lie far apart, with side branches
            prints.add(fp)
            fp ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.add(fp ^ (7 << rng.randrange(60)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    roots = {r["node"]: r["root"] for r in components(edges).collect()}
    want = reachable(signed, lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1") <= 2)
    assert {p: roots.get(p, p) for p in signed} == want


def test_components_of_a_long_chain_and_a_large_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(1000, 1400)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (101, 100)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(edges).collect()}
    assert roots == {**{i: 100 for i in range(101, 161)}, **{i: 5 for i in range(1000, 1400)}}


def test_documents_with_missing_parts_and_repeats(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(4, text), (9, text.upper()), (9, text.upper()), (None, text), (2, None), (3, " \n"), (8, "one two")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, gone_id string")
    groups = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()]
    assert sorted(groups, key=str) == sorted([(4, 4), (9, 4), (9, 4), (None, 4), (2, 2), (3, 2), (8, 8)], key=str)
    left = simhash.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] for r in left.collect()), key=str) == [2, 4, 8, None]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.one_of_each_group(docs).count() == 0


def test_fingerprint_of_known_texts():
    assert simhash.fingerprint(b"") == 0
    # One shingle: the fingerprint is its hash.
    assert simhash.fingerprint(b"A  b") % 2**64 == simhash.xxhash.xxh64_intdigest(b"a b", 42)


def test_a_text_that_shares_its_id_with_a_near_copy_stays(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(80)) for w in ("one", "other"))
    docs = spark.createDataFrame([(1, text), (2, text), (2, other)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.one_of_each_group(docs).collect())) == [(1, text), (2, other)]
