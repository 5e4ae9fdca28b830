from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termlake.llm import packing
from termlake.llm.vocabulary import vocabulary_file

SCHEMA = "doc_id long, text string, source string, offset string"


def by_trying_all(items, capacity, share):
    """Best fit, looking at every bin for every item."""
    bins, found = [], []
    for at, (size, cluster, source) in enumerate(items):
        others = sum(s for s, _, own in items[at:] if own != source)
        fits = [
            (left, n, sources[source] >= share * capacity)
            for n, (left, clusters, sources) in enumerate(bins)
            if left >= size and (cluster < 0 or cluster not in clusters)
        ]
        open_ones = [f for f in fits if not f[2]] or (fits if sum(b[0] for b in bins) > others else [])
        if open_ones:
            left, n, _ = min(open_ones)
        else:
            left, n = capacity, len(bins)
            bins.append([capacity, set(), Counter()])
        bins[n][0] = left - size
        bins[n][1].add(cluster)
        bins[n][2][source] += size
        found.append(n)
    return found


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 20), st.integers(-1, 3), st.integers(0, 2)), max_size=60), st.sampled_from([0.2, 0.5, 0.9]))
def test_each_item_goes_to_the_tightest_bin_that_may_take_it(items, share):
    items = sorted(items, key=lambda i: (-i[0], i[1], i[2]))
    sizes, clusters, sources = map(list, zip(*items)) if items else ([], [], [])
    assert packing.best_fit(sizes, clusters, sources, 20, share) == by_trying_all(items, 20, share)


def test_short_documents_of_one_source_fill_their_sequences():
    bins = Counter(packing.best_fit([100] * 5000, [-1] * 5000, [0] * 5000, 4096))
    assert sorted(bins.values())[1:] == [40] * (len(bins) - 1)


def test_every_token_is_placed_once_and_no_sequence_holds_copies(spark):
    rows = [(i, f"text number {i} " * (i % 37), f"s{i % 3 or None}", "own") for i in range(300)]
    rows += [(400 + i, "the same words " * 5, "s1", "own") for i in range(90)]
    rows += [(600, "long " * 1000, None, "own"), (601, None, None, None), (601, None, None, None), (None, "", "s1", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    measured = packing.lengths(docs, vocabulary_file())
    size = Counter()
    for r in measured.collect():
        size[r["doc_id"]] += r["n_tokens"]
    places = packing.packed(measured, capacity=256).collect()
    placed, held = Counter(), defaultdict(list)
    for r in places:
        placed[r["doc_id"]] += r["n_tokens"]
        held[r["sequence"]].append((r["offset"], r["n_tokens"], r["doc_id"]))
    assert placed == size
    for inside in held.values():
        end = 0
        for offset, n, _ in sorted(inside):
            assert offset == end
            end += n
        assert end <= 256
        assert sum((d or 0) >= 400 and d < 600 for _, _, d in inside if d) <= 1
    long = sorted((r["start"], r["n_tokens"]) for r in places if r["doc_id"] == 600)
    assert [s for s, _ in long] == list(range(0, size[600], 256))


def test_sequences_can_be_rebuilt_from_the_pieces(spark):
    texts = ["short text", "long words " * 300, None, "", "other text"]
    docs = spark.createDataFrame([(i, t, "s", "own") for i, t in enumerate(texts)] + [(4, "same id", "s", "own"), (None, "no id", "s", "own")], SCHEMA)
    places = packing.packed(packing.lengths(docs, vocabulary_file()), capacity=256)
    pieces = packing.with_tokens(places, docs, vocabulary_file()).collect()
    assert len(pieces) == places.count() and all(len(r["ids"]) == r["n_tokens"] for r in pieces)
    whole = defaultdict(list)
    for r in sorted(pieces, key=lambda r: r["start"]):
        whole[r["doc_id"], r["digest"]] += r["ids"]
    tokenizer = Tokenizer.from_file(vocabulary_file())
    wanted = [tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0] for r in docs.collect()]
    assert sorted(whole.values()) == sorted(wanted)


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.packed(packing.lengths(docs, vocabulary_file())).count() == 0
