import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from termlake.llm import quality
from termlake.llm.spans import runs

SCHEMA = "doc_id long, text string, lang string, source string, marks string"


def counted(text):
    """The counts of one text, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup_lines += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(covered)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab#é \n\t\x0b  ", max_size=60)), max_size=8))
def test_counts_equal_those_of_a_word_by_word_reading(texts):
    found = []
    for _, run in runs(pa.array(texts, pa.string())):
        marks = quality.count_marks(run)
        found += list(zip(*[marks[c].tolist() for c in quality.COUNTS]))
    assert found == [counted(t or "") for t in texts]


def prose(i, n=60):
    return " ".join(f"word{i}x{k}" for k in range(n))


def test_outliers_of_their_own_source_go_and_clean_texts_stay(spark):
    rows = [(i, prose(i), "en", "plain", "own") for i in range(120)]
    # A source of tables, where a bar between the cells is usual.
    rows += [(200 + i, prose(i).replace(" ", " | "), "en", "tables", "own") for i in range(120)]
    rows += [(900, prose(900).replace(" ", " | "), "en", "plain", "own"), (901, None, "en", "plain", "own")]
    rows += [(902, "same again " * 50, None, None, None), (903, prose(903), None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_report(docs).collect()}
    assert len(kept) == len(rows)
    assert [i for i, ok in kept.items() if not ok] == [900, 901, 902]
    good = quality.keep_good(docs)
    assert good.columns == docs.columns
    assert {r["doc_id"] for r in good.collect()} == {i for i, ok in kept.items() if ok}
    assert {r["marks"] for r in good.collect()} == {"own", None}


def test_a_small_source_is_judged_by_its_own_habits(spark):
    rows = [(i, prose(i), "en", "plain", None) for i in range(120)]
    rows += [(200 + i, prose(i).replace(" ", " | "), "en", "tables", None) for i in range(20)]
    rows += [(300, prose(300).replace(" ", " | | | "), "en", "tables", None)]
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, ok in kept.items() if not ok] == [300]


def test_a_repetitive_text_goes_from_a_source_without_repeats(spark):
    rows = [(i, prose(i), "en", "plain", None) for i in range(120)]
    rows += [(200, prose(200) + " one two three four five" * 8, "en", "plain", None)]  # 40 of 100 words
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, ok in kept.items() if not ok] == [200]


def test_an_empty_table_gives_an_empty_report(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality.quality_report(docs).count() == 0
    assert quality.keep_good(docs).count() == 0


def test_stored_sketches_merge_with_new_ones(spark):
    docs = spark.createDataFrame([(i, prose(i), "en", "a", None) for i in range(150)], SCHEMA)
    marked = quality.with_marks(docs, "m")
    halves = quality.sketches(marked.where("doc_id < 75"), "m").union(quality.sketches(marked.where("doc_id >= 75"), "m"))
    whole = quality.fences(quality.sketches(marked, "m")).first()
    assert quality.fences(halves).first() == whole
