import random

import pytest

from termlake.llm import line_templates

SCHEMA = "doc_id long, text string, at string, n_chars long"


def prose(rng, n=12):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def made(spark, rows):
    return spark.createDataFrame([(i, t, "own", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def test_recurring_templates_go_and_everything_else_stays(spark):
    rng = random.Random(5)
    rows, want = [], {}
    for i in range(40):
        first, last = prose(rng), prose(rng)
        fields = f"Posted on 2024-01-{i:02d} by user{i}"
        titled = f"This text is part of {prose(rng, 2)} and may be shared freely"
        rows.append((i, "\n".join([first, fields, "", titled, last, fields])))
        want[i] = "\n".join([first, "", last])
    copy = "\n".join(prose(rng) for _ in range(6))  # copies share all lines, but none is boilerplate
    rows += [(100 + i, copy) for i in range(60)]
    rows += [(200 + i, f"Seen by {i}" if i < 5 else prose(rng)) for i in range(20)]  # too few documents
    rows += [(300, None), (301, ""), (302, " \n\n"), (7, "another text"), (7, "another text")]
    docs = made(spark, [*rows, (None, rows[0][1])])
    found = line_templates.without_boilerplate(docs, dropped="gone")
    assert found.columns == [*docs.columns, "gone"]
    got = sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)
    kept = [(i, want[i] if k < 40 else t) for k, (i, t) in enumerate(rows)]
    assert got == sorted([*kept, (None, want[0])], key=str)
    assert [r for r in found.collect() if (r["n_chars"], r["at"]) != (len(r["text"] or ""), "own")] == []
    assert {r["gone"] for r in found.collect() if r["doc_id"] is not None and r["doc_id"] >= 100} == {0}


def test_a_line_of_different_documents_goes_however_many_copies_hold_it(spark):
    rng = random.Random(6)
    line = "All rights reserved by the authors"
    texts = [f"{prose(rng, 60)}\n{line}" for _ in range(20)]
    texts += [texts[0]] * 600
    found = line_templates.without_boilerplate(made(spark, list(enumerate(texts))), dropped="gone").collect()
    assert {r["doc_id"]: r["text"] for r in found} == {i: t.split("\n")[0] for i, t in enumerate(texts)}


def test_near_copies_count_as_one_document(spark):
    rng = random.Random(7)
    lines = [prose(rng).split() for _ in range(20)]
    texts = []
    for i in range(400):
        changed = [list(words) for words in lines]
        for _ in range(3):
            rng.choice(changed)[rng.randrange(12)] = f"changed{i}"
        texts.append("\n".join(map(" ".join, changed)))
    found = line_templates.without_boilerplate(made(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: r["text"] for r in found} == dict(enumerate(texts))


def test_texts_with_the_same_least_word_are_different(spark):
    rng = random.Random(8)
    words = [prose(rng, 1) for _ in range(40)]  # all texts have all of these words
    texts = ["\n".join([" ".join(rng.sample(words, 40)), "Printed on recycled paper"]) for _ in range(30)]
    found = line_templates.without_boilerplate(made(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {i: t.split("\n")[0] for i, t in enumerate(texts)}


@pytest.mark.parametrize(("pages", "shared"), [(30, 6), (300, 12), (30, 40)])
def test_pages_that_are_mostly_boilerplate_lose_it(spark, pages, shared):
    rng = random.Random(9)
    common = [prose(rng) for _ in range(shared)]
    own = [prose(rng, 25) for _ in range(pages)]
    texts = ["\n".join([*common[:3], text, *common[3:]]) for text in own]
    found = line_templates.without_boilerplate(made(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: r["text"] for r in found} == dict(enumerate(own))


def test_near_copies_of_a_few_such_pages_are_no_more_than_those_pages(spark):
    rng = random.Random(10)
    common = [prose(rng) for _ in range(12)]
    texts = []
    for _ in range(5):
        words = prose(rng, 60).split()
        for i in range(8):
            texts.append("\n".join([*common, " ".join([*words[: 7 * i], f"changed{i}", *words[7 * i + 1 :]])]))
    found = line_templates.without_boilerplate(made(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: r["text"] for r in found} == dict(enumerate(texts))


def test_no_documents(spark):
    assert line_templates.without_boilerplate(made(spark, []).where("false")).count() == 0
