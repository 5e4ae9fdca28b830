import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from termlake.llm import line_quality
from termlake.llm.spans import runs


def test_marginals_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(3)
    owner = np.repeat([0, 1, 2, 3], [5, 1, 2, 6])
    evidence, change = rng.normal(size=len(owner)) * 3, rng.normal(size=(2, 2))
    good, pairs = line_quality.marginals(evidence, change, owner)
    for chain in range(4):
        at = np.flatnonzero(owner == chain)
        total, some, steps = 0.0, np.zeros(len(at)), np.zeros((len(at), 2, 2))
        for path in itertools.product((0, 1), repeat=len(at)):
            weight = np.exp(evidence[at] @ np.array(path) + sum(change[a, b] for a, b in zip(path, path[1:])))
            total += weight
            some += weight * np.array(path)
            for k in range(1, len(at)):
                steps[k, path[k - 1], path[k]] += weight
        assert good[at] == pytest.approx(some / total)
        assert pairs[at] == pytest.approx(steps / total)


def test_a_text_of_very_many_lines_has_a_finite_score():
    field = line_quality.LineField(np.full(3 * line_quality._OWN + 3, 5.0), np.array([[4.0, -9.0], [-9.0, 4.0]]))
    _, texts = next(runs(pa.array(["word\n\n" * 100_000, None])))
    scores = field.scores(*line_quality.line_features(texts))
    assert len(scores) == 2 and np.isfinite(scores).all()


def text(rng, good):
    lines = []
    for _ in range(rng.randrange(1, 12)):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(8, 20))]
        lines.append(" ".join(words) + "." if good else " ".join(w + rng.choice(["###", "$$$"]) for w in words))
    return "\n".join(lines)


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, i % 4 > 0), "own") for i in range(1200)]
    odd = [(2000, None, "own"), (2001, "", "own"), (None, "no id", "own"), (3, rows[3][1], "own")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = [(i, int(i % 4 > 0)) for i in range(1200)] + [(2000, None), (None, 1), (3, 1)]
    field = line_quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"), 500)
    found = line_quality.scored(docs, field).collect()
    assert len(found) == len(rows + odd) and all(0 <= r["score"] <= 1 for r in found)
    judged = [r["predicted"] == (r["doc_id"] % 4 > 0) for r in found if r["held_out"] and r["doc_id"] < 1200]
    assert 150 < len(judged) < 350 and sum(judged) / len(judged) > 0.97


def test_nothing_to_learn_from_gives_even_scores(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    field = line_quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r["score"] for r in line_quality.scored(docs, field).collect()] == [0.5]
    assert line_quality.scored(docs.limit(0), field).count() == 0
