"""Source mixing against plain arithmetic on small made-up tables."""

import random
from collections import defaultdict

import pytest

from rowmill.llm import mixing


def shares(sizes, weights, budget, most):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), budget * sum(sizes.values())
    while free:
        rate = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * rate > most * sizes[s]}
        if not over:
            target |= {s: weight[s] * rate for s in free}
            break
        target |= {s: most * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_and_draws(spark, seed):
    rng = random.Random(seed)
    names = ["b", "a", None, "é", "Z", "=", "-", ""]
    rows = [(i, "w " * rng.randrange(1, 60), names[0] if rng.random() < 0.4 else rng.choice(names)) for i in range(1500)]
    rows += [(5000, None, "only empty"), (5001, " \t", "only empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == len((rows[r.doc_id][1] if r.doc_id < 5000 else "").split())
        assert r.times in (0, 1, 2)
        size[r.source] += r.size
        taken[r.source] += r.size * r.times
        target[r.source] = r.target
    expected = shares(size, (3, 1, 2), 1.5, 2)
    for s in size:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= 30
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.times) for r in again) == sorted((r.doc_id, r.times) for r in got)


def test_a_larger_budget_keeps_what_a_smaller_one_took(spark):
    rows = [(i, "w " * (i % 17), "s") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    small, large = ({r.doc_id for r in mixing.mix_sources(docs, budget=b).where("times > 0").collect()} for b in (0.3, 0.6))
    assert small < large


def test_odd_rows_and_drawn_copies(spark):
    # Repeated rows, no id, clashing column names; all made up for the test.
    rows = [(1, "a b c", "x", 9), (1, "a b c", "x", 9), (None, "d e", None, 8), (3, "f " * 50, "y", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    drawn = mixing.draw_mix(docs, budget=2.0)
    assert drawn.columns == docs.columns
    assert drawn.count() == 8
    assert mixing.draw_mix(docs.where("false")).count() == 0
