"""Helpers built for skew and scale, checked against brute force on small made-up rows.

Addresses and keys are generated for the tests and stand for nothing real.
"""

import random
from collections import Counter

from pyspark.sql import functions as F

from rowmill.operators import addresses as A
from rowmill.operators.joins import join_lookup, salted_join
from rowmill.operators.ranking import with_positions


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = [("hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 200)}", rnd.randint(0, 50), i) for i in range(n)]
    return rows, spark.createDataFrame(rows, "key string, v int, id int")


def test_positions_match_sorted_order(spark):
    rows, df = _skewed(spark)
    got = {r.id: r.pos for r in with_positions(df, [F.col("v").desc(), F.col("id").asc()], slices=5).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(expected)}


def test_grouped_positions_with_hot_group(spark):
    rows, df = _skewed(spark)
    ranked = with_positions(df, [F.col("key"), F.col("v").desc(), F.col("id")], group=["key"], slices=7)
    got = {r.id: r.pos for r in ranked.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == expected
    assert ranked.columns == ["key", "v", "id", "pos"]


def test_salted_join_equals_plain_join(spark):
    rows, facts = _skewed(spark)
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"n{i}") for i in range(0, 200, 2)], "key string, name string")
    for how in ["inner", "left", "left_semi", "left_anti"]:
        plain = Counter(tuple(r) for r in facts.join(dim, "key", how).collect())
        salted = Counter(tuple(r) for r in salted_join(facts, dim, "key", how, rows_per_task=100).collect())
        assert plain == salted, how
    broadcast = join_lookup(facts, dim, "key", "inner", strategy="auto")
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()


def test_bloom_filter_has_no_false_negatives(spark):
    rnd = random.Random(3)
    members = [f"10.{rnd.randint(0, 255)}.{rnd.randint(0, 255)}.{rnd.randint(0, 255)}" for _ in range(4000)]
    members += ["", " 10.0.0.1"]
    probes = members[:500] + [f"192.168.{i // 256}.{i % 256}" for i in range(3000)] + ["10.0.0.1"]
    m = spark.createDataFrame([(x,) for x in members], "line string")
    p = spark.createDataFrame([(x,) for x in probes], "line string")
    got = A.bloom_membership(p, m).collect()
    member_set = set(members)
    assert len(got) == len(probes)
    assert all(r.maybe_present for r in got if r.line in member_set)
    negatives = [r for r in got if r.line not in member_set]
    assert sum(r.maybe_present for r in negatives) <= 0.02 * len(negatives)


def test_heavy_hitters_against_exact_counts(spark):
    rnd = random.Random(11)
    values = ["a"] * 3000 + ["b"] * 150 + ["c"] * 40 + [f"x{rnd.randint(0, 5000)}" for _ in range(6810)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "line string").repartition(6)
    got = {r.line: r.n_est for r in A.heavy_hitters(df, 0.01, counters=50).collect()}
    exact = Counter(values)
    n = len(values)
    for v, c in exact.items():
        if c >= 0.01 * n:
            assert v in got
        if c < 0.005 * n:
            assert v not in got
    assert all(abs(est - exact[v]) <= 0.005 * n for v, est in got.items())


def test_bloom_probe_by_shuffle_equals_broadcast(spark):
    members = spark.createDataFrame([(f"m{i}",) for i in range(500)], "line string")
    probes = spark.createDataFrame([(f"m{i % 700}",) for i in range(2000)] + [("m1",)] * 500, "line string")
    blocks, k = A.bloom_shape(500)
    summary = A.bloom_build(members, blocks, k)
    small = Counter(tuple(r) for r in A.bloom_probe(probes, summary, blocks, k).collect())
    shuffled = Counter(tuple(r) for r in A.bloom_probe(probes, summary, blocks, k, broadcast_bytes=0).collect())
    assert small == shuffled
