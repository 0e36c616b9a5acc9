"""Shards: exact sizes, gapless slots, reproducible, and uniform over many seeds."""

import random
from collections import Counter

from rowmill.llm import sharding


def test_hypergeometric_draws_have_the_right_shares():
    rng = random.Random(1)
    drawn = Counter(sharding.draw_hypergeometric(rng, 5, 7, 4) for _ in range(60_000))
    expected = {0: 35, 1: 175, 2: 210, 3: 70, 4: 5}
    assert all(abs(drawn[k] / 60_000 - n / 495) < 0.01 for k, n in expected.items())
    big = [sharding.draw_hypergeometric(rng, 10**10, 23 * 10**10, 48_000) for _ in range(300)]
    assert abs(sum(big) / 300 - 2000) < 15


def test_matrix_sums():
    rows = [0, 1, 50, 1000, 7]
    matrix = sharding.communication_matrix(rows, 24, 3)
    assert [sum(r) for r in matrix] == rows
    sizes = [sum(c) for c in zip(*matrix)]
    assert max(sizes) - min(sizes) <= 1


def test_shards_are_exact_and_repeatable(spark, monkeypatch):
    # Made up for the test: repeated rows, nulls, clashing column names.
    rows = [(i, "t" * (i % 9), 1) for i in range(997)] + [(5, "ttttt", 1)] * 400 + [(None, None, 2)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(5, "text")
    records = sharding.document_records(docs)
    got = sharding.shuffle_into_shards(records, 24, key=["doc_id", "text_crc32"])
    assert got.columns == ["doc_id", "size", "text_crc32", "shard", "slot"]
    first = sorted(map(str, got.collect()))
    slots = {}
    for r in got.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(24)) and sum(map(len, slots.values())) == 1400
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {58, 59}
    assert sorted(map(str, sharding.shuffle_into_shards(records, 24, key=["doc_id", "text_crc32"]).collect())) == first
    assert sharding.shuffle_into_shards(records.where("false"), 24, key=["doc_id"]).count() == 0
    # A table of counts too large to broadcast is joined by shuffle, with the same result.
    monkeypatch.setattr(sharding, "DEFAULT_BROADCAST_BYTES", 0)
    assert sorted(map(str, sharding.shuffle_into_shards(records, 24, key=["doc_id", "text_crc32"]).collect())) == first
