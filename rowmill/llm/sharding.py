"""A uniformly random split of documents into shards of exactly equal row counts.

How many rows each stored partition sends to each shard is drawn first, from the
distribution that a perfect shuffle would give (multivariate hypergeometric).
Each partition then orders its rows at random and deals them out by these
counts, and each shard orders what it received at random again. Every split
with these shard sizes is equally likely, no shard waits for another, and only
small records travel, not texts.

Defined results: a null text has no bytes; repeated rows are dealt as rows of
their own; with fewer rows than shards some shards stay empty.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.operators.joins import DEFAULT_BROADCAST_BYTES, join_lookup
from rowmill.operators.ranking import with_positions
from rowmill.session import work_root


def draw_hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """Number of good ones among ``draws`` taken without return from ``good + bad``.

    Inverts the distribution outwards from its peak, so the steps grow with the
    spread of the result, not with the counts.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    peak = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    left = math.exp(log_choose(good, peak) + log_choose(bad, draws - peak) - log_choose(good + bad, draws))
    chance = rng.random() - left
    below = above = peak
    down = up = left
    while chance > 0 and (below > low or above < high):
        if below > low:
            down *= below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1))
            below -= 1
            chance -= down
            if chance <= 0:
                return below
        if above < high:
            up *= (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1))
            above += 1
            chance -= up
            if chance <= 0:
                return above
        if down + up < 1e-300:
            break
    return peak


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard; shard sizes differ by at most one."""
    rng = random.Random(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        sent, rest = [], sum(room)
        for free in room:
            rest -= free
            sent.append(draw_hypergeometric(rng, free, rest, n))
            n -= sent[-1]
        room = [free - k for free, k in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(records: DataFrame, shards: int, *, key: list[str], seed: int = 7) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard) to every row.

    ``key`` names the columns that tell rows apart; with ``seed`` they fix the
    order within partitions and shards.
    """
    work_root(records.sparkSession)
    ordered = records.sortWithinPartitions(F.xxhash64(F.lit(seed), *key), *key)
    # The number holds the partition above bit 33 and the row's place in it below; stored, so that it stays.
    ordered = ordered.withColumn("_rm_number", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_rm_part", F.shiftright("_rm_number", 33))
    sizes = ordered.groupBy("_rm_part").count().orderBy("_rm_part").collect()
    matrix = communication_matrix([r["count"] for r in sizes], shards, seed)
    ends = [(r["_rm_part"], [sum(sent[: s + 1]) for s in range(shards)]) for r, sent in zip(sizes, matrix)]
    ends = records.sparkSession.createDataFrame(ends, "_rm_part long, _rm_ends array<long>")
    place = F.col("_rm_number").bitwiseAND(F.lit((1 << 33) - 1))
    strategy = "broadcast" if 8 * len(matrix) * (shards + 2) <= DEFAULT_BROADCAST_BYTES else "shuffle"
    dealt = join_lookup(ordered, ends, "_rm_part", strategy=strategy).select(
        *records.columns, F.size(F.filter("_rm_ends", lambda end: end <= place)).alias("shard")
    )
    again = dealt.withColumn("_rm_order", F.xxhash64(F.lit(seed + 1), *key))
    order = [F.col(c) for c in ("shard", "_rm_order", *key)]
    placed = with_positions(again, order, group=["shard"], name="slot")
    return placed.withColumn("slot", F.col("slot") - 1).drop("_rm_order")


def document_records(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32``: bytes of each text with 8 for its length, and its checksum."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
