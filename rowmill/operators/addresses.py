"""Address lists: frequencies, set intersection, exact and Bloom-filter membership.

Lines are opaque text: no trimming, so ' 10.0.0.1', '10.0.0.1' and
'010.0.0.1' are three values and the empty line is a value. Every set
operation deduplicates each side before it shuffles, so a value holding a
large share of the lines travels as one row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmill.functions.text import is_plain_ipv4
from rowmill.operators.joins import join_lookup, salted_join
from rowmill.session import work_root


def value_counts(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(by..., line, n): lines per value."""
    by = by or []
    return lines.groupBy(*by, "line").agg(F.count(F.lit(1)).alias("n"))


def most_frequent(lines: DataFrame) -> DataFrame:
    """(line, n) of the most frequent value, ties to the smallest; no row for no input."""
    return value_counts(lines).orderBy(F.col("n").desc(), F.col("line").asc()).limit(1)


def common_values(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct values present in both inputs."""
    a = left.select("line").distinct()
    b = right.select("line").distinct()
    return a.join(b, "line", "left_semi")


def probe_exact(probes: DataFrame, members: DataFrame, **kw) -> DataFrame:
    """Probe rows plus ``present``: whether the value occurs among the members."""
    work_root(members.sparkSession)
    # Stored, as the join first measures the members and then reads them.
    keys = members.select("line").distinct().checkpoint().withColumn("present", F.lit(True))
    joined = join_lookup(probes, keys, "line", "left", **kw)
    return joined.withColumn("present", F.coalesce("present", F.lit(False)))


def validate_addresses(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """(path, line_no, [line,] status): 'ok' for a plain dotted IPv4 address, 'empty', else 'invalid'."""
    status = F.when(F.col("line") == "", "empty").when(is_plain_ipv4("line"), "ok").otherwise("invalid")
    cols = ["path", "line_no", "line"] if keep_line else ["path", "line_no"]
    return lines.select(*cols, status.alias("status"))


def distinct_estimate(lines: DataFrame, by: list[str], name: str = "distinct_est", rsd: float = 0.01) -> DataFrame:
    """(by..., name): HyperLogLog++ estimate of distinct values (relative standard deviation ``rsd``)."""
    return lines.groupBy(*by).agg(F.approx_count_distinct("line", rsd).cast("double").alias(name))


# ---------------------------------------------------------------------------
# Bloom filter. A blocked layout keeps all k bits of one value inside a single
# 512-bit block, so probing a value reads exactly one block: the probe is one
# equi-join on the block number to the summary, never to the member list.

BLOCK_BITS = 512
WORDS_PER_BLOCK = BLOCK_BITS // 64


def bloom_shape(n_items: int, fp_rate: float = 0.01, *, block_margin: float = 1.3) -> tuple[int, int]:
    """(number of blocks, hashes per value) for ``n_items`` at false-positive rate ``fp_rate``.

    The standard size -n ln p / (ln 2)^2 bits is raised by ``block_margin``
    to make up for the uneven load of blocked filters.
    """
    n = max(1, n_items)
    bits = -n * math.log(fp_rate) / (math.log(2) ** 2) * block_margin
    k = max(1, round(bits / n * math.log(2) / block_margin))
    return max(1, math.ceil(bits / BLOCK_BITS)), k


def _bloom_addresses(value, blocks: int, k: int):
    block = F.pmod(F.xxhash64(value), F.lit(blocks)).cast("int")
    h = F.hash(value).cast("bigint")
    step = F.shiftright(h, 16).bitwiseAND(F.lit(0xFFFF)).bitwiseOR(F.lit(1))
    base = h.bitwiseAND(F.lit(0xFFFF))
    bits = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.pmod(base + i.cast("bigint") * step, F.lit(BLOCK_BITS)).cast("int"),
    )
    return block, bits


def bloom_build(members: DataFrame, blocks: int, k: int) -> DataFrame:
    """The summary as (block, words): ``words`` holds the block's 8 64-bit words.

    Bits are OR-ed per (block, word) with partial aggregation, so the shuffle
    carries at most one row per block word per task.
    """
    block, bits = _bloom_addresses(F.col("line"), blocks, k)
    set_bits = members.select(block.alias("block"), F.explode(bits).alias("bit"))
    per_word = set_bits.groupBy("block", F.floor(F.col("bit") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("bit", F.lit(64)))).alias("mask")
    )
    words = F.transform(
        F.sequence(F.lit(0), F.lit(WORDS_PER_BLOCK - 1)),
        lambda w: F.coalesce(
            F.aggregate(
                F.filter("_ws", lambda x: x["word"] == w),
                F.lit(0).cast("bigint"),
                lambda acc, x: acc.bitwiseOR(x["mask"]),
            ),
            F.lit(0).cast("bigint"),
        ),
    )
    return (
        per_word.groupBy("block")
        .agg(F.collect_list(F.struct("word", "mask")).alias("_ws"))
        .select("block", words.alias("words"))
    )


def bloom_probe(probes: DataFrame, summary: DataFrame, blocks: int, k: int, *, broadcast_bytes: int | None = None) -> DataFrame:
    """Probe rows plus ``maybe_present``: False means certainly absent.

    The summary is broadcast when it fits ``broadcast_bytes`` (it holds 72
    bytes per block, known before building); otherwise the probes shuffle on
    the block number, with frequent blocks salted.
    """
    block, bits = _bloom_addresses(F.col("line"), blocks, k)
    p = probes.withColumn("_block", block).withColumn("_bits", bits)
    s = summary.withColumnRenamed("block", "_block")
    limit = broadcast_bytes if broadcast_bytes is not None else 256 * 1024 * 1024
    if blocks * (WORDS_PER_BLOCK * 8 + 16) <= limit:
        joined = p.join(F.broadcast(s), "_block", "left")
    else:
        # A frequent probe value always lands in the same block; salting
        # spreads that block's probes over several tasks.
        joined = salted_join(p, s, "_block", "left")
    hit = F.forall(
        "_bits",
        lambda b: F.bit_get(
            F.element_at("words", F.floor(b / 64).cast("int") + 1), F.pmod(b, F.lit(64))
        ) == 1,
    )
    return joined.withColumn("maybe_present", F.coalesce(hit, F.lit(False))).drop(
        "_block", "_bits", "words"
    )


def bloom_membership(probes: DataFrame, members: DataFrame, fp_rate: float = 0.01) -> DataFrame:
    """Build a Bloom filter once from ``members`` and probe every row of ``probes`` with it.

    The filter is sized from a distinct-count estimate of the members (with a
    5% allowance for estimate error), so repeated values do not inflate it.
    """
    est = members.select(F.approx_count_distinct("line", 0.01)).first()[0] or 0
    blocks, k = bloom_shape(int(math.ceil(est * 1.05)), fp_rate)
    summary = bloom_build(members, blocks, k)
    return bloom_probe(probes, summary, blocks, k)


# ---------------------------------------------------------------------------
# Heavy hitters with a Misra-Gries summary: each task keeps at most
# ``counters`` values (counts are trimmed by the (counters+1)-th largest
# whenever the table grows past that), summaries of all tasks are added up
# per value, and estimates undercount by at most N / (counters + 1).


def _misra_gries(counters: int):
    import pandas as pd

    def run(batches):
        table = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            if len(pdf) == 0:
                continue
            table = table.add(pdf["line"].value_counts(dropna=False), fill_value=0).astype("int64")
            if len(table) > counters:
                table = table.sort_values(ascending=False)
                cut = int(table.iloc[counters])
                table = table.iloc[:counters] - cut
                table = table[table > 0]
        yield pd.DataFrame(
            {
                "line": list(table.index) + [None],
                "n": list(table.values.astype("int64")) + [seen],
                "is_total": [False] * len(table) + [True],
            }
        )

    return run


def heavy_hitters(lines: DataFrame, min_share: float = 0.01, counters: int = 2000) -> DataFrame:
    """(line, n_est) for values holding at least ``min_share`` of the lines.

    Every value at or above ``min_share`` appears; a value below
    ``min_share / 2`` never does (the cut is at 3/4 of ``min_share``, and
    estimates undercount by at most N / (counters + 1)). Memory per task is
    bounded by ``counters`` values; the merge shuffles at most that many rows
    per task.
    """
    summaries = lines.select("line").mapInPandas(
        _misra_gries(counters), "line string, n long, is_total boolean"
    )
    merged = summaries.groupBy("is_total", "line").agg(F.sum("n").alias("n"))
    total = merged.where(F.col("is_total")).select(F.sum("n")).scalar()
    return merged.where(~F.col("is_total") & (F.col("n") >= F.lit(0.75 * min_share) * total)).select(
        "line", F.col("n").cast("double").alias("n_est")
    )


def hot_prefixes(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(list_name, prefix, parts, lines, rest): networks and addresses behind ``min_share`` of a list or more.

    From whole addresses to their first number, a prefix is hot if enough lines lie beneath it
    that no longer hot prefix covers; ``rest`` counts these. Lines are counted per address
    once. Each level adds up what the level below left over, at most one row per prefix.
    """
    addresses = lines.where(is_plain_ipv4("line")).groupBy("list_name", F.col("line").alias("prefix")).agg(F.count("line").alias("lines"))
    work_root(lines.sparkSession)
    level = addresses.withColumn("rest", F.col("lines")).checkpoint()
    totals = level.groupBy("list_name").agg(F.sum("lines").alias("_all"))
    found = None
    for parts in (4, 3, 2, 1):
        if parts < 4:
            prefix = F.regexp_replace("prefix", r"\.[0-9]+\z", "")
            level = level.groupBy("list_name", prefix.alias("prefix")).agg(F.sum("lines").alias("lines"), F.sum("left").alias("rest"))
        # Totals have one row per list.
        level = level.join(F.broadcast(totals), "list_name").withColumn("hot", F.col("rest") >= min_share * F.col("_all")).drop("_all")
        hot = level.where("hot").select("list_name", "prefix", F.lit(parts).alias("parts"), "lines", "rest")
        found = hot if found is None else found.union(hot)
        level = level.select("list_name", "prefix", "lines", F.when(F.col("hot"), 0).otherwise(F.col("rest")).alias("left"))
    return found
