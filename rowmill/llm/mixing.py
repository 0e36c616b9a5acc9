"""Mixing sources to target weights by hash thresholds, without sorting documents.

A document's hash decides when it enters its source's share: a larger budget
takes what a smaller one took, and more. Sizes are summed by source and hash
bucket; running totals show in which bucket the budget ends, and only that
bucket is summed again by finer buckets, until it holds a single document. One
filter on the hash then draws the mix.

Defined results: a null text has size 0; null is a source of its own, ordered
last; repeated rows share one hash and are taken together; an empty table gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmill.operators.joins import join_lookup
from rowmill.operators.ranking import with_positions
from rowmill.session import work_root

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)

_BUCKET_BITS = 12
_HASH_BITS = 60
_KEY = "_rm_source_key"
_PLAN = "_rm_source_plan"


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("source mix")), 64 - _HASH_BITS)


def _source_key() -> Column:
    """A string that also tells null from every real source name."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, key, size, place``: words of each document and its hash in [0, 2^60)."""
    size = count_words(F.col("text")).alias("size")
    return docs.select("doc_id", "source", _source_key().alias("key"), size, _place().alias("place"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the rows of ``sources`` the ``weights`` in turn, by code point of ``source``, null last."""
    # Strings compare by their UTF-8 bytes, which is the order of code points.
    ranked = with_positions(sources, [F.col("source").asc_nulls_last()], name="_place")
    turn = F.pmod(F.col("_place") - 1, F.lit(len(weights))).cast("int")
    return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).drop("_place")


def source_targets(weighted: DataFrame, budget: float, most: float) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``.

    ``budget`` times the size of all sources is shared by weight. A target stops
    at ``most`` times its source's size and the excess is shared again by weight
    among the others, until none is above. Each round is one aggregate.
    """
    limit = F.col("source_size") * F.lit(float(most))
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    rate, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * F.lit(rate) >= limit
        now, held, weight = weighted.agg(
            F.count(F.when(at_limit, 1)), F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, F.col("weight")))
        ).first()
        if now == full or not weight:
            break
        full, rate = now, max(rate, (budget * total - (held or 0.0)) / weight)
    shared = F.when(at_limit, limit).otherwise(F.col("weight") * F.lit(rate))
    return weighted.withColumn("target", F.least(shared, limit).cast("double"))


def _thresholds(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source of ``wanted`` (``key, want``) the hash below which its documents sum to ``want``."""
    search = wanted.select("key", "want", F.lit(0).cast("long").alias("prefix"))
    inside, found = sizes, None
    for left in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        # Only documents of the bucket in which a source's budget ends go on to the next level.
        inside = join_lookup(inside.select("key", "size", "place"), search, "key").where(
            F.shiftrightunsigned("place", left + _BUCKET_BITS) == F.col("prefix")
        )
        buckets = inside.groupBy("key", "want", F.shiftrightunsigned("place", left).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("place").alias("low"), F.max("place").alias("high")
        )
        order = Window.partitionBy("key").orderBy("bucket")
        upto = F.sum("size").over(order)
        ends = buckets.withColumn("upto", upto).where((F.col("upto") >= F.col("want")) & (F.col("upto") - F.col("size") < F.col("want")))
        ends = ends.withColumn("rest", F.col("want") - F.col("upto") + F.col("size")).checkpoint()
        # A bucket with one hash is settled: it is taken if that comes nearer to the budget.
        one = ends.where("low = high").select(
            "key", F.when(F.col("rest") * 2 >= F.col("size"), F.col("high") + 1).otherwise(F.col("low")).alias("threshold")
        )
        found = one if found is None else found.union(one)
        search = ends.where("low < high").select("key", F.col("rest").alias("want"), F.col("bucket").alias("prefix"))
        if search.isEmpty():
            break
    return found


def _mix_plan(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """One row per source: its key, size, target, whole rounds and the threshold of the last, partial one."""
    totals = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(totals, weights), budget, most)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("rounds", rounds.cast("int")).checkpoint()
    rest = F.col("target") - F.col("rounds") * F.col("source_size")
    thresholds = _thresholds(sizes, targets.select("key", rest.alias("want")).where("want > 0"))
    plan = targets.join(thresholds, "key", "left")
    threshold = F.coalesce("threshold", F.lit(0)).alias("threshold")
    return plan.select(F.col("key").alias(_KEY), F.struct("source_size", "target", "rounds", threshold).alias(_PLAN)).checkpoint()


def _times(place: Column) -> Column:
    return F.col(f"{_PLAN}.rounds") + (place < F.col(f"{_PLAN}.threshold")).cast("int")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, *, budget: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often each row of ``docs`` (``doc_id, text, source``) enters the mix.

    Returns ``doc_id, source, size, source_size, target, times``. Whole rounds of
    a source are taken first, the rest of its target by hash threshold.
    """
    work_root(docs.sparkSession)
    sizes = document_sizes(docs).checkpoint()
    plan = _mix_plan(sizes, weights, budget, most)
    return join_lookup(sizes.withColumnRenamed("key", _KEY), plan, _KEY).select(
        "doc_id", "source", "size", f"{_PLAN}.source_size", f"{_PLAN}.target", _times(F.col("place")).alias("times")
    )


def draw_mix(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, *, budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken.

    Texts stay where they are read: only the table of one row per source is joined.
    """
    work_root(docs.sparkSession)
    plan = _mix_plan(document_sizes(docs).checkpoint(), weights, budget, most)
    planned = join_lookup(docs.withColumn(_KEY, _source_key()), plan, _KEY)
    copies = F.explode(F.array_repeat(F.lit(0), _times(_place()).cast("int")))
    return planned.select(*docs.columns, copies.alias("_rm_copy")).drop("_rm_copy")
