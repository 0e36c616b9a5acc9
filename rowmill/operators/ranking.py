"""Positions in a sorted order, computed without moving all rows into one task.

A window with no PARTITION BY, or one partitioned by a few hot keys, sorts
everything in one task. Here rows are range-partitioned on the sort keys, each
task numbers its own sorted slice, and a small table of per-slice counts
(one row per slice and group) shifts the local numbers into place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmill.session import work_root

_SLICE = "_rm_slice"
_LOCAL = "_rm_local"


def _num_slices(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sorted_slices(df: DataFrame, order: list[Column], slices: int | None = None) -> DataFrame:
    """Range-partition on ``order`` and sort each slice; adds slice id and local 0-based index."""
    n = slices or _num_slices(df)
    return (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_SLICE, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_SLICE).cast("bigint"), 33),
        )
    )


def with_positions(
    df: DataFrame,
    order: list[Column],
    *,
    group: list[str] | None = None,
    name: str = "pos",
    slices: int | None = None,
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order`` (within ``group`` if given).

    ``order`` must include the group columns first when ``group`` is given.
    The order should be total (break all ties), as any tie is numbered in an
    arbitrary but consecutive way.
    """
    group = group or []
    # Slice boundaries come from sampling, which differs between two reads of
    # the same plan; the sorted, numbered slices are therefore stored once in
    # the checkpoint folder and both the counts and the rows read that copy.
    work_root(df.sparkSession)
    s = sorted_slices(df, order, slices).checkpoint(eager=True)
    keys = [_SLICE, *group]
    counts = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rm_n"), F.min(_LOCAL).alias("_rm_first")
    )
    before = Window.partitionBy(*group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = counts.select(
        *keys,
        "_rm_first",
        F.coalesce(F.sum("_rm_n").over(before), F.lit(0)).alias("_rm_carry"),
    )
    if not group:
        # One row per slice: the table is bounded by the slice count.
        carry = F.broadcast(carry)
    joined = s.join(carry, keys, "inner")
    pos = F.col("_rm_carry") + F.col(_LOCAL) - F.col("_rm_first") + 1
    return joined.select(*df.columns, pos.cast("bigint").alias(name))


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    Planned as a per-task top-n followed by a merge of at most n rows per task.
    """
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(n).withColumn(name, F.row_number().over(w).cast("bigint"))
