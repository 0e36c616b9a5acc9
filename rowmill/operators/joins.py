"""Joins of a large table to a table holding one row per key.

The small side is broadcast only after measuring its size. Beyond that size the
join shuffles, and keys that hold many rows of the large side are salted: their
rows are spread over several tasks and the matching small-side row is copied to
each, so one hot key never lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowmill.session import work_root

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_ROWS_PER_TASK = 2_000_000
SAMPLED_ROWS = 1000


def estimated_bytes(df: DataFrame) -> int:
    """Bytes of ``df``'s rows as held in memory: string lengths plus 8 per other field and row."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 16
        if isinstance(f.dataType, StringType)
        else F.lit(8)
        for f in df.schema.fields
    ]
    total = sum(sizes[1:], sizes[0]) if sizes else F.lit(0)
    row = df.select(F.sum(total + 16).alias("b")).first()
    return int(row["b"] or 0)


def _columns(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else key


def hot_keys(facts: DataFrame, key: str | list[str], rows_per_task: int) -> DataFrame:
    """Keys holding about ``rows_per_task`` rows or more, with the number of salts each needs.

    Counted in a sample that expects ``SAMPLED_ROWS`` rows of such a key: any
    choice of keys gives the same join, and a key missed by chance is hardly
    larger than the limit. At most ``rows(facts) / rows_per_task`` keys qualify,
    which bounds the table. It is stored, as both sides must see the same salts.
    """
    share = min(1.0, SAMPLED_ROWS / rows_per_task)
    keys = _columns(key)
    sampled = facts.select(*keys) if share == 1.0 else facts.select(*keys).sample(share, seed=1)
    counts = sampled.groupBy(*keys).count().withColumn("rows", F.col("count") / share)
    hot = counts.where(F.col("rows") > rows_per_task)
    work_root(facts.sparkSession)
    return hot.select(*keys, F.ceil(F.col("rows") / rows_per_task).cast("int").alias("_rm_salts")).checkpoint()


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str | list[str],
    how: str,
    *,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Shuffle join of ``facts`` to ``dim`` (unique on ``key``) with hot keys spread over tasks.

    Valid for ``how`` in inner, left, left_semi and left_anti: every fact row
    meets exactly the dim rows of its key, whichever salt it draws.
    """
    hot = F.broadcast(hot_keys(facts, key, rows_per_task))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.col("_rm_salts"))
    salted_facts = (
        facts.join(hot, key, "left")
        .withColumn("_rm_salt", F.when(F.col("_rm_salts").isNull(), F.lit(0)).otherwise(salt))
        .drop("_rm_salts")
    )
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn(
            "_rm_salt",
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_rm_salts"), F.lit(1)) - 1)),
        )
        .drop("_rm_salts")
    )
    return salted_facts.join(salted_dim, [*_columns(key), "_rm_salt"], how).drop("_rm_salt")


def join_lookup(
    facts: DataFrame,
    dim: DataFrame,
    key: str | list[str],
    how: str = "inner",
    *,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    strategy: str = "auto",
) -> DataFrame:
    """Join ``facts`` to ``dim``, which has at most one row per ``key`` (a column or a list of them).

    ``strategy``: ``auto`` broadcasts ``dim`` when its measured size is at most
    ``broadcast_bytes`` and otherwise runs :func:`salted_join`; ``broadcast``
    and ``shuffle`` force one of the two.
    """
    if strategy == "auto":
        strategy = "broadcast" if estimated_bytes(dim) <= broadcast_bytes else "shuffle"
    if strategy == "broadcast":
        return facts.join(F.broadcast(dim), key, how)
    if strategy == "shuffle":
        return salted_join(facts, dim, key, how, rows_per_task=rows_per_task)
    raise ValueError(f"unknown join strategy: {strategy}")
