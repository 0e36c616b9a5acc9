"""A keyed table kept as full snapshots plus a commit log, for upserts without a table format.

Layout below ``table_dir``::

    versions/<name>/   the whole table after one merge (Parquet)
    sources/<name>/    the files merged by it, each with its last merged line number
    commits/           one row per committed merge: its number and name

A merge writes its snapshot and file list under a new name first and appends the
commit row last. A run stopped before the commit leaves folders nobody reads.
Lines already merged are skipped, so merging the same batch twice changes
nothing, and of a file that has grown only the new lines count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators.joins import join_lookup


def committed_merges(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the merges committed so far, oldest first (empty for a new table)."""
    try:
        rows = spark.read.parquet(f"{table_dir}/commits").orderBy("number").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise
    return [r["name"] for r in rows]


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table as of its last committed merge, or None before the first."""
    merges = committed_merges(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/versions/{merges[-1]}") if merges else None


def merged_files(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """(path, last_line) of every file merged so far, or None before the first merge."""
    merges = committed_merges(spark, table_dir)
    if not merges:
        return None
    files = spark.read.parquet(*[f"{table_dir}/sources/{m}" for m in merges])
    return files.groupBy("path").agg(F.max("last_line").alias("last_line"))


def merge(
    spark: SparkSession,
    table_dir: str,
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    reduce: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge raw ``lines`` (with ``path`` and ``line_no``) and return the table afterwards.

    ``parse`` turns the lines not merged before into table rows; ``reduce``
    turns old and new rows into one per key, e.g. by summing or by keeping
    the latest. Files without a usable line are recorded too.
    """
    merges = committed_merges(spark, table_dir)
    done = merged_files(spark, table_dir)
    if done is not None:
        # One large file may hold many lines: the lookup join salts such paths.
        known = join_lookup(lines, done.withColumnRenamed("last_line", "_last_line"), "path", "left")
        lines = known.where("_last_line is null or line_no > _last_line").drop("_last_line")
    name = uuid.uuid4().hex
    files = lines.groupBy("path").agg(F.max("line_no").alias("last_line"))
    files.write.parquet(f"{table_dir}/sources/{name}")
    current = read_current(spark, table_dir)
    if current is not None and spark.read.parquet(f"{table_dir}/sources/{name}").isEmpty():
        return current
    rows = parse(lines)
    combined = rows if current is None else current.unionByName(rows, allowMissingColumns=True)
    return _commit(reduce(combined), table_dir, len(merges), name)


def _commit(table: DataFrame, table_dir: str, number: int, name: str) -> DataFrame:
    spark = table.sparkSession
    table.write.parquet(f"{table_dir}/versions/{name}")
    commit = spark.createDataFrame([(number, name)], "number int, name string")
    commit.coalesce(1).write.mode("append").parquet(f"{table_dir}/commits")
    return spark.read.parquet(f"{table_dir}/versions/{name}")


def replace(table: DataFrame, table_dir: str) -> DataFrame:
    """Make ``table`` the current version at ``table_dir`` and return it as stored; earlier versions stay readable."""
    return _commit(table, table_dir, len(committed_merges(table.sparkSession, table_dir)), uuid.uuid4().hex)
