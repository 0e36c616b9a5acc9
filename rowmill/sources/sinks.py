"""Text sinks: tab-joined lines without header or quoting, plain, compressed, bucketed or routed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tab_joined(*cols: Column | str) -> Column:
    """Join fields with tabs as raw text. NULL becomes '' so fields never shift."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws("\t", *parts)


def write_text(
    df: DataFrame,
    path: str,
    *cols: Column | str,
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write ``cols`` tab-joined, one line per row. By default fails if ``path`` exists.

    Rows are written in the DataFrame's order: a globally sorted frame gives
    part files in ascending order, each sorted.
    """
    out = df.select(tab_joined(*cols).alias("value")).write.mode(mode)
    if compression:
        out = out.option("compression", compression)
    out.text(path)


def write_bucketed_text(
    df: DataFrame,
    path: str,
    bucket_col: str,
    buckets: int,
    sort_cols: list[Column | str],
    *cols: Column | str,
) -> None:
    """Write one output folder ``bucket=N`` per bucket 0..buckets-1, each sorted by ``sort_cols``.

    Rows are range-partitioned on (bucket, sort keys), so a large bucket is
    written by many tasks in order instead of by one. Buckets without rows get
    an empty output, so every bucket has one. Bucket numbers outside the range
    fail the job.
    """
    checked = F.when(
        F.col(bucket_col).between(0, buckets - 1), F.col(bucket_col)
    ).otherwise(F.raise_error(F.concat(F.lit("bucket out of range: "), F.col(bucket_col).cast("string"))))
    keyed = df.withColumn(bucket_col, checked.cast("int"))
    (
        keyed.repartitionByRange(bucket_col, *sort_cols)
        .sortWithinPartitions(bucket_col, *sort_cols)
        .select(bucket_col, tab_joined(*cols).alias("value"))
        .write.mode("errorifexists")
        .partitionBy(bucket_col)
        .text(path)
    )
    spark = df.sparkSession
    # The written folders are known from the file listing alone; no data is read.
    marker = f"/{bucket_col}="
    written = {
        int(f.split(marker, 1)[1].split("/", 1)[0])
        for f in spark.read.text(path).inputFiles()
        if marker in f
    }
    for b in range(buckets):
        if b not in written:
            spark.createDataFrame([], "value string").write.mode("errorifexists").text(
                f"{path}/{bucket_col}={b}"
            )


def write_routed_text(df: DataFrame, path: str, route_col: str, *cols: Column | str) -> None:
    """Write each row to the output folder ``route=<value>`` in one pass over the data."""
    (
        df.select(route_col, tab_joined(*cols).alias("value"))
        .write.mode("errorifexists")
        .partitionBy(route_col)
        .text(path)
    )


def copy_text_if_absent(source: DataFrame, target: str) -> bool:
    """Copy the lines of a text dataset to ``target`` unless it exists; parents are created.

    Returns True when the copy was written. An existing target is left as it is.
    """
    before = _exists(source, target)
    source.select(F.col("line").alias("value")).write.mode("ignore").text(target)
    return not before


def _exists(df: DataFrame, path: str) -> bool:
    try:
        df.sparkSession.read.format("binaryFile").load(path).limit(1).count()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
