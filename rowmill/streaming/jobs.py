"""Streaming jobs over raw traffic lines, address lines, order lines and text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from rowmill.functions.text import content_lines
from rowmill.operators import traffic as T
from rowmill.operators.products import order_lines
from rowmill.operators.words import words_of_files
from rowmill.operators.joins import DEFAULT_BROADCAST_BYTES, estimated_bytes, join_lookup
from rowmill.session import work_root
from rowmill.streaming.keyed_log import batch_writer, read_batches, read_latest, start_stream

TOTALS_SCHEMA = "phone string, up bigint, down bigint, total bigint"
WORDS_SCHEMA = "word string, n bigint"
IP_SCHEMA = "list_name string, line string, n bigint"
WATCHED_SCHEMA = "path string, line_no bigint, phone string, ip string, arrived timestamp_ntz"
FIRST_LINES_SCHEMA = "line string, first_path string, first_line_no bigint"


def traffic_totals(
    lines: DataFrame,
    table_dir: str,
    checkpoint: str,
    *,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running per-phone totals upserted into the keyed table at ``table_dir``.

    Sums live in the state store of the checkpoint; each batch writes only
    the phones it changed.
    """
    totals = T.phone_totals(T.traffic_records(lines))
    writer = totals.writeStream.outputMode("update").foreachBatch(batch_writer(table_dir, ["phone"], TOTALS_SCHEMA))
    return start_stream(writer, checkpoint, once, state_partitions)


def read_traffic_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_latest(spark, table_dir, ["phone"], TOTALS_SCHEMA)


def word_counts(
    files: DataFrame,
    table_dir: str,
    checkpoint: str,
    *,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running word counts over streamed whole files, upserted by word."""
    counts = words_of_files(files).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(table_dir, ["word"], WORDS_SCHEMA))
    return start_stream(writer, checkpoint, once, state_partitions)


def read_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_latest(spark, table_dir, ["word"], WORDS_SCHEMA)


def address_counts(
    lines: DataFrame,
    table_dir: str,
    checkpoint: str,
    *,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running counts per (list_name, line), upserted in place."""
    counts = lines.groupBy("list_name", "line").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(table_dir, ["list_name", "line"], IP_SCHEMA))
    return start_stream(writer, checkpoint, once, state_partitions)


def read_address_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """(list_name, line, n, top): top marks each list's most frequent value, ties to the smallest."""
    counts = read_latest(spark, table_dir, ["list_name", "line"], IP_SCHEMA)
    best = counts.groupBy("list_name").agg(
        F.min_by("line", F.struct((-F.col("n")).alias("neg_n"), F.col("line").alias("line"))).alias("_top")
    )
    return join_lookup(counts, best, "list_name", "left").select(
        "list_name", "line", "n", F.coalesce(F.col("line") == F.col("_top"), F.lit(False)).alias("top")
    )


def _write_new_lines(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("_seen_from") == F.col("_seen_to")).select(
            "line",
            F.col("_first.path").alias("first_path"),
            F.col("_first.line_no").alias("first_line_no"),
        )
        fresh.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    return write


def distinct_lines(
    files: DataFrame,
    table_dir: str,
    checkpoint: str,
    *,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Each distinct line written once, with the file and line number where it first appeared.

    The set of lines seen so far lives in the state store. Per line the state
    keeps its earliest occurrence (modified, path, line number) and the first
    and last micro-batch times that touched it; a batch writes the lines whose
    first and last times are both its own, i.e. the lines it saw first. Batch
    times are kept in the checkpoint, so a replayed batch writes the same rows.
    """
    lines = files.select(
        "path", "modified", F.posexplode(content_lines("content")).alias("pos", "line")
    ).withColumn("_batch_time", F.current_timestamp())
    first = lines.groupBy("line").agg(
        F.min(
            F.struct("modified", "path", (F.col("pos") + 1).cast("bigint").alias("line_no"))
        ).alias("_first"),
        F.min("_batch_time").alias("_seen_from"),
        F.max("_batch_time").alias("_seen_to"),
    )
    writer = first.writeStream.outputMode("update").foreachBatch(_write_new_lines(table_dir))
    return start_stream(writer, checkpoint, once, state_partitions, state_on_disk=True)


def read_first_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, table_dir, FIRST_LINES_SCHEMA).drop("batch")


def watched_traffic(
    lines: DataFrame,
    watched: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    within: str = "7 days",
    max_disorder: str = "1 hour",
    spread: int = 8,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Each streamed traffic line whose address is on the streamed watch list, once.

    ``lines`` has ``path, line_no, line, arrived`` and ``watched`` has ``line`` (an address) and
    ``arrived``. A line counts if some watch entry for its address arrives at most ``within``
    before or after it. Lines and entries wait for each other in the checkpoint's state, which
    drops them once the slower of the two streams has passed ``within``; so it does not matter
    which stream runs ahead. Files may arrive out of order by up to ``max_disorder``. The
    lines of one address are spread over ``spread`` tasks, each with its own copy of the entries.
    """
    part = F.pmod(F.hash("path", "line_no"), F.lit(spread))
    seen = T.phone_addresses(lines).withColumns({"_time": _instant(lines, "arrived"), "_part": part})
    # An entry looks at every waiting line of its address, so a repeated one would only repeat that work.
    entries = watched.select(F.col("line").alias("_ip"), _instant(watched, "arrived").alias("_listed"))
    entries = entries.withWatermark("_listed", max_disorder).dropDuplicates(["_ip", "_listed"])
    entries = entries.withColumn("_entry_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    near = F.expr(
        f"ip = _ip and _part = _entry_part and _listed >= _time - interval {within} and _listed <= _time + interval {within}"
    )
    found = seen.withWatermark("_time", max_disorder).join(entries, near, "left_semi")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    found = found.select("path", "line_no", "phone", "ip", "arrived")
    return start_stream(found.writeStream.foreachBatch(write), checkpoint, once, state_partitions, state_on_disk=True)


def _instant(df: DataFrame, name: str) -> Column:
    """Column ``name`` as a point in time, as watermarks need it; times without a zone are taken as UTC."""
    if df.schema[name].dataType == TimestampType():
        return F.col(name)
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {name})"))


def read_watched_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, WATCHED_SCHEMA).drop("batch")


def order_enrichment(
    orders: DataFrame,
    products: DataFrame,
    out_dir: str,
    unmatched_dir: str,
    checkpoint: str,
    *,
    once: bool = True,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> StreamingQuery:
    """Enrich streamed order lines with names from the static ``products`` table (pid, name).

    Matched lines go to ``out_dir`` and unmatched ones to ``unmatched_dir``,
    both per batch. The product table is stored once at the start. It is broadcast
    when its measured size allows, otherwise joined by shuffle with busy
    products spread over tasks.
    """
    work_root(products.sparkSession)
    table = products.checkpoint()
    strategy = "broadcast" if estimated_bytes(table) <= broadcast_bytes else "shuffle"
    table = table.withColumn("_hit", F.lit(True))
    parsed = order_lines(orders).select("path", "line_no", "order_id", "pid", "amount")

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = join_lookup(batch, table, "pid", "left", strategy=strategy)
        # Reading a batch twice costs less than holding it in memory, but shuffling it twice does not.
        if strategy == "shuffle":
            keyed.persist()
        keyed.where(F.col("_hit").isNotNull()).select(
            "path", "line_no", "order_id", "pid", "amount", "name"
        ).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        keyed.where(F.col("_hit").isNull()).select("path", "line_no", "order_id", "pid", "amount").write.mode(
            "overwrite"
        ).parquet(f"{unmatched_dir}/batch={batch_id}")
        if strategy == "shuffle":
            keyed.unpersist()

    return start_stream(parsed.writeStream.foreachBatch(write), checkpoint, once)
