"""Ten-minute traffic windows per phone over a stream, with late lines set aside.

A line is late by its own event time and arrival alone. No watermark is involved:
one would follow the largest event time seen, so that a single line from a clock
in the future, or a file delivered out of order, would silently drop good lines.
Instead arrivals tell when a window is complete: once a line has arrived later
than the window's end plus the allowed delay, whatever still belonged to it has
arrived before. Should a file be delivered after that, the window is written
again with the lines added.

Layout below ``out_dir``, each with one folder per batch that a replayed batch
replaces: ``sums`` (running sums of the windows that were open or got lines),
``arrivals`` (the latest arrival so far), ``windows`` (completed windows) and
``late`` (late lines). A batch reads the sums and arrival of the batch before it,
and finished windows only if late deliveries change them: its cost follows the
open windows, not the age of the stream.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowmill.operators import traffic as T
from rowmill.streaming.keyed_log import latest_rows, read_batches, read_latest, start_stream

WINDOW_SCHEMA = "window_start timestamp_ntz, phone string, lines bigint, up bigint, down bigint, total bigint"
LATE_SCHEMA = "path string, line_no bigint, line string, arrived timestamp_ntz, event_time timestamp_ntz"
_KEYS = ["window_start", "phone"]


def _sum_windows(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy(*_KEYS).agg(*[F.sum(c).alias(c) for c in ("lines", "up", "down")])
    return sums.withColumn("total", F.col("up") + F.col("down"))


def _complete_at(window_minutes: int, max_delay_minutes: int) -> Column:
    """Arrivals from this time on cannot belong to the window."""
    return F.expr(f"timestampadd(MINUTE, {window_minutes + max_delay_minutes}, window_start)")


def _is_complete(complete_at: Column, latest_arrival: datetime | None) -> Column:
    return F.coalesce(complete_at <= _moment(latest_arrival), F.lit(False))


def _moment(value: datetime | None) -> Column:
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def traffic_windows(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    window_minutes: int = 10,
    max_delay_minutes: int = 30,
    once: bool = True,
) -> StreamingQuery:
    """Start the stream over ``lines`` (``path, line_no, line, arrived``).

    A line counts for the window of its event time, unless that lies more than
    ``max_delay_minutes`` before its arrival; then it goes to ``late``.
    """
    delay = F.expr("timestampdiff(MICROSECOND, event_time, arrived)")
    late = F.coalesce(delay > max_delay_minutes * 60_000_000, F.lit(False))
    complete_at = _complete_at(window_minutes, max_delay_minutes)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def folder(name: str, number: int) -> str:
            return f"{out_dir}/{name}/batch={number}"

        records = T.traffic_records(batch.withColumn("arrived", F.col("arrived").cast("timestamp_ntz")))
        records = records.where("event_time is not null").withColumns(
            {"late": late, "window_start": F.window("event_time", f"{window_minutes} minutes")["start"]}
        )
        # Only late lines are delivered as read, so no others are held.
        as_read = [F.when(F.col("late"), F.col(c)).alias(c) for c in ("path", "line_no", "line", "event_time")]
        records = records.select(*_KEYS, "up", "down", "arrived", "late", *as_read).persist()
        late_lines = records.where("late").select("path", "line_no", "line", "arrived", "event_time")
        late_lines.write.mode("overwrite").parquet(folder("late", batch_id))

        before, sums = None, records.where("not late").select(*_KEYS, F.lit(1).alias("lines"), "up", "down")
        if batch_id > 0:
            before = spark.read.parquet(folder("arrivals", batch_id - 1)).first()["arrived"]
            carried = spark.read.parquet(folder("sums", batch_id - 1)).where(~_is_complete(complete_at, before))
            sums = sums.union(carried.select(sums.columns))
        is_changed = ~F.col("late") & _is_complete(complete_at, before)
        changed, reopened = records.where(is_changed), F.when(is_changed, F.col("window_start"))
        seen, first, last = records.agg(F.max("arrived"), F.min(reopened), F.max(reopened)).first()
        if first is not None:
            done = read_batches(spark, f"{out_dir}/windows", WINDOW_SCHEMA).where(F.col("batch") < batch_id)
            done = done.where(F.col("window_start").between(_moment(first), _moment(last)))
            done = latest_rows(done, _KEYS).join(changed.select(*_KEYS).distinct(), _KEYS, "left_semi")
            sums = sums.union(done.select(sums.columns))
        _sum_windows(sums).write.mode("overwrite").parquet(folder("sums", batch_id))
        records.unpersist()

        now = max((t for t in (before, seen) if t is not None), default=None)
        completed = spark.read.parquet(folder("sums", batch_id)).where(_is_complete(complete_at, now))
        completed.write.mode("overwrite").parquet(folder("windows", batch_id))
        latest = spark.range(1).select(_moment(now).alias("arrived"))
        latest.write.mode("overwrite").parquet(folder("arrivals", batch_id))

    return start_stream(lines.writeStream.foreachBatch(write), checkpoint, once)


def read_traffic_windows(
    spark: SparkSession, out_dir: str, *, ended: bool = False, window_minutes: int = 10, max_delay_minutes: int = 30
) -> DataFrame:
    """(window_start, phone, lines, up, down, total) of the completed windows.

    With ``ended`` no more input is to come, so the windows still open are added.
    """
    windows = read_latest(spark, f"{out_dir}/windows", _KEYS, WINDOW_SCHEMA)
    if not ended:
        return windows
    last = read_batches(spark, f"{out_dir}/arrivals", "arrived timestamp_ntz").orderBy(F.desc("batch")).first()
    if last is None:
        return windows
    complete = _is_complete(_complete_at(window_minutes, max_delay_minutes), last["arrived"])
    still_open = spark.read.parquet(f"{out_dir}/sums/batch={last['batch']}").where(~complete)
    return windows.unionByName(still_open)


def read_late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """(path, line_no, line, arrived, event_time) of every late line, as read."""
    return read_batches(spark, f"{out_dir}/late", LATE_SCHEMA).drop("batch")
