"""A keyed table kept as a log of per-batch upserts.

Each micro-batch writes the rows whose keys changed to ``<table>/batch=<id>``
(overwritten if the batch is replayed after a restart). Reading the table
keeps, per key, the row of the highest batch. Every so many batches the latest
rows are written to a snapshot below ``<table>/_snapshot``; from then on readers
take it and the batches after it, so reading does not slow down as a stream ages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowmill.sources import versioned

COMPACT_EVERY = 50

# State that grows with the stream is kept on the executors' disks, not in their heaps, and each batch stores its
# new files as they are, so that a restart need not replay the changes of earlier batches. Rows are not looked up only to
# count them, and old state goes with the next input instead of in a batch of its own.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start_stream(
    df_writer, checkpoint: str, once: bool, state_partitions: int | None = None, *, state_on_disk: bool = False
) -> StreamingQuery:
    """Start a query. ``state_partitions`` sets how many partitions hold its state.

    ``state_on_disk`` is for state that grows with the stream. Both are taken from the
    session when a checkpoint is first used and kept by the checkpoint afterwards; the
    session's values are restored at once.
    """
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    settings = dict(STATE_ON_DISK) if state_on_disk else {}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    spark = SparkSession.active()
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return w.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def batch_writer(table_dir: str, keys: list[str], schema: str, compact_every: int = COMPACT_EVERY):
    """A ``foreachBatch`` function writing each batch's rows to its own folder and compacting every so many batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, table_dir, keys, schema)

    return write


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All rows written so far with their ``batch`` column; empty before the first batch."""
    try:
        return spark.read.parquet(table_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], f"{schema}, batch int")
        raise


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For each key the row of its highest ``batch``, unchanged and with its ``batch``."""
    values = [c for c in rows.columns if c not in keys]
    latest = F.max_by(F.struct(*values), F.col("batch"))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*[F.col(c) if c in keys else F.col(f"_v.{c}") for c in rows.columns])


def read_log(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The last snapshot, if any, and the rows of all later batches, with their ``batch``."""
    rows = read_batches(spark, table_dir, schema)
    snapshot = versioned.read_current(spark, f"{table_dir}/_snapshot")
    # The highest batch with rows always keeps some in the snapshot, so its number tells where the log goes on.
    last = snapshot.agg(F.max("batch")).first()[0] if snapshot else None
    return rows if last is None else snapshot.unionByName(rows.where(F.col("batch") > F.lit(last)))


def compact(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Put a snapshot with the latest row of each key in the place of the log so far, and return it.

    The batches' folders stay, for runs that still read them.
    """
    return versioned.replace(latest_rows(read_log(spark, table_dir, schema), keys), f"{table_dir}/_snapshot")


def read_latest(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The table: for each key, the row written by the latest batch."""
    return latest_rows(read_log(spark, table_dir, schema), keys).drop("batch")
