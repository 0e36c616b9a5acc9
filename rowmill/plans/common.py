"""Shared steps of the plans: where jobs write, and reading their outputs back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.session import new_work_dir, work_root

_LOG = logging.getLogger(__name__)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small result, such as totals, once into the shared checkpoint folder.

    A job that both writes such a result and returns it reads the stored copy
    twice instead of computing the plan twice. Results as large as the input
    are written once and read back from their output instead.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, name: str, out: str | None = None) -> str:
    """``out`` if the caller named an output folder, else a fresh one for this run of job ``name``."""
    return out or new_work_dir(spark, name)


def write_by_status(df: DataFrame, out: str) -> DataFrame:
    """Write ``df`` once, with a folder for each value of ``status``, and read it back.

    Fails if ``out`` exists. A filter on ``status`` reads only its folders. The number of
    rows per status is logged, taken from the written files' metadata.
    """
    df.write.partitionBy("status").parquet(out)
    table = df.sparkSession.read.schema(df.schema).parquet(out)
    _LOG.info("%s: %s", out, {r["status"]: r["count"] for r in table.groupBy("status").count().collect()})
    return table


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line) of a text output, split at line feeds only, as it was written."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def read_tsv(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Read tab-separated lines into typed columns; fails on a field that does not convert."""
    f = F.split(F.col("line"), "\t", -1)
    return read_lines(spark, path).select(
        *[F.element_at(f, i + 1).cast(t).alias(name) for i, (name, t) in enumerate(columns)]
    )
