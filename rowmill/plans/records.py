"""Loading folders of raw record files into the tables that the other jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.plans.common import job_dir
from rowmill.sources.text import read_numbered_lines


def load_record_folders(spark: SparkSession, folders: dict[str, str], out: str | None = None, name: Column | None = None) -> DataFrame:
    """Write the numbered lines of text folders as named tables; returns (source, path, line_no, line) of all.

    ``folders`` gives the folder of each table, such as ``traffic_log``, ``order_records``,
    ``product_catalog`` or ``score_sheets``. ``out`` is then a tables folder for the traffic,
    order and score jobs. Lines are kept as they are; the time a file was written becomes
    its time of arrival. ``name`` is explained at ``read_numbered_lines``.
    """
    out = job_dir(spark, "load_record_folders", out)
    tables = []
    for source, folder in folders.items():
        path = f"{out}/{source}.parquet"
        read_numbered_lines(spark, folder, name).write.parquet(path)
        tables.append(spark.read.parquet(path).select(F.lit(source).alias("source"), "path", "line_no", "line"))
    return reduce(DataFrame.union, tables)


# Expected-result SQL (DuckDB): every line in the order of its file, numbered anew.
NUMBERED_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, path, row_number() OVER (PARTITION BY path ORDER BY line_no) AS line_no, line FROM {t}"
    for t in ("traffic_log", "order_records", "product_catalog", "score_sheets")
)
