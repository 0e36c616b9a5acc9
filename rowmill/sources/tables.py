"""Named Parquet tables in one folder, read with their declared columns only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each raw table carries; reading through this list keeps the scan pruned
# to what the jobs use and fails early if a file lacks a column.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "traffic_log": ("path", "line_no", "line", "arrived"),
    "order_records": ("path", "line_no", "line"),
    "product_catalog": ("path", "line_no", "line"),
    "score_sheets": ("path", "line_no", "line"),
    "text_files": ("path", "content", "modified"),
    "ip_lists": ("list_name", "path", "line_no", "line"),
    "fs_manifest": ("file_id", "path", "is_dir", "length", "modified", "owner", "replication"),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir/name.parquet``."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
