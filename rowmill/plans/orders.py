"""Order and product queries and jobs over ``order_records`` and ``product_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators import products as P
from rowmill.operators.joins import join_lookup
from rowmill.plans.common import job_dir, read_lines, read_tsv, write_by_status
from rowmill.sources import versioned
from rowmill.sources.sinks import write_text
from rowmill.sources.tables import read_table
from rowmill.sources.text import read_numbered_lines, tag_by_file_name


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.order_lines(read_table(spark, tables_dir, "order_records"))


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.product_lines(read_table(spark, tables_dir, "product_catalog"))


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(pid, name) from each pid's last product line."""
    return P.product_table(_products(spark, tables_dir), keep="last")


def product_dimension_build(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build the lookup table and store it for later joins, in place of any earlier one.

    ``out`` keeps every version; ``versioned.read_current`` gives the last one, and joins
    that are running go on with theirs.
    """
    return versioned.replace(product_dimension(spark, tables_dir), job_dir(spark, "product_dimension_build", out))


def product_lookup_join_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append the product name to each whole order line; orders without a product are dropped.

    The product table is built once, stored as a side file and broadcast to
    every task after its size is checked, so order lines are never shuffled.
    """
    table = product_dimension_build(spark, tables_dir)
    joined = P.lookup_join(_orders(spark, tables_dir), table, strategy="auto")
    path = job_dir(spark, "product_lookup_join_job", out)
    write_text(joined, path, "line", "name")
    return read_lines(spark, path)


def product_shuffle_join_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Join orders to products read from one mixed folder, told apart by file name.

    Each pid takes its first product line. The join shuffles both sides on
    pid; product ids with very many orders are spread over several tasks.
    """
    mixed = read_table(spark, tables_dir, "order_records").unionByName(
        read_table(spark, tables_dir, "product_catalog")
    )
    return _write_joined(join_mixed_lines(mixed), job_dir(spark, "product_shuffle_join_job", out))


def join_mixed_lines(mixed: DataFrame) -> DataFrame:
    """Order lines with their product's first name, from ``path, line_no, line`` of both kinds of files."""
    tagged = tag_by_file_name(mixed, P.PRODUCT_FILE_MARK, "product", "order")
    products = P.product_lines(tagged.where(F.col("tag") == "product").drop("tag"))
    orders = P.order_lines(tagged.where(F.col("tag") == "order").drop("tag"))
    table = P.product_table(products, keep="first")
    return join_lookup(orders.select("pid", "order_id", "amount"), table, "pid", "inner", strategy="shuffle")


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose pid has no product line."""
    orphans = P.orphan_orders(_orders(spark, tables_dir), _products(spark, tables_dir))
    return orphans.select("path", "line_no", "order_id", "pid")


def duplicate_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids on more than one product line, with names in file order."""
    return P.duplicate_product_keys(_products(spark, tables_dir))


def product_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines and amount totals per product, with the product name."""
    return P.order_totals(_orders(spark, tables_dir), product_dimension(spark, tables_dir))


def order_counts_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines per pid with share and rank, to show hot keys."""
    return P.order_counts(_orders(spark, tables_dir))


def order_line_validate(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """(path, line_no, status) per order line; lines that are not ok are kept whole, in a folder per status."""
    checked = P.validate_orders(read_table(spark, tables_dir, "order_records"), _products(spark, tables_dir))
    text = F.when(F.col("status") != "ok", F.col("line"))
    return write_by_status(checked.withColumn("line", text), job_dir(spark, "order_line_validate", out)).select("path", "line_no", "status")


def duplicate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines that repeat an earlier line of their file, with that line's number."""
    return P.repeated_lines(_orders(spark, tables_dir))


def stratified_order_sample(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 0) -> DataFrame:
    """``k`` random order lines of every product, the same ones for the same seed."""
    return P.sample_per_product(_orders(spark, tables_dir), k, seed)


def similar_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products whose names share more than half of their words."""
    return P.similar_names(product_dimension(spark, tables_dir))


def mixed_folder_join_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Join the order and product files of one text folder, told apart by file name."""
    path = job_dir(spark, "mixed_folder_join_job", out)
    return _write_joined(join_mixed_lines(read_numbered_lines(spark, folder)), path)


def _write_joined(joined: DataFrame, path: str) -> DataFrame:
    columns = ["pid", "order_id", "amount", "name"]
    write_text(joined, path, *columns)
    return read_tsv(joined.sparkSession, path, [(c, "string") for c in columns])


def _latest(rows: DataFrame) -> DataFrame:
    return P.latest_by_order_id(rows)


def merge_order_lines(spark: SparkSession, table_dir: str, lines: DataFrame) -> DataFrame:
    """Upsert order lines into the orders table at ``table_dir``, keyed by order_id.

    A later line (by path, then line_no) replaces the stored row; applying
    the same lines again changes nothing. Returns the table after the merge.
    """
    return versioned.merge(spark, table_dir, lines, lambda new: _latest(P.order_lines(new)), _latest)


def order_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all order lines into a fresh orders table and return it."""
    table_dir = job_dir(spark, "orders_table")
    return merge_order_lines(spark, table_dir, read_table(spark, tables_dir, "order_records")).select(
        "order_id", "pid", "amount", "path", "line_no"
    )


# Expected-result SQL (DuckDB, over views named order_records and product_catalog)
# stating what the queries above return, used to test them.

ORDER_FIELDS_SQL = r"""
SELECT path, line_no, line, len(f) AS n_fields, f[1] AS order_id, f[2] AS pid, coalesce(f[3], '') AS amount
FROM (SELECT *, CASE WHEN line = '' THEN [''] ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
      FROM order_records)
"""

ORDER_LINES_SQL = f"SELECT * FROM ({ORDER_FIELDS_SQL}) WHERE n_fields >= 2"

PRODUCT_LINES_SQL = r"""
SELECT path, line_no, f[1] AS pid, coalesce(f[2], '') AS name
FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM product_catalog
      WHERE regexp_replace(line, '\t+$', '') <> '')
"""

LAST_NAME_TABLE_SQL = f"""
SELECT pid, name FROM (
  SELECT pid, name, row_number() OVER (PARTITION BY pid ORDER BY path DESC, line_no DESC) AS r
  FROM ({PRODUCT_LINES_SQL})) WHERE r = 1
"""

FIRST_NAME_TABLE_SQL = f"""
SELECT pid, name FROM (
  SELECT pid, name, row_number() OVER (PARTITION BY pid ORDER BY path, line_no) AS r
  FROM ({PRODUCT_LINES_SQL})) WHERE r = 1
"""

LOOKUP_JOIN_LINES_SQL = f"""
SELECT o.line || chr(9) || d.name AS line FROM ({ORDER_LINES_SQL}) o JOIN ({LAST_NAME_TABLE_SQL}) d USING (pid)
"""

SHUFFLE_JOIN_ROWS_SQL = f"""
SELECT pid, o.order_id, o.amount, d.name FROM ({ORDER_LINES_SQL}) o JOIN ({FIRST_NAME_TABLE_SQL}) d USING (pid)
"""

ORPHAN_ORDERS_SQL = f"""
SELECT path, line_no, order_id, pid FROM ({ORDER_LINES_SQL})
WHERE pid NOT IN (SELECT pid FROM ({PRODUCT_LINES_SQL}))
"""

DUPLICATE_KEYS_SQL = f"""
SELECT pid, count(*) AS lines, list(name ORDER BY path, line_no) AS names,
       list(name ORDER BY path, line_no)[1] AS first_name,
       list(name ORDER BY path DESC, line_no DESC)[1] AS last_name
FROM ({PRODUCT_LINES_SQL}) GROUP BY pid HAVING count(*) > 1
"""

ORDER_TOTALS_SQL = f"""
SELECT pid, d.name, count(*) AS orders,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(amount, '[0-9]+(\\.[0-9]+)?')
                              THEN CAST(amount AS DECIMAL(38, 9)) END), 0) AS DOUBLE) AS amount_total
FROM ({ORDER_LINES_SQL}) o JOIN ({LAST_NAME_TABLE_SQL}) d USING (pid) GROUP BY pid, d.name
"""

ORDER_COUNTS_SQL = f"""
SELECT pid, orders, orders / (SELECT count(*) FROM ({ORDER_LINES_SQL}))::DOUBLE AS share,
       row_number() OVER (ORDER BY orders DESC, pid) AS pos
FROM (SELECT pid, count(*) AS orders FROM ({ORDER_LINES_SQL}) GROUP BY pid)
"""

ORDER_STATUS_SQL = f"""
SELECT path, line_no,
       CASE WHEN n_fields < 2 THEN 'malformed'
            WHEN n_fields < 3 OR NOT regexp_full_match(amount, '[0-9]+') THEN 'bad_amount'
            WHEN pid NOT IN (SELECT pid FROM ({PRODUCT_LINES_SQL})) THEN 'unknown_product'
            ELSE 'ok' END AS status
FROM ({ORDER_FIELDS_SQL})
"""

REPEATED_ORDER_LINES_SQL = f"""
SELECT * FROM (SELECT path, line_no, min(line_no) OVER (PARTITION BY path, line) AS first_line_no, line
               FROM ({ORDER_LINES_SQL})) WHERE line_no > first_line_no
"""

LATEST_ORDERS_SQL = f"""
SELECT order_id, pid, amount, path, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY path DESC, line_no DESC) AS r
  FROM ({ORDER_LINES_SQL})) WHERE r = 1
"""

ENRICHED_ORDERS_SQL = f"""
SELECT o.path, o.line_no, o.order_id, pid, o.amount, d.name
FROM ({ORDER_LINES_SQL}) o JOIN ({LAST_NAME_TABLE_SQL}) d USING (pid)
"""

SIMILAR_NAMES_SQL = f"""
WITH w AS (SELECT pid, name, list_distinct(list_filter(
             regexp_split_to_array(lower(name), '[\\x09-\\x0D\\x20]+'), lambda x: x <> '')) AS words
           FROM ({LAST_NAME_TABLE_SQL})),
     e AS (SELECT pid, name, len(words) AS n, unnest(words) AS word FROM w)
SELECT a.pid AS pid_a, b.pid AS pid_b, any_value(a.name) AS name_a, any_value(b.name) AS name_b,
       count(*)::DOUBLE / (any_value(a.n) + any_value(b.n) - count(*)) AS similarity
FROM e a JOIN e b USING (word) WHERE a.pid < b.pid GROUP BY a.pid, b.pid
HAVING 2 * count(*) > any_value(a.n) + any_value(b.n) - count(*)
"""
