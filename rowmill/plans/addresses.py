"""Address list queries over the ``ip_lists`` table (lists 'access' and 'watch')."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators import addresses as A
from rowmill.plans.common import job_dir, write_by_status
from rowmill.sources.tables import read_table

ACCESS = "access"
WATCH = "watch"


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ip_lists")


def _list(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _lists(spark, tables_dir).where(F.col("list_name") == name)


def most_frequent_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent value of the access list."""
    return A.most_frequent(_list(spark, tables_dir, ACCESS))


def ip_frequency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per value in each list."""
    return A.value_counts(_lists(spark, tables_dir), ["list_name"])


def common_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values present in both lists."""
    return A.common_values(_list(spark, tables_dir, ACCESS), _list(spark, tables_dir, WATCH))


def ip_membership_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watch line with whether its value occurs in the access list."""
    probes = _list(spark, tables_dir, WATCH).select("path", "line_no", "line")
    return A.probe_exact(probes, _list(spark, tables_dir, ACCESS)).select(
        "path", "line_no", "line", "present"
    )


def bloom_membership_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watch line probed against a Bloom filter of the access list."""
    probes = _list(spark, tables_dir, WATCH).select("path", "line_no", "line")
    return A.bloom_membership(probes, _list(spark, tables_dir, ACCESS)).select(
        "path", "line_no", "line", "maybe_present"
    )


def approx_top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy hitters (at least 1% of lines) of the access list, in bounded memory."""
    return A.heavy_hitters(_list(spark, tables_dir, ACCESS), 0.01)


def approx_distinct_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per list."""
    return A.distinct_estimate(_lists(spark, tables_dir), ["list_name"], "distinct_est")


def hot_address_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks and addresses behind one percent or more of each list, without what hotter parts explain."""
    return A.hot_prefixes(_lists(spark, tables_dir))


def ip_list_validate(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """(path, line_no, status) per line; lines that are not ok are kept whole, in a folder per status."""
    checked = A.validate_addresses(_lists(spark, tables_dir), keep_line=True)
    checked = checked.withColumn("line", F.when(F.col("status") != "ok", F.col("line")))
    return write_by_status(checked, job_dir(spark, "ip_list_validate", out)).select("path", "line_no", "status")


# Expected-result SQL (DuckDB, over a view named ip_lists) stating what the queries
# above return, used to test them.

MOST_FREQUENT_SQL = """
SELECT line, count(*) AS n FROM ip_lists WHERE list_name = 'access'
GROUP BY line ORDER BY n DESC, line LIMIT 1
"""

VALUE_COUNTS_SQL = "SELECT list_name, line, count(*) AS n FROM ip_lists GROUP BY 1, 2"

COMMON_VALUES_SQL = """
SELECT line FROM ip_lists WHERE list_name = 'access'
INTERSECT SELECT line FROM ip_lists WHERE list_name = 'watch'
"""

EXACT_PROBE_SQL = """
SELECT path, line_no, line, line IN (SELECT line FROM ip_lists WHERE list_name = 'access') AS present
FROM ip_lists WHERE list_name = 'watch'
"""

ADDRESS_STATUS_SQL = r"""
SELECT path, line_no,
       CASE WHEN line = '' THEN 'empty'
            WHEN regexp_full_match(line,
                 '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])')
            THEN 'ok' ELSE 'invalid' END AS status
FROM ip_lists
"""

COUNTS_WITH_TOP_SQL = """
SELECT list_name, line, n, row_number() OVER (PARTITION BY list_name ORDER BY n DESC, line) = 1 AS top
FROM (SELECT list_name, line, count(*) AS n FROM ip_lists GROUP BY 1, 2)
"""

HOT_PREFIXES_SQL = f"""
WITH a AS (SELECT list_name, string_split(line, '.') AS f FROM ip_lists JOIN ({ADDRESS_STATUS_SQL}) s USING (path, line_no) WHERE status = 'ok'),
     t AS (SELECT list_name, count(*) AS total FROM a GROUP BY 1),
     c4 AS (SELECT list_name, f, count(*) AS lines, count(*) AS rest FROM a GROUP BY 1, 2),
     h4 AS (SELECT *, rest >= 0.01 * total AS hot FROM c4 JOIN t USING (list_name)),
     c3 AS (SELECT list_name, f[:3] AS f, sum(lines) AS lines, sum(CASE WHEN hot THEN 0 ELSE rest END) AS rest FROM h4 GROUP BY 1, 2),
     h3 AS (SELECT *, rest >= 0.01 * total AS hot FROM c3 JOIN t USING (list_name)),
     c2 AS (SELECT list_name, f[:2] AS f, sum(lines) AS lines, sum(CASE WHEN hot THEN 0 ELSE rest END) AS rest FROM h3 GROUP BY 1, 2),
     h2 AS (SELECT *, rest >= 0.01 * total AS hot FROM c2 JOIN t USING (list_name)),
     c1 AS (SELECT list_name, f[:1] AS f, sum(lines) AS lines, sum(CASE WHEN hot THEN 0 ELSE rest END) AS rest FROM h2 GROUP BY 1, 2),
     h1 AS (SELECT *, rest >= 0.01 * total AS hot FROM c1 JOIN t USING (list_name))
SELECT list_name, array_to_string(f, '.') AS prefix, CAST(len(f) AS INTEGER) AS parts, CAST(lines AS BIGINT) AS lines, CAST(rest AS BIGINT) AS rest
FROM (SELECT * FROM h4 UNION ALL SELECT * FROM h3 UNION ALL SELECT * FROM h2 UNION ALL SELECT * FROM h1) WHERE hot
"""
