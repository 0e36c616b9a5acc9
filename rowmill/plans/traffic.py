"""Traffic log queries and jobs over the ``traffic_log`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.operators import traffic as T
from rowmill.plans.common import job_dir, materialize, read_tsv, write_by_status
from rowmill.sources import versioned
from rowmill.sources.sinks import write_bucketed_text, write_text
from rowmill.sources.tables import read_table

TOTALS_COLUMNS = [("phone", "string"), ("up", "bigint"), ("down", "bigint"), ("total", "bigint")]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_log")


def traffic_records_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows (path, line_no, phone, up, down, total) of kept lines."""
    return T.traffic_records(_lines(spark, tables_dir)).select(
        "path", "line_no", "phone", "up", "down", "total"
    )


def _by_status(lines: DataFrame, out: str, *columns: str) -> DataFrame:
    """Parse the log once into a folder per status; only malformed lines keep their text."""
    text = F.when(F.col("status") == "malformed", F.col("line")).alias("line")
    return write_by_status(T.traffic_fields(lines).select("path", "line_no", *columns, text, "status"), out)


def traffic_records_parsed_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the typed rows as a Parquet table, with malformed lines in a folder of their own."""
    out = job_dir(spark, "traffic_records_parsed_job", out)
    rows = _by_status(_lines(spark, tables_dir), out, "phone", "up", "down", "total")
    return rows.where("status = 'ok'").select("path", "line_no", "phone", "up", "down", "total")


def traffic_log_validate(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """(path, line_no, status) for every line; malformed lines are kept whole in ``status=malformed``."""
    return _by_status(_lines(spark, tables_dir), job_dir(spark, "traffic_log_validate", out)).select("path", "line_no", "status")


def traffic_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(status, lines): how many log lines are ok, have a bad phone or are malformed."""
    return T.traffic_fields(_lines(spark, tables_dir)).groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(phone, up, down, total) per phone."""
    return T.phone_totals(T.traffic_records(_lines(spark, tables_dir)))


def write_traffic_totals(totals: DataFrame, out: str) -> None:
    """Write 'phone, up, down, total' lines; fails if ``out`` exists."""
    write_text(totals, out, "phone", "up", "down", "total")


def traffic_totals_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Parse the log, total per phone and write tab-separated phone, up, down, total."""
    totals = materialize(traffic_totals(spark, tables_dir))
    write_traffic_totals(totals, job_dir(spark, "traffic_totals_job", out))
    return totals


def traffic_sorted_report_job(spark: SparkSession, totals_path: str, out: str | None = None) -> DataFrame:
    """Read per-phone totals text and write it sorted by total desc, up asc, phone asc.

    The total is read, not recomputed. Returns the rows with their pos.
    """
    totals = read_tsv(spark, totals_path, TOTALS_COLUMNS)
    report = materialize(T.sorted_report(totals))
    write_text(report.orderBy("pos"), job_dir(spark, "traffic_sorted_report_job", out), "phone", "up", "down", "total")
    return report


def traffic_prefix_buckets_job(spark: SparkSession, totals_path: str, out: str | None = None) -> DataFrame:
    """Read per-phone totals text and write five outputs by phone prefix, each in report order."""
    totals = read_tsv(spark, totals_path, TOTALS_COLUMNS)
    report = materialize(T.bucketed_report(totals))
    write_bucketed_text(
        report,
        job_dir(spark, "traffic_prefix_buckets_job", out),
        "bucket",
        5,
        ["pos"],
        "phone",
        "up",
        "down",
        "total",
    )
    return report


def traffic_sessions_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write each phone's sessions, separated by more than thirty minutes without traffic, as a table."""
    path = job_dir(spark, "traffic_sessions_job", out)
    T.phone_sessions(T.traffic_records(_lines(spark, tables_dir))).write.parquet(path)
    return spark.read.parquet(path)


def watched_address_traffic_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write which phones had traffic on addresses of the watch list, and how much."""
    path = job_dir(spark, "watched_address_traffic_job", out)
    watched = read_table(spark, tables_dir, "ip_lists").where("list_name = 'watch'")
    T.watched_traffic(T.traffic_records(_lines(spark, tables_dir)), watched).write.parquet(path)
    return spark.read.parquet(path)


def traffic_asof_previous_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each traffic line with the address its phone used last before."""
    return T.previous_addresses(T.phone_moments(_lines(spark, tables_dir)))


def overlapping_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how long two phones were active in one network at the same time."""
    return T.network_overlaps(T.phone_moments(_lines(spark, tables_dir)))


def traffic_cube_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write traffic totals by day, gateway and phone prefix with all subtotals as a table."""
    path = job_dir(spark, "traffic_cube_report", out)
    T.traffic_cube(T.traffic_records(_lines(spark, tables_dir))).write.parquet(path)
    return spark.read.parquet(path)


def traffic_top_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten phones with most total traffic."""
    return T.top_phones(traffic_totals(spark, tables_dir), 10)


def traffic_prefix_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per phone-prefix bucket."""
    return T.prefix_totals(T.traffic_records(_lines(spark, tables_dir)))


def traffic_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per phone and UTC day of the record's event time."""
    return T.daily_phone_totals(T.traffic_records(_lines(spark, tables_dir)))


def late_traffic_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrived more than thirty minutes after their event time."""
    return T.late_lines(_lines(spark, tables_dir), 30)


def approx_distinct_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct kept phones."""
    records = T.traffic_records(_lines(spark, tables_dir))
    return records.select(F.approx_count_distinct("phone", 0.01).cast("double").alias("phones"))


def approx_traffic_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of per-phone total traffic."""
    return T.per_phone_quantiles(traffic_totals(spark, tables_dir), [0.5, 0.9, 0.99])


def _sum_totals(rows: DataFrame) -> DataFrame:
    return T.phone_totals(rows.select("phone", "up", "down"))


def merge_traffic_files(spark: SparkSession, table_dir: str, lines: DataFrame) -> DataFrame:
    """Merge traffic log lines into the per-phone totals table at ``table_dir``.

    Lines merged before are skipped (the table records how far each file was
    merged), so a rerun after a stop, or a repeated batch, never counts a line
    twice. Returns the table after the merge.
    """
    return versioned.merge(spark, table_dir, lines, lambda new: _sum_totals(T.traffic_records(new)), _sum_totals)


# Expected-result SQL (DuckDB, over a view named traffic_log) stating what the
# queries above return, used to test them.

# Fields of every line: trailing empty fields dropped, up/down read from the end.
TRAFFIC_FIELDS_SQL = r"""
SELECT path, line_no, line, arrived, f[2] AS phone, f[3] AS time_text,
       CASE WHEN len(f) >= 3 AND regexp_full_match(f[-3], ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(f[-3]) AS BIGINT) END AS up,
       CASE WHEN len(f) >= 3 AND regexp_full_match(f[-2], ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(trim(f[-2]) AS BIGINT) END AS down,
       CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_STRPTIME(f[3], '%Y-%m-%d %H:%M:%S') END AS event_time
FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM traffic_log)
"""

TRAFFIC_RECORDS_SQL = f"""
SELECT path, line_no, phone, up, down, up + down AS total
FROM ({TRAFFIC_FIELDS_SQL}) WHERE up IS NOT NULL AND down IS NOT NULL AND length(phone) = 11
"""

TRAFFIC_STATUS_SQL = f"""
SELECT path, line_no,
       CASE WHEN up IS NULL OR down IS NULL THEN 'malformed'
            WHEN length(phone) <> 11 THEN 'bad_phone' ELSE 'ok' END AS status
FROM ({TRAFFIC_FIELDS_SQL})
"""

PHONE_TOTALS_SQL = f"""
SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM ({TRAFFIC_RECORDS_SQL}) GROUP BY phone
"""

SORTED_REPORT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total DESC, up, phone) AS pos FROM ({PHONE_TOTALS_SQL})
"""

PREFIX_BUCKET_REPORT_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY total DESC, up, phone) AS pos FROM (
  SELECT *, CAST(CASE substr(phone, 1, 3) WHEN '135' THEN 0 WHEN '136' THEN 1 WHEN '137' THEN 2
                 WHEN '138' THEN 3 ELSE 4 END AS INTEGER) AS bucket FROM ({PHONE_TOTALS_SQL}))
"""

TOP_PHONES_SQL = f"SELECT * FROM ({SORTED_REPORT_SQL}) WHERE pos <= 10"

PREFIX_TOTALS_SQL = f"""
SELECT bucket, count(DISTINCT phone) AS phones, CAST(sum(up) AS BIGINT) AS up,
       CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM (SELECT *, CAST(CASE substr(phone, 1, 3) WHEN '135' THEN 0 WHEN '136' THEN 1 WHEN '137' THEN 2
                     WHEN '138' THEN 3 ELSE 4 END AS INTEGER) AS bucket FROM ({TRAFFIC_RECORDS_SQL}))
GROUP BY bucket
"""

EVENT_RECORDS_SQL = f"""
SELECT * FROM ({TRAFFIC_FIELDS_SQL})
WHERE up IS NOT NULL AND down IS NOT NULL AND length(phone) = 11 AND event_time IS NOT NULL
"""

SESSIONS_SQL = f"""
SELECT phone, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS lines,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM (SELECT *, sum(starts) OVER (PARTITION BY phone ORDER BY event_time) AS session FROM (
        SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY phone ORDER BY event_time)
                            <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM ({EVENT_RECORDS_SQL})))
GROUP BY phone, session
"""

WATCHED_TRAFFIC_SQL = f"""
SELECT ip, phone, count(*) AS lines, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM (SELECT *, string_split(regexp_replace(line, '\\t+$', ''), chr(9))[4] AS ip FROM ({TRAFFIC_FIELDS_SQL}))
WHERE up IS NOT NULL AND down IS NOT NULL AND length(phone) = 11 AND ip <> ''
  AND ip IN (SELECT line FROM ip_lists WHERE list_name = 'watch')
GROUP BY ip, phone
"""

LATE_STREAM_SQL = f"""
SELECT path, line_no, line, arrived, event_time FROM ({EVENT_RECORDS_SQL})
WHERE date_diff('microsecond', event_time, arrived) > 30 * 60000000
"""

LAST_BATCH_TOTALS_SQL = f"""
SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total, max(arrived) AS batch
FROM ({TRAFFIC_FIELDS_SQL}) WHERE up IS NOT NULL AND down IS NOT NULL AND length(phone) = 11 GROUP BY phone
"""

DAILY_TOTALS_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, phone, count(*) AS lines, CAST(sum(up) AS BIGINT) AS up,
       CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM ({TRAFFIC_FIELDS_SQL})
WHERE up IS NOT NULL AND down IS NOT NULL AND length(phone) = 11 AND event_time IS NOT NULL
GROUP BY 1, 2
"""

LATE_LINES_SQL = f"""
SELECT path, line_no, event_time, arrived,
       CAST(date_diff('microsecond', event_time, arrived) // 60000000 AS BIGINT) AS delay_minutes
FROM ({TRAFFIC_FIELDS_SQL})
WHERE event_time IS NOT NULL AND date_diff('microsecond', event_time, arrived) > 30 * 60000000
"""

TRAFFIC_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, phone, count(*) AS lines,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM ({TRAFFIC_FIELDS_SQL})
WHERE up IS NOT NULL AND down IS NOT NULL AND length(phone) = 11 AND event_time IS NOT NULL
  AND date_diff('microsecond', event_time, arrived) <= 30 * 60000000
GROUP BY 1, 2
"""

STATUS_COUNTS_SQL = f"SELECT status, count(*) AS lines FROM ({TRAFFIC_STATUS_SQL}) GROUP BY status"

MOMENTS_SQL = f"""
SELECT path, line_no, phone, event_time, ip
FROM (SELECT *, string_split(regexp_replace(line, '\\t+$', ''), chr(9))[4] AS ip FROM ({TRAFFIC_FIELDS_SQL}))
WHERE length(phone) = 11 AND event_time IS NOT NULL AND ip <> ''
"""

PREVIOUS_ADDRESS_SQL = f"""
WITH m AS ({MOMENTS_SQL}),
     t AS (SELECT phone, event_time, arg_max(ip, (path, line_no)) AS ip FROM m GROUP BY 1, 2),
     b AS (SELECT phone, event_time, lag(event_time) OVER w AS previous_time, lag(ip) OVER w AS previous_ip
           FROM t WINDOW w AS (PARTITION BY phone ORDER BY event_time))
SELECT path, line_no, phone, event_time, ip, previous_time, previous_ip FROM m JOIN b USING (phone, event_time)
"""

NETWORK_OVERLAPS_SQL = f"""
WITH m AS (SELECT DISTINCT phone, epoch(event_time)::BIGINT AS t, regexp_extract(ip, '^(.*)\\.', 1, 's') AS network
           FROM ({MOMENTS_SQL}) WHERE contains(ip, '.')),
     n AS (SELECT *, CASE WHEN t - lag(t) OVER w <= 1800 THEN 0 ELSE 1 END AS starts
           FROM m WINDOW w AS (PARTITION BY network, phone ORDER BY t)),
     s AS (SELECT network, phone, min(t) AS a, max(t) + 1800 AS z
           FROM (SELECT *, sum(starts) OVER (PARTITION BY network, phone ORDER BY t) AS session FROM n)
           GROUP BY network, phone, session)
SELECT network, x.phone AS phone_a, y.phone AS phone_b, count(*) AS overlaps,
       CAST(sum(least(x.z, y.z) - greatest(x.a, y.a)) AS BIGINT) AS seconds
FROM s x JOIN s y USING (network) WHERE x.phone < y.phone AND x.a < y.z AND y.a < x.z GROUP BY 1, 2, 3
"""

TRAFFIC_CUBE_SQL = f"""
SELECT day, gateway, bucket, count(*) AS lines, count(DISTINCT phone) AS phones, CAST(sum(up) AS BIGINT) AS up,
       CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM (SELECT *, CAST(event_time AS DATE) AS day, regexp_replace(regexp_extract(path, '[^/]*$'), '\\.log$', '') AS gateway,
             CAST(CASE substr(phone, 1, 3) WHEN '135' THEN 0 WHEN '136' THEN 1 WHEN '137' THEN 2 WHEN '138' THEN 3
                  ELSE 4 END AS INTEGER) AS bucket FROM ({EVENT_RECORDS_SQL}))
GROUP BY CUBE (day, gateway, bucket)
"""
