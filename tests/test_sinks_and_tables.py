"""Written files, upsert tables and streams on small made-up inputs.

Phones, order ids and paths are made up for the tests.
"""

import bz2
import glob
import os

import pytest
from pyspark.sql import functions as F

from rowmill.plans import orders as order_plans
from rowmill.plans import text as text_plans
from rowmill.plans import traffic as traffic_plans
from rowmill.sources.sinks import copy_text_if_absent, write_bucketed_text, write_routed_text, write_text
from rowmill.streaming import jobs, keyed_log, windows


def _read_parts(folder):
    out = []
    for f in sorted(glob.glob(f"{folder}/part-*")):
        opener = bz2.open if f.endswith(".bz2") else open
        with opener(f, "rt", encoding="utf-8", newline="") as fh:
            out.append(fh.read())
    return out


def test_text_sink_raw_fields_and_existing_target(spark, tmp_dir):
    df = spark.createDataFrame([("a b", None, 1.0), ('"q"', "", 1e7)], "x string, y string, z double")
    out = f"{tmp_dir}/out"
    write_text(df.coalesce(1), out, "x", "y", "z")
    assert _read_parts(out) == ['a b\t\t1.0\n"q"\t\t1.0E7\n']
    with pytest.raises(Exception):
        write_text(df, out, "x")


def test_bzip2_output_round_trips(spark, tmp_dir):
    df = spark.createDataFrame([("w", 3)], "word string, n long")
    write_text(df.coalesce(1), f"{tmp_dir}/c", "word", "n", compression="bzip2")
    assert _read_parts(f"{tmp_dir}/c") == ["w\t3\n"]


def test_bucketed_outputs_sorted_and_complete(spark, tmp_dir):
    df = spark.createDataFrame([("b", 0), ("a", 0), ("c", 2), ("d", 0)], "word string, bucket int")
    out = f"{tmp_dir}/b"
    write_bucketed_text(df, out, "bucket", 3, ["word"], "word")
    assert sorted(os.path.basename(p) for p in glob.glob(f"{out}/bucket=*")) == ["bucket=0", "bucket=1", "bucket=2"]
    assert "".join(_read_parts(f"{out}/bucket=0")) == "a\nb\nd\n"
    assert "".join(_read_parts(f"{out}/bucket=1")) == ""
    bad = spark.createDataFrame([("x", 5)], "word string, bucket int")
    with pytest.raises(Exception):
        write_bucketed_text(bad, f"{tmp_dir}/bad", "bucket", 3, ["word"], "word")


def test_routed_outputs(spark, tmp_dir):
    df = spark.createDataFrame([("m", "ann", 59.0, "fail"), ("a", "cy", 60.0, "pass")], "c string, s string, mean double, route string")
    write_routed_text(df, f"{tmp_dir}/r", "route", "c", "s", "mean")
    assert "".join(_read_parts(f"{tmp_dir}/r/route=pass")) == "a\tcy\t60.0\n"
    assert "".join(_read_parts(f"{tmp_dir}/r/route=fail")) == "m\tann\t59.0\n"


def test_copy_if_absent_leaves_existing_target(spark, tmp_dir):
    src = spark.createDataFrame([("x",), ("x",), ("",)], "line string")
    target = f"{tmp_dir}/new/parent/copy"
    assert copy_text_if_absent(src, target) is True
    assert sorted(r.value for r in spark.read.text(target).collect()) == ["", "x", "x"]
    other = spark.createDataFrame([("y",)], "line string")
    assert copy_text_if_absent(other, target) is False
    assert sorted(r.value for r in spark.read.text(target).collect()) == ["", "x", "x"]


def test_copy_of_many_small_files_has_few_files(spark, tmp_dir):
    for i in range(200):
        os.makedirs(f"{tmp_dir}/small/folder={i}")
        with open(f"{tmp_dir}/small/folder={i}/part.txt", "w", encoding="utf-8", newline="") as fh:
            fh.write(f"same\n\r\nline {i}" if i else "")
    copied = text_plans.text_copy_if_absent_job(spark, f"{tmp_dir}/small", f"{tmp_dir}/new/parent/copy")
    expected = [line for i in range(1, 200) for line in ("same", "", f"line {i}")]
    assert sorted(r.line for r in copied.collect()) == sorted(expected)
    assert len(_read_parts(f"{tmp_dir}/new/parent/copy")) <= spark.sparkContext.defaultParallelism + 1


def _traffic(spark, rows):
    return spark.createDataFrame(
        [(p, i, line, None) for p, i, line in rows], "path string, line_no long, line string, arrived timestamp_ntz"
    )


def test_traffic_upsert_is_idempotent_and_equals_one_pass(spark, tmp_dir):
    day1 = [("/d1", 1, "1\t13500000001\tt\t1\t2\t0"), ("/d1", 2, "2\t13600000002\tt\t5\t5\t0")]
    day2 = [("/d2", 1, "1\t13500000001\tt\t10\t20\t0"), ("/d2", 2, "bad")]
    table = f"{tmp_dir}/totals"
    traffic_plans.merge_traffic_files(spark, table, _traffic(spark, day1))
    traffic_plans.merge_traffic_files(spark, table, _traffic(spark, day2))
    again = traffic_plans.merge_traffic_files(spark, table, _traffic(spark, day1 + day2))
    got = sorted(tuple(r) for r in again.select("phone", "up", "down", "total").collect())
    assert got == [("13500000001", 11, 22, 33), ("13600000002", 5, 5, 10)]


def test_order_upsert_keeps_latest_line(spark, tmp_dir):
    lines = spark.createDataFrame(
        [("/a", 1, "7\tp1\t1"), ("/a", 2, "8\tp2"), ("/b", 1, "7\tp3\t9")], "path string, line_no long, line string"
    )
    table = f"{tmp_dir}/orders"
    order_plans.merge_order_lines(spark, table, lines.where("path = '/b'"))
    result = order_plans.merge_order_lines(spark, table, lines)
    got = sorted(tuple(r) for r in result.select("order_id", "pid", "amount", "path", "line_no").collect())
    assert got == [("7", "p3", "9", "/b", 1), ("8", "p2", "", "/a", 2)]


def test_upserts_take_the_new_lines_of_a_grown_file(spark, tmp_dir):
    schema = "path string, line_no long, line string"
    first, grown = [("/a", 1, "7\tp1\t1")], [("/a", 1, "7\tp1\t1"), ("/a", 2, "7\tp2\t5"), ("/a", 3, "8\tp2\t6")]
    order_plans.merge_order_lines(spark, f"{tmp_dir}/orders", spark.createDataFrame(first, schema))
    result = order_plans.merge_order_lines(spark, f"{tmp_dir}/orders", spark.createDataFrame(grown, schema))
    assert sorted((r.order_id, r.pid, r.line_no) for r in result.collect()) == [("7", "p2", 2), ("8", "p2", 3)]
    log = [("/d", 1, "1\t13500000001\tt\t1\t2\t0"), ("/d", 2, "bad"), ("/d", 3, "1\t13500000001\tt\t10\t20\t0")]
    traffic_plans.merge_traffic_files(spark, f"{tmp_dir}/totals", _traffic(spark, log[:2]))
    totals = traffic_plans.merge_traffic_files(spark, f"{tmp_dir}/totals", _traffic(spark, log))
    assert [tuple(r) for r in totals.select("phone", "up", "down").collect()] == [("13500000001", 11, 22)]


def test_jobs_chain_by_path_and_keep_existing_outputs(spark, data_dir, tmp_dir):
    tables, out = f"{data_dir}/odd", f"{tmp_dir}/totals"
    totals = traffic_plans.traffic_totals_job(spark, tables, out)
    report = traffic_plans.traffic_sorted_report_job(spark, out, f"{tmp_dir}/report")
    assert report.count() == totals.count() == spark.read.text(f"{tmp_dir}/report").count()
    with pytest.raises(Exception, match="exist"):
        traffic_plans.traffic_totals_job(spark, tables, out)
    replaced = [text_plans.whitespace_to_tsv_job(spark, tables, f"{tmp_dir}/tsv").count() for _ in range(2)]
    assert replaced[0] == replaced[1]


def test_compacted_files_keep_to_the_target_size(spark, tmp_dir):
    lines = spark.range(4000).selectExpr("repeat('x', cast(id % 997 as int)) as value")
    lines.repartition(60).write.text(f"{tmp_dir}/small")
    packed = text_plans.compact_small_text_files(spark, f"{tmp_dir}/small", 200_000, out=f"{tmp_dir}/packed")
    assert packed.count() == 4000
    sizes = [os.path.getsize(f) for f in glob.glob(f"{tmp_dir}/packed/part-*")]
    assert len(sizes) < 20 and max(sizes) <= 201_000


def test_stream_resumes_without_double_counting(spark, tmp_dir):
    landing, table, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/table", f"{tmp_dir}/ckpt"
    schema = "path string, line_no long, line string, arrived timestamp_ntz"
    first = _traffic(spark, [("/f1", 1, "1\t13500000001\tt\t1\t2\t0")])
    second = _traffic(spark, [("/f2", 1, "1\t13500000001\tt\t10\t20\t0"), ("/f2", 2, "1\t13700000003\tt\t1\t1\t0")])
    first.coalesce(1).write.parquet(f"{landing}/a")
    for part in ("a", "b"):
        if part == "b":
            second.coalesce(1).write.parquet(f"{landing}/b")
        stream = spark.readStream.schema(schema).parquet(f"{landing}/*")
        jobs.traffic_totals(stream, table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_traffic_totals(spark, table).collect())
    assert got == [("13500000001", 11, 22, 33), ("13700000003", 1, 1, 2)]


def test_window_stream_loses_no_line(spark, tmp_dir):
    landing, out = f"{tmp_dir}/landing", f"{tmp_dir}/w"
    schema = "path string, line_no long, line string, arrived timestamp_ntz"
    # Made up for the test: one clock runs years ahead and file /c is delivered hours after it arrived.
    rows = [
        ("/a", 1, "1\t13500000001\t2026-11-01 10:01:00\t1\t2\t0", "2026-11-01 10:05:00"),
        ("/a", 2, "2\t13500000001\t2026-11-01 10:09:59\t10\t20\t0", "2026-11-01 10:05:00"),
        ("/a", 3, "3\t13500000001\t2026-11-01 08:00:00\t5\t5\t0", "2026-11-01 10:05:00"),
        ("/a", 4, "4\t13500000001\t2030-01-01 00:00:00\t5\t5\t0", "2026-11-01 10:05:00"),
        ("/b", 1, "4\t13600000002\t2026-11-01 10:35:00\t7\t7\t0", "2026-11-01 10:50:00"),
        ("/b", 2, "5\t13600000002\tnot a time\t7\t7\t0", "2026-11-01 10:50:00"),
        ("/d", 1, "6\t13600000002\t2026-11-01 15:00:00\t1\t1\t0", "2026-11-01 15:00:00"),
        ("/c", 1, "7\t13500000001\t2026-11-01 10:02:00\t100\t0\t0", "2026-11-01 10:06:00"),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string, arrived string").withColumn(
        "arrived", F.col("arrived").cast("timestamp_ntz")
    )

    def rows_of(windows):
        return sorted((str(r.window_start)[:16], r.phone, r.lines, r.total) for r in windows.collect())

    seen = {}
    for p in ("/a", "/b", "/d", "/c"):
        df.where(F.col("path") == p).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        windows.traffic_windows(stream, out, f"{tmp_dir}/ckpt").awaitTermination()
        seen[p] = rows_of(windows.read_traffic_windows(spark, out))
    first, second = ("2026-11-01 10:00", "13500000001", 2, 33), ("2026-11-01 10:30", "13600000002", 1, 14)
    corrected = ("2026-11-01 10:00", "13500000001", 3, 133)
    assert seen == {"/a": [], "/b": [first], "/d": [first, second], "/c": [corrected, second]}
    still_open = [("2026-11-01 15:00", "13600000002", 1, 2), ("2030-01-01 00:00", "13500000001", 1, 10)]
    assert rows_of(windows.read_traffic_windows(spark, out, ended=True)) == [corrected, second, *still_open]
    assert [(r.path, r.line_no) for r in windows.read_late_lines(spark, out).collect()] == [("/a", 3)]


def test_window_batches_read_only_open_windows(spark, tmp_dir):
    landing, out = f"{tmp_dir}/landing", f"{tmp_dir}/w"
    schema = "path string, line_no long, line string, arrived timestamp_ntz"
    for hour in range(10, 16):
        line = f"1\t13500000001\t2026-11-01 {hour}:00:00\t1\t2\t0"
        row = spark.createDataFrame([(f"/{hour}", 1, line, f"2026-11-01 {hour}:01:00")], "path string, line_no long, line string, arrived string")
        row.withColumn("arrived", F.col("arrived").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        windows.traffic_windows(stream, out, f"{tmp_dir}/ckpt").awaitTermination()
    # The window before is carried along until the next arrival completes it; older ones are not.
    assert [spark.read.parquet(f"{out}/sums/batch={i}").count() for i in range(6)] == [1, 2, 2, 2, 2, 2]
    assert windows.read_traffic_windows(spark, out, ended=True).count() == 6


def test_keyed_log_reads_the_same_after_compaction(spark, tmp_dir):
    schema = "phone string, up bigint"
    for every in (2, 100):
        write = keyed_log.batch_writer(f"{tmp_dir}/{every}", ["phone"], schema, compact_every=every)
        for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [], [("b", 7)], [("b", 8)]]):
            write(spark.createDataFrame(rows, schema), batch_id)
        # A stream stopped before it noted the last batch writes that batch again.
        write(spark.createDataFrame([("b", 8)], schema), 5)
        latest = keyed_log.read_latest(spark, f"{tmp_dir}/{every}", ["phone"], schema)
        assert sorted(map(tuple, latest.collect())) == [("a", 2), ("b", 8), ("c", 5)], every


def test_watched_traffic_is_reported_once_whichever_stream_leads(spark, tmp_dir):
    # Made up for the test: addresses listed before, after, twice, at the limit and too far from their traffic.
    lines = [(i, ip, f"2026-11-{day:02} 00:00:00") for i, (ip, day) in enumerate(
        [("1.1.1.1", 2), ("2.2.2.2", 2), ("3.3.3.3", 9), ("4.4.4.4", 10), ("1.1.1.1", 20), ("5.5.5.5", 20), ("", 20)])]
    watch = [("2.2.2.2", 1), ("1.1.1.1", 3), ("1.1.1.1", 4), ("3.3.3.3", 16), ("4.4.4.4", 18), ("", 20), ("1.1.1.1", 28)]
    lines = spark.createDataFrame(lines, "line_no long, ip string, arrived string").selectExpr(
        "'/f' AS path", "line_no", "concat('1\t13500000001\tt\t', ip, '\t\t1\t2\t0') AS line", "cast(arrived AS timestamp_ntz) AS arrived"
    )
    watch = spark.createDataFrame(watch, "line string, day int").selectExpr("line", "make_timestamp_ntz(2026, 11, day, 0, 0, 0) AS arrived")
    sides = {"lines": lines, "watch": watch}
    for lead in sides:
        work = f"{tmp_dir}/{lead}"
        for step in range(4):
            for name, df in sides.items():
                # The leading stream lands whole at first, the other one in three later runs.
                cut = F.dayofmonth("arrived")
                part = F.lit(0) if name == lead else F.when(cut < 4, 1).when(cut < 17, 2).otherwise(3)
                df.where(part == step).coalesce(1).write.mode("append").parquet(f"{work}/{name}")
            streams = [spark.readStream.schema(df.schema).parquet(f"{work}/{name}") for name, df in sides.items()]
            jobs.watched_traffic(*streams, f"{work}/found", f"{work}/ckpt", state_partitions=2).awaitTermination()
        found = jobs.read_watched_traffic(spark, f"{work}/found").collect()
        assert sorted((r.line_no, r.ip) for r in found) == [(0, "1.1.1.1"), (1, "2.2.2.2"), (2, "3.3.3.3")], lead


def test_repeated_watch_entries_are_compared_with_traffic_once(spark, tmp_dir):
    # Made up for the test: one address listed 50 times at one moment.
    at = "timestamp_ntz'2026-11-02 00:00:00' AS arrived"
    sides = {
        "lines": spark.range(3).selectExpr("'/f' AS path", "id AS line_no", "'1\t13500000001\tt\t1.1.1.1\t\t1\t2\t0' AS line", at),
        "watch": spark.range(50).selectExpr("'1.1.1.1' AS line", at),
    }
    for name, df in sides.items():
        df.coalesce(1).write.parquet(f"{tmp_dir}/{name}")
    streams = [spark.readStream.schema(df.schema).parquet(f"{tmp_dir}/{name}") for name, df in sides.items()]
    query = jobs.watched_traffic(*streams, f"{tmp_dir}/found", f"{tmp_dir}/ckpt", state_partitions=2)
    query.awaitTermination()
    metrics = [op["customMetrics"] for p in query.recentProgress for op in p["stateOperators"]]
    assert sum(m.get("numDroppedDuplicateRows", 0) for m in metrics) == 49
    assert sorted(r.line_no for r in jobs.read_watched_traffic(spark, f"{tmp_dir}/found").collect()) == [0, 1, 2]


def test_first_seen_lines_stream_across_restart(spark, tmp_dir):
    landing = f"{tmp_dir}/files"
    schema = "path string, content string, modified timestamp_ntz"
    batches = [
        [("/p/1", "a\nb\n", "2026-11-01 00:00:00"), ("/p/0", "b\n", "2026-11-01 00:00:00")],
        [("/p/2", "a\nc", "2026-11-02 00:00:00")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, "path string, content string, modified string").withColumn(
            "modified", F.col("modified").cast("timestamp_ntz")
        ).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        jobs.distinct_lines(stream, f"{tmp_dir}/lines", f"{tmp_dir}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_first_lines(spark, f"{tmp_dir}/lines").collect())
    assert got == [("a", "/p/1", 1), ("b", "/p/0", 1), ("c", "/p/2", 2)]
    # The lines seen so far are stored as database files, not as a log of changes to a map in memory.
    assert glob.glob(f"{tmp_dir}/ckpt/state/0/*/*.zip") and not glob.glob(f"{tmp_dir}/ckpt/state/0/*/*.delta")
    provider = "spark.sql.streaming.stateStore.providerClass"
    assert spark.conf.get(provider, None) != keyed_log.STATE_ON_DISK[provider]
