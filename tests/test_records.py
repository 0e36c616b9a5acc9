"""Hand-sized cases for traffic, score, order/product and address operators.

All rows (phones, names, addresses) are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowmill.operators import addresses as A
from rowmill.operators import products as P
from rowmill.operators import scores as S
from rowmill.operators import traffic as T


def _table(spark, lines, path="/f"):
    return spark.createDataFrame([(path, i + 1, x) for i, x in enumerate(lines)], "path string, line_no long, line string")


TRAFFIC = [
    "1\t13500000001\t2026-11-01 10:00:00\texample.org\t10\t20\t200",
    "2\t13500000001\t2026-11-01 10:05:00\t5\t5\t200",
    "3\t13600000002\t2026-11-01 10:01:00\t10\t30\t200\t\t",
    "4\t15000000003\t2026-11-02 00:00:01\t50\t50\t404",
    "5\t8400000\t2026-11-01 10:00:00\t7\t7\t200",
    "6\t13700000004\tbad time\t1e3\t5\t200",
    "",
    "7\t13800000005\t2026-11-01 10:00:00\t 3\t4 \t200",
    "x\ty",
]


def test_traffic_status_and_totals(spark):
    df = _table(spark, TRAFFIC)
    status = {r.line_no: r.status for r in T.validate_traffic(df).collect()}
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "ok", 5: "bad_phone", 6: "malformed", 7: "malformed", 8: "ok", 9: "malformed"}
    totals = {r.phone: (r.up, r.down, r.total) for r in T.phone_totals(T.traffic_records(df)).collect()}
    assert totals == {
        "13500000001": (15, 25, 40),
        "13600000002": (10, 30, 40),
        "15000000003": (50, 50, 100),
        "13800000005": (3, 4, 7),
    }


def test_traffic_report_order_and_buckets(spark):
    totals = T.phone_totals(T.traffic_records(_table(spark, TRAFFIC)))
    report = [(r.phone, r.pos) for r in T.sorted_report(totals).orderBy("pos").collect()]
    assert report == [("15000000003", 1), ("13600000002", 2), ("13500000001", 3), ("13800000005", 4)]
    buckets = {r.phone: (r.bucket, r.pos) for r in T.bucketed_report(totals).collect()}
    assert buckets == {
        "15000000003": (4, 1), "13600000002": (1, 1), "13500000001": (0, 1), "13800000005": (3, 1)
    }
    with pytest.raises(ValueError):
        T.prefix_bucket("phone", {"135": 7})


def test_traffic_daily_and_late(spark):
    df = _table(spark, TRAFFIC).withColumn("arrived", F.lit("2026-11-01 10:40:00").cast("timestamp_ntz"))
    daily = {(r.day, r.phone): r.lines for r in T.daily_phone_totals(T.traffic_records(df)).collect()}
    assert daily[(dt.date(2026, 11, 1), "13500000001")] == 2
    assert daily[(dt.date(2026, 11, 2), "15000000003")] == 1
    late = {r.line_no: r.delay_minutes for r in T.late_lines(df).collect()}
    assert late == {1: 40, 2: 35, 3: 39, 5: 40, 8: 40}


def test_traffic_sums_exceed_32_bits(spark):
    big = "1\t13500000001\t2026-11-01 10:00:00\t1\t3000000000\t200"
    totals = T.phone_totals(T.traffic_records(_table(spark, [big, big]))).collect()[0]
    assert totals.down == 6_000_000_000 and totals.total == 6_000_000_002


SCORES = ["math,ann,59,60", "math,bob,90", "math,bob,10,20,31", "art,cy,60,61", "art,di,85,86,89",
          " art ,ed", "bio,x,abs", "", "bio,y,101.5", "bio,z, 70 ,"]


def test_score_means_and_top(spark):
    df = _table(spark, SCORES)
    means = {(r.course, r.student, r.line_no): r.mean for r in S.score_lines(df).collect()}
    assert means[("math", "ann", 1)] == 59.5
    assert means[("math", "bob", 3)] == pytest.approx(20.333333333333332)
    assert means[("art", "ed", 6)] is None
    assert ("bio", "x", 7) not in means and ("bio", "z", 10) in means
    top = {r.course: (r.student, r.mean) for r in S.top_line_per_course(S.score_lines(df)).collect()}
    assert top == {"math": ("bob", 90.0), "art": ("di", pytest.approx(86.66666666666667)), "bio": ("z", 70.0)}
    ranked = {(r.course, r.pos): r.student for r in S.ranked_in_course(S.score_lines(df)).collect()}
    assert ranked[("art", 3)] == "ed"


def test_pooled_truncated_means_and_routes(spark):
    df = _table(spark, SCORES)
    pooled = {(r.course, r.student): (r.mean, r.route) for r in S.pooled_truncated_means(df).collect()}
    assert pooled[("math", "ann")] == (59.0, "fail")
    assert pooled[("math", "bob")] == (37.0, "fail")
    assert pooled[("art", "cy")] == (60.0, "pass")
    assert pooled[("art", "di")] == (86.0, "pass")
    assert (" art ", "ed") not in pooled
    counts = {r.course: (r.passed, r.failed, r.students) for r in S.course_pass_counts(S.pooled_truncated_means(df)).collect()}
    assert counts["math"] == (0, 2, 2) and counts["art"] == (2, 0, 2)
    status = {r.line_no: (r.status, r.scores) for r in S.validate_scores(df).collect()}
    assert status[6] == ("no_scores", 0) and status[7] == ("malformed", 0) and status[8] == ("malformed", 0)
    assert status[10] == ("ok", 1)


def _products(spark, rows):
    return P.product_lines(spark.createDataFrame(rows, "path string, line_no long, line string"))


def test_joins_keep_last_or_first_and_never_multiply(spark):
    # Products and orders made up for the test.
    products = _products(spark, [
        ("/p/product_0.tsv", 1, "A7\tlamp"), ("/p/product_0.tsv", 2, "B2\tchaise longue"),
        ("/p/product_1.tsv", 1, "A7\tdesk lamp"), ("/p/product_1.tsv", 2, "\t\t"),
    ])
    orders = P.order_lines(_table(spark, ["n1\tA7\t4", "n2\tB2\t9", "n3\tA7\t1\tgift", "n4\tC9\t1", "n5\ta7\t2", "solo"]))
    last = {r.line for r in P.lookup_join(orders, P.product_table(products, "last")).select(
        F.concat_ws("\t", "line", "name").alias("line")).collect()}
    assert "n1\tA7\t4\tdesk lamp" in last and len(last) == 3
    first = {(r.order_id, r.name) for r in P.lookup_join(
        orders, P.product_table(products, "first"), strategy="shuffle", rows_per_task=1).collect()}
    assert first == {("n1", "lamp"), ("n2", "chaise longue"), ("n3", "lamp")}
    assert {r.order_id for r in P.orphan_orders(orders, products).collect()} == {"n4", "n5"}
    dups = P.duplicate_product_keys(products).collect()
    assert [(d.pid, d.lines, list(d.names), d.first_name, d.last_name) for d in dups] == [
        ("A7", 2, ["lamp", "desk lamp"], "lamp", "desk lamp")
    ]


def test_amounts_of_any_length_count(spark):
    products = _products(spark, [("/p/product_0.tsv", 1, "A7\tlamp")])
    lines = _table(spark, ["1\tA7\t" + "9" * 25, "2\tA7\t1" + "0" * 31, "3\tA7\t5"])
    assert {r.status for r in P.validate_orders(lines, products).collect()} == {"ok"}
    total = P.order_totals(P.order_lines(lines), P.product_table(products)).first().amount_total
    assert abs(total / 1e31 - 1) < 1e-5


def test_order_totals_counts_and_validation(spark):
    products = _products(spark, [("/p/product_0.tsv", 1, "000001\tA"), ("/p/product_0.tsv", 2, "000002")])
    lines = _table(spark, ["1\t000001\t3.50", "2\t000001\t", "3\t000001\tx", "4\t000002\t2",
                           "5\t1\t7", "6", "7\t000001\t4\tnote"])
    orders = P.order_lines(lines)
    totals = {r.pid: (r.name, r.orders, r.amount_total) for r in P.order_totals(orders, P.product_table(products)).collect()}
    assert totals == {"000001": ("A", 4, 7.5), "000002": ("", 1, 2.0)}
    counts = {r.pid: (r.orders, r.pos) for r in P.order_counts(orders).collect()}
    assert counts == {"000001": (4, 1), "000002": (1, 2), "1": (1, 3)}
    status = {r.line_no: r.status for r in P.validate_orders(lines, products).collect()}
    assert status == {1: "bad_amount", 2: "bad_amount", 3: "bad_amount", 4: "ok",
                      5: "unknown_product", 6: "malformed", 7: "ok"}


def test_address_sets(spark):
    a = spark.createDataFrame([("10.0.0.1",), ("10.0.0.2",), ("10.0.0.1",), ("",), (" 10.0.0.1",)], "line string")
    b = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1",), ("10.0.0.3",), ("",)], "line string")
    assert A.most_frequent(a).collect()[0].asDict() == {"line": "10.0.0.1", "n": 2}
    assert A.most_frequent(a.where("false")).count() == 0
    assert sorted(r.line for r in A.common_values(a, b).collect()) == ["", "10.0.0.1"]
    assert sorted(r.line for r in A.common_values(b, a).collect()) == ["", "10.0.0.1"]
    probe = [r.present for r in A.probe_exact(b.withColumn("i", F.monotonically_increasing_id()), a).orderBy("i").collect()]
    assert probe == [True, True, False, True]


def test_address_validation(spark):
    df = _table(spark, ["10.0.0.1", "010.0.0.1", "255.255.255.255", "256.1.1.1", " 1.2.3.4", "", "::1", "0.0.0.0", "1.2.3"])
    got = [r.status for r in A.validate_addresses(df).orderBy("line_no").collect()]
    assert got == ["ok", "invalid", "ok", "invalid", "invalid", "empty", "invalid", "ok", "invalid"]


def test_traffic_cube_counts_a_phone_once_in_each_subtotal(spark):
    # Phones and amounts made up for the test; one record comes twice, one has no file.
    rows = [
        ("/a/g1.log", "13500000001", 1, 10, "2026-01-01"), ("/a/g1.log", "13500000001", 1, 10, "2026-01-01"),
        ("/a/g2.log", "13500000001", 2, 20, "2026-01-02"), ("/a/g1.log", "15000000002", 4, 40, "2026-01-01"),
        (None, "13600000003", 8, 80, "2026-01-02"), ("/a/g2.log", "13600000003", 16, 160, None),
    ]
    records = spark.createDataFrame(rows, "path string, phone string, up long, down long, day string")
    records = records.withColumn("day", F.to_date("day"))
    cube = T.traffic_cube(records)
    got = {(str(r.day or ""), r.gateway, r.bucket): tuple(r)[3:] for r in cube.collect()}
    assert got["2026-01-01", "g1", 0] == (2, 1, 2, 20, 22)
    assert got["2026-01-01", "g1", None] == got["2026-01-01", None, None] == (3, 2, 6, 60, 66)
    assert got["", None, 0] == (3, 1, 4, 40, 44)
    assert got["", "g2", None] == (1, 1, 2, 20, 22)
    # Records without a file are counted in the subtotal and once more as a group of their own.
    assert got["2026-01-02", None, 1] == got["", None, 1] == (2, 2, 16, 160, 176)
    assert got["", None, None] == (6, 4, 24, 240, 264)
    assert len(got) == cube.count() == 20
    assert T.traffic_cube(records.where("false")).count() == 0
    # Only the short report is multiplied for subtotals, never the rows of single phones.
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Expand" in line and "phone#" in line]
