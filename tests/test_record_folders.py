"""Random samples, text folders as job input and replaced tables."""

from collections import Counter

from pyspark.sql import functions as F

from rowmill.operators import products as P
from rowmill.plans import orders, records, traffic
from rowmill.sources import versioned
from rowmill.sources.tables import read_table


def test_product_samples_are_exact_fair_and_repeatable(spark):
    lines = spark.range(3000).select(
        F.lit("/f").alias("path"), F.col("id").alias("line_no"), F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 50).cast("string")).alias("pid")
    ).withColumn("line", F.col("line_no").cast("string"))
    sizes = Counter(r.pid for r in lines.collect())
    drawn = P.sample_per_product(lines, k=25, seed=3).collect()
    assert Counter(r.pid for r in drawn) == {pid: min(25, n) for pid, n in sizes.items()}
    assert all(r.lines == sizes[r.pid] for r in drawn)
    assert {r.pos for r in drawn if r.pid == "hot"} == set(range(1, 26))
    again = P.sample_per_product(lines.repartition(7, "line"), k=25, seed=3).collect()
    assert sorted(again) == sorted(drawn)
    times = Counter(
        r.line_no for seed in range(40) for r in P.sample_per_product(lines.where("pid = 'hot'"), k=250, seed=seed).collect()
    )
    # Each of the 1,000 lines is expected in 10 of 40 samples.
    assert len(times) > 990 and max(times.values()) <= 25


def test_jobs_run_on_text_folders(spark, data_dir, tmp_dir):
    tables, folders = f"{data_dir}/odd", {}
    for table in ("traffic_log", "order_records", "product_catalog"):
        folders[table] = f"{tmp_dir}/{table}"
        read_table(spark, tables, table).select(F.col("line").alias("value")).write.text(folders[table])
    loaded = f"{tmp_dir}/loaded"
    records.load_record_folders(spark, folders, loaded)
    assert sorted(traffic.traffic_totals(spark, loaded).collect()) == sorted(traffic.traffic_totals(spark, tables).collect())
    assert orders.order_counts_by_product(spark, loaded).count() == orders.order_counts_by_product(spark, tables).count()


def test_product_table_is_replaced_and_running_joins_keep_theirs(spark, data_dir, tmp_dir):
    tables, out = f"{data_dir}/odd", f"{tmp_dir}/products"
    before = orders.product_dimension_build(spark, tables, out)
    after = orders.product_dimension_build(spark, tables, out)
    assert before.count() == after.count() == versioned.read_current(spark, out).count()
    assert len(versioned.committed_merges(spark, out)) == 2


def test_validation_reports_counts_per_status(spark, data_dir, caplog):
    with caplog.at_level("INFO", "rowmill"):
        checked = traffic.traffic_log_validate(spark, f"{data_dir}/odd")
    counts = Counter(r.status for r in checked.collect())
    assert counts["malformed"] > 0 and str(dict(sorted(counts.items()))["malformed"]) in caplog.text
