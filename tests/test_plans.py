"""Physical plan shapes that matter at scale."""

from rowmill.operators import products as P
from rowmill.operators import scores as S
from rowmill.operators.lines import distinct_contents
from rowmill.plans import addresses, orders, text, traffic
from rowmill.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_broadcasts_and_leaves_orders_unshuffled(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    table = orders.product_dimension(spark, d)
    joined = P.lookup_join(P.order_lines(read_table(spark, d, "order_records")), table)
    plan = _plan(joined)
    assert "BroadcastHashJoin" in plan
    streamed_side = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in streamed_side


def test_totals_scan_reads_only_the_line_column(spark, data_dir):
    plan = _plan(traffic.traffic_totals(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_sum" in plan


def test_top_line_per_course_uses_partial_aggregation_not_a_window(spark, data_dir):
    top = S.top_line_per_course(S.score_lines(read_table(spark, f"{data_dir}/sf0.01", "score_sheets")))
    top_plan = _plan(top)
    assert "Window" not in top_plan and "partial_min_by" in top_plan


def test_contents_of_copied_files_do_not_cross_a_shuffle(spark, data_dir):
    plan = _plan(distinct_contents(read_table(spark, f"{data_dir}/sf0.01", "text_files")))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan.split("BroadcastExchange")[0]


def test_samples_are_cut_before_the_shuffle(spark, data_dir):
    plan = _plan(orders.stratified_order_sample(spark, f"{data_dir}/sf0.01"))
    assert "WindowGroupLimit" in plan.split("Exchange hashpartitioning")[1]


def test_no_python_in_batch_plans(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    for df in [
        text.top_words(spark, d),
        text.word_file_frequency(spark, d),
        traffic.traffic_daily_totals(spark, d),
        addresses.common_ips(spark, d),
        orders.product_order_totals(spark, d),
    ]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_common_values_combine_before_every_shuffle(spark, data_dir):
    plan = _plan(addresses.common_ips(spark, f"{data_dir}/sf0.01"))
    assert "LeftSemi" in plan
    # Each side's exchange sits between a partial and a final aggregate.
    for part in plan.split("Exchange hashpartitioning")[1:]:
        assert part.split("\n", 2)[1].strip().startswith("+- HashAggregate")
