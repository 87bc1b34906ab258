"""Scalability tests for large and skewed tables: pushdown, skew joins and avoiding join fan-out."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import deduplicate_with_counts, skew_join
from tallyhouse.plans.registry import all_plans
from tallyhouse.reports.shop import marts, sales
from tallyhouse.sources.event_log import read_query_log, recording
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.layout import Layout
from tests.support.checks import assert_same_rows, get_final_plan
from tests.support.rows import frame

PLANS = all_plans()

# These settings make Spark plan megabyte-scale tables as if they were terabyte-scale.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left = frame(
        spark, "key string, a int", [("x", 1), ("x", 1), ("", 2), (None, 3), ("y", 4)]
    )
    right = frame(spark, "key string, b int", [("x", 5), ("x", 6), ("", 7), (None, 8)])
    assert_same_rows(skew_join(left, right, "key", how), left.join(right, "key", how))


def test_skew_join_triggers_aqe_skew_handling_unlike_regular_join(spark, configure):
    configure(LARGE_SCALE_CONF)
    ids_df = spark.range(90_000, numPartitions=8)
    facts_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    key_counts_df = deduplicate_with_counts(ids_df.selectExpr("id DIV 2 AS key"), "key")

    def uses_skew_handling(joined_df) -> bool:
        return "skew=true" in get_final_plan(
            joined_df.agg(F.max("payload"), F.sum("copies"))
        )

    assert uses_skew_handling(skew_join(facts_df, key_counts_df, "key"))
    assert not uses_skew_handling(facts_df.join(key_counts_df, "key"))


def test_marts_avoid_join_fan_out_on_hot_key(spark):
    """A naive join of these three tables would produce 10^15 rows."""
    row_count = 100_000
    df = spark.range(row_count).selectExpr(
        "'o' AS order_id",
        "'c' AS customer_id",
        "string(id) AS customer_unique_id",
        "'KQ' AS customer_state",
        "'delivered' AS order_status",
        "TIMESTAMP_NTZ '2025-03-01' AS order_purchase_timestamp",
        "1.5::decimal(10,2) AS price",
        "0.5::decimal(10,2) AS freight_value",
    )
    orders = df.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )
    customers = df.select("customer_id", "customer_unique_id", "customer_state")
    items = df.select("order_id", "price", "freight_value")

    assert marts.monthly_sales(orders, items).first().total_orders == row_count**2
    state = marts.state_ranking(orders, customers, items, threshold=0).first()
    assert state[:4] == ("KQ", 1, row_count, 2 * row_count**3)
    assert (
        sales.buyer_concentration(orders, customers, items).first().revenue
        == 2 * row_count**2
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("state_sales_ranking", 10),
        ("seller_performance_analysis", 11),
        ("product_category_analysis", 11),
        ("customer_revenue_concentration", 16),
    ],
)
def test_report_is_lazy_and_stays_within_shuffle_limit(
    spark, sample_dir, configure, name, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tracker = spark.sparkContext.statusTracker()
    jobs_before = set(tracker.getJobIdsForGroup())
    report = PLANS[name](spark, sample_dir)
    assert set(tracker.getJobIdsForGroup()) <= jobs_before
    plan = get_final_plan(report)
    assert spark.conf.get("spark.checkpoint.dir") not in plan
    assert len(set(re.findall(r"- Exchange .*\[plan_id=(\d+)\]", plan))) <= shuffles


def test_global_sort_spreads_duplicate_rows_across_partitions(spark):
    df = spark.range(120_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 417, id % 999) AS key"
    )
    sorted_df = Layout(("key",)).sort_as_one_run(df, files=12)
    max_partition_rows = max(
        size for _, size in sorted_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert max_partition_rows < 120_000 / 6


@pytest.mark.parametrize(
    ("name", "columns", "filters"),
    [
        (
            "birth_cohort_by_region",
            "region,date_birth,gender",
            ["In(region", "Equal(date_birth"],
        ),
        (
            "married_cohort",
            "region,date_birth,gender,is_marital",
            ["region,80", "is_marital,1"],
        ),
        (
            "csv_geolocation_by_zip",
            "target,line_no,line_text",
            ["EqualTo(target,geolocation)"],
        ),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, configure, name, columns, filters
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(PLANS[name](spark, sample_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan
    ).groups()
    assert re.sub(r":\w+", "", read_schema) == columns
    assert all(condition in pushed_filters for condition in filters)


@pytest.mark.parametrize(
    "name",
    [
        "top_sellers_by_state",
        "review_word_count",
        "recent_table_queries",
        "layout_timing_comparison",
    ],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_final_plan(PLANS[name](spark, sample_dir))
    )


def test_word_frequency_ranking_scans_corpus_once(spark, sample_dir, tmp_path):
    with recording(spark, str(tmp_path)):
        ranked_df = PLANS["word_frequency_ranking"](spark, sample_dir)
        ranked_df.write.format("noop").mode("append").save()
    rows_read = read_query_log(spark, str(tmp_path)).agg(F.sum("read_rows")).first()[0]
    assert rows_read == read_table(spark, sample_dir, "documents").count()
