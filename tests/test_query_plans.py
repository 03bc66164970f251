"""Tests for the physical plan properties needed to scale to large datasets."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tests.compare import get_query_plan
from tests.rows import create_df, record
from waybill import schemas
from waybill.operators.curation import curate_orders
from waybill.operators.enrichment import with_customer_state, with_seller_region
from waybill.operators.extract import parse_order_fields, cast_order_fields
from waybill.operators.increments import find_missed_rows, filter_time_range
from waybill.operators.joins import lookup_join, build_bloom_predicate, anti_join
from waybill.operators.keys import filter_new_rows
from waybill.operators.messages import flatten_messages
from waybill.operators.orders import build_order_view
from waybill.operators.rejects import split_rejects
from waybill.operators.row_work import spread
from waybill.reports.regional import state_scorecard
from waybill.scratch import materialize
from waybill.session import setting


@pytest.fixture
def as_if_large(spark):
    """Simulate large data by disabling auto-broadcast joins and lowering AQE size thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(setting(spark, name, value))
        yield


def test_incremental_curation_pushes_down_filters_and_avoids_shuffle(shop):
    increment = filter_time_range(
        shop.landing, "2024-03-05", "2024-03-09", "load_timestamp"
    )
    plan = get_query_plan(curate_orders(increment))
    assert "Exchange" not in plan
    assert "GreaterThan(load_timestamp" in plan and "IsNotNull(payment_type)" in plan
    assert "order_approved_at" not in plan


def test_scorecard_partially_aggregates_versions_before_shuffle(shop, as_if_large):
    plan = get_query_plan(state_scorecard(shop.landing, shop.sellers, shop.reviews))
    assert "partial_max(struct(log_time" in plan
    for unwanted in (
        "Window",
        "Broadcast",
        "Cartesian",
        "Python",
        "review_comment",
        "seller_city",
    ):
        assert unwanted not in plan


def test_lines_and_messages_are_parsed_once(shop):
    lines, _ = split_rejects(cast_order_fields(parse_order_fields(shop.order_lines)))
    assert get_query_plan(lines).count("from_csv(") == 1
    messages, _ = split_rejects(flatten_messages(shop.messages))
    assert get_query_plan(messages).count('":"end"}]}') == 1


@pytest.mark.parametrize("join", ["buyers", "sellers", "aggregate", "anti"])
def test_aqe_splits_skewed_join_key_across_tasks(spark, as_if_large, join):
    key_expr = "if(id % 3 = 0, '0', string(id % 1000))"
    orders = spark.range(0, 60_000, 1, 8).selectExpr(
        "md5(string(id)) AS order_id",
        f"{key_expr} AS customer_id",
        f"to_json(array({key_expr})) AS seller_ids",
    )
    dimension = spark.range(1000).selectExpr("string(id)", "string(id % 27)")
    buyers = dimension.toDF("customer_id", "customer_state")
    unmatched_buyers = buyers.selectExpr("'x' || customer_id AS customer_id")
    joined = {
        "buyers": with_customer_state(orders, buyers),
        "sellers": with_seller_region(
            orders, dimension.toDF("seller_id", "seller_state")
        ),
        "aggregate": lookup_join(
            orders, buyers.groupBy("customer_id").count(), "customer_id"
        ),
        "anti": anti_join(orders, unmatched_buyers.distinct(), ["customer_id"]),
    }[join]
    total = joined.agg(count("*"), F.max(F.hash("*")))
    assert total.collect()[0][0] == 60_000
    assert "skew=true" in get_query_plan(total, "simple")


def test_hot_key_is_salted_when_aqe_cannot_detect_skew(spark, as_if_large):
    orders = spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS order_id", "id * sign(id % 3) AS key"
    )
    orders = orders.withColumn("key", col("key").cast("long"))
    buyers = spark.range(60_000).selectExpr("int(id) AS key", "id AS found")
    assert "_left_salt" not in get_query_plan(lookup_join(orders, buyers, "key"))
    with setting(spark, "spark.sql.shuffle.partitions", "2001"):
        assert "_left_salt" in get_query_plan(lookup_join(orders, buyers, "key"))
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined = lookup_join(orders, buyers, "key").withColumn(
            "task", spark_partition_id()
        )
        agg_exprs = (
            "count(*)",
            "count_if(key = found)",
            "count(DISTINCT task) FILTER (WHERE key = 0)",
        )
        row_count, match_count, hot_key_task_count = joined.selectExpr(
            *agg_exprs
        ).first()
    assert row_count == match_count == 60_000 and hot_key_task_count > 1


def copies(spark, schema, row: dict, num_copies: int):
    duplicates = create_df(spark, schema, [row]).withColumn(
        "copy", expr(f"explode(sequence(1, {num_copies}))")
    )
    return materialize(duplicates.coalesce(1).drop("copy"))


def test_duplicate_rows_are_salted_and_preserved(spark, shop, as_if_large):
    log = copies(spark, schemas.RECORD, record(order_id="never landed"), 30_000)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        missed = find_missed_rows(log, shop.landing, "2024-03-13")
        partition_sizes = [
            row["count"]
            for row in missed.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and len(partition_sizes) > 1


def test_large_order_join_is_split_across_tasks_with_single_file_input(
    spark, as_if_large
):
    def make_table(schema, **row_counts):
        rows = [
            {"order_id": order} for order, n in row_counts.items() for _ in range(n)
        ]
        return materialize(create_df(spark, schema, rows).coalesce(1))

    payments = make_table(schemas.PAYMENT_SCHEMA, a=2, b=10_000, c=2_000, d=1)
    items = make_table(schemas.ITEM_SCHEMA, a=20_000, b=3, c=2_000, d=2)
    view = build_order_view(
        make_table(schemas.ORDER_HEADER_SCHEMA, a=1, b=1, c=1, d=1), payments, items
    )
    partition_counts = view.groupBy("order_id", spark_partition_id()).count().collect()
    sizes = {
        order: [n for order_id, _, n in partition_counts if order_id == order]
        for order in "abcd"
    }
    assert [sum(sizes[order]) for order in "abcd"] == [40_000, 30_000, 4_000_000, 2]
    assert max(sizes["c"]) < 1_500_000


def test_bloom_filter_prunes_landed_keys_when_pull_cannot_be_broadcast(
    spark, as_if_large
):
    history = materialize(
        spark.range(200_000).selectExpr("nullif(string(id), '7') AS key")
    )
    pull = materialize(
        spark.range(-1_000, 1_000).selectExpr("nullif(string(id), '7') AS key")
    )
    assert (
        1_000
        <= history.filter(build_bloom_predicate(history, pull, ["key"])).count()
        < 1_100
    )
    new_rows = filter_new_rows(pull, history, ["key"])
    plan_lines = get_query_plan(new_rows, "simple").splitlines()
    bloom_index = next(
        i for i, line in enumerate(plan_lines) if "Filter" in line and "xxhash" in line
    )
    assert "Exchange" in plan_lines[bloom_index - 1] and new_rows.count() == 1_000


def test_semi_join_prunes_landed_keys_before_shuffle_for_small_pull(shop):
    pull = materialize(shop.log.select(*schemas.RECORD_KEY).distinct())
    plan = get_query_plan(filter_new_rows(pull, shop.landing), "simple")
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    ("row_group_bytes", "is_shuffled"), [(1 << 30, True), (1 << 16, False)]
)
def test_only_unsplittable_files_are_repartitioned(
    spark, tmp_path, row_group_bytes, is_shuffled
):
    df = spark.range(0, 50_000, 1, 1).selectExpr("sha2(string(id), 256) AS text")
    df.write.option("parquet.block.size", row_group_bytes).parquet(f"{tmp_path}/texts")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "64k"):
        assert (
            "Exchange"
            in get_query_plan(spread(spark.read.parquet(f"{tmp_path}/texts")))
        ) == is_shuffled
