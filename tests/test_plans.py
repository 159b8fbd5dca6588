"""Tests that Spark's physical plans scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tillhouse.analytics.products import get_top_products
from tillhouse.operators.joins import match
from tillhouse.plans import star
from tillhouse.plans.gold import CUSTOMER_METRICS, DAILY_SALES
from tillhouse.plans.partial_keys import (
    build_partial_key_dimensions,
    build_partial_key_facts,
    compute_partial_key_totals,
)
from tillhouse.plans.silver import read_valid_sales
from tillhouse.plans.upserts import resolve_keys
from tillhouse.session import materialize

# Lower Spark's size thresholds so the sample behaves like a table too large to broadcast.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def silver(spark, sample_data):
    return read_valid_sales(spark, sample_data)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skewed(spark, sample_data):
    """Return the sample with a third of its rows assigned to one product version and transaction."""
    silver = read_valid_sales(spark, sample_data).repartition(8)
    hot_keys = {
        "transaction_id": "''",
        "product_id": "''",
        "product_name": "''",
        "category": "''",
    }
    values = {name: hot_keys.get(name, name) for name in silver.columns} | {
        "price": "NULL"
    }
    skew_exprs = (
        f"if(pmod(pick, 3) = 0, {value}, {name}) AS {name}"
        for name, value in values.items()
    )
    return materialize(
        silver.selectExpr("*", "hash(*) AS pick").selectExpr(*skew_exprs), "skewed"
    )


def test_daily_sales_use_column_pruning_and_predicate_pushdown(silver, plan_of):
    plan = plan_of(DAILY_SALES.compute(silver))
    assert "IsNotNull(transaction_id), IsNotNull(product_id)" in plan
    assert not re.search("ReadSchema: .*(email|address|product_name|filesource)", plan)


@pytest.mark.parametrize(
    "metrics", [DAILY_SALES, CUSTOMER_METRICS], ids=lambda m: m.table
)
def test_gold_table_scans_silver_once(silver, plan_of, metrics):
    assert plan_of(metrics.compute(silver)).count("ReadSchema") == 1


def test_small_dimensions_trigger_no_jobs_and_allow_predicate_pushdown(
    spark, sample_data, plan_of
):
    mart = star.read_mart(spark, sample_data)
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup(), default=-1)
    revenue_df = star.aggregate_facts(
        mart, ["date_key", "state"], revenue="sum(total_amount)"
    )
    plan = plan_of(revenue_df.filter("date_key = DATE '2023-03-01'"))
    assert max(tracker.getJobIdsForGroup(), default=-1) == last_job_id
    assert "EqualTo(date_key,2023-03-01)" in plan


def test_date_filter_is_pushed_through_salted_joins_to_fact_scan(
    spark, sample_data, configure, plan_of
):
    configure(SCALED_DOWN_CONF)
    mart = star.read_mart(spark, sample_data)
    date_filter = "date_key > DATE '2023-03-01'"
    plan = plan_of(
        star.aggregate_facts(
            mart, ["category"], date_filter, revenue="sum(total_amount)"
        )
    )
    assert "lane" in plan and "GreaterThan(date_key,2023-03-01)" in plan


def test_facts_are_not_shuffled_after_join_fan_out(silver, configure, plan_of):
    configure(SCALED_DOWN_CONF)
    plan = plan_of(
        build_partial_key_facts(silver, build_partial_key_dimensions(silver))
    )
    assert "Exchange" not in plan[: plan.index("Join")]
    assert "product_id" in re.findall(r"Left keys .*", plan)[-1]


def test_lookups_prune_unused_columns(silver, plan_of):
    assert not re.search(
        "ReadSchema: .*(discount|filesource)",
        plan_of(compute_partial_key_totals(silver)),
    )


def test_fact_table_requires_no_shuffle(silver, plan_of):
    assert not re.search("Exchange|Join|Python", plan_of(star.facts(silver)))


def test_top_products_apply_partial_limit_before_shuffle(silver, plan_of):
    assert "row_number(), 5, Partial" in plan_of(get_top_products(silver))


def described_facts(silver):
    dimensions = star.build_dimensions(silver)
    return star.with_dimension_attributes(
        star.facts(silver), dimensions, ["state", "category"]
    )


def stored_keys(silver):
    return resolve_keys(silver, star.build_dimensions(silver))


@pytest.mark.parametrize("job", [described_facts, stored_keys])
def test_lookups_distribute_hot_key_across_partitions_without_aqe(
    skewed, configure, job
):
    configure(SCALED_DOWN_CONF | {"spark.sql.adaptive.enabled": "false"})
    rows_per_partition = [
        row[1] for row in job(skewed).groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == skewed.count()
    assert max(rows_per_partition) < 0.15 * sum(rows_per_partition)


def test_aqe_splits_skewed_partition_in_join_with_aggregate(skewed, configure, plan_of):
    configure(SCALED_DOWN_CONF)
    result = match(skewed, skewed.groupBy("product_id").count(), ["product_id"])
    result.collect()
    assert "skew=true" in plan_of(result)
