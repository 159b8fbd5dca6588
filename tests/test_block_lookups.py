"""Tests for block joins, which fetch lookup matches for each block. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, make_sale
from tests.comparison import assert_tables_equal
from tests.shuffles import get_shuffled_columns
from tillhouse.operators import joins
from tillhouse.operators.joins import block_join, match
from tillhouse.plans import star
from tillhouse.plans.partial_keys import (
    build_partial_key_dimensions,
    build_partial_key_facts,
)
from tillhouse.plans.upserts import resolve_keys
from tillhouse.session import materialize


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def silver(spark):
    sales = [
        make_sale(customer_name=f"C{n % 7}", product_id=f"P{n % 5}") for n in range(35)
    ]
    return materialize(make_df(spark, sales), "sales")


def count_sales_shuffles(df) -> int:
    return sum("total_amount" in columns for columns in get_shuffled_columns(df))


@pytest.mark.parametrize(
    ("how", "multiplying", "colliding"),
    [("left", False, False), ("inner", True, False), ("left", False, True)],
)
def test_block_join_matches_chained_joins(
    spark, monkeypatch, how, multiplying, colliding
):
    if colliding:
        original_hash = joins._key_hash
        monkeypatch.setattr(
            joins, "_key_hash", lambda *args: f"pmod({original_hash(*args)}, 2)"
        )
    df = spark.range(0, 600, numPartitions=7).selectExpr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE id END AS k",
        "nullif(string(id % 3), '0') AS j",
    )
    k_lookup = spark.createDataFrame(
        [(None, "a"), (1, "b"), (1, "b"), (3, "d")], "k int, v string"
    )
    j_lookup = spark.createDataFrame(
        [(None, 5), ("", 6), ("1", 7), ("1", 8)], "j string, w int"
    )
    joined_df = block_join(df, {("k",): k_lookup, ("j",): j_lookup}, how, multiplying)
    assert_tables_equal(
        joined_df, match(match(df, k_lookup, ["k"], how), j_lookup, ["j"], how)
    )


def test_block_join_spreads_skewed_keys_across_partitions(spark):
    df = spark.range(0, 800, numPartitions=8).selectExpr(
        "id div 800 AS k", "id div 800 AS j"
    )
    lookups = {
        (key,): spark.range(3).selectExpr(f"id AS {key}", f"id AS of_{key}")
        for key in "kj"
    }
    partition_counts = block_join(df, lookups).groupBy(F.spark_partition_id()).count()
    assert [count for _, count in partition_counts.collect()] == [100] * 8


def test_partial_key_join_shuffles_sales_once(silver):
    assert (
        count_sales_shuffles(
            build_partial_key_facts(silver, build_partial_key_dimensions(silver))
        )
        == 1
    )


def test_key_resolution_shuffles_sales_once(silver):
    assert (
        count_sales_shuffles(resolve_keys(silver, star.build_dimensions(silver))) == 1
    )


def test_dimension_attribute_join_shuffles_facts_once(silver):
    attributes = ["state", "customer_name", "product_id"]
    enriched_df = star.with_dimension_attributes(
        star.facts(silver), star.build_dimensions(silver), attributes
    )
    assert count_sales_shuffles(enriched_df) == 1
    assert_tables_equal(enriched_df.select(*attributes), silver.select(*attributes))
