"""Table-building jobs that run against a data directory.

Each job writes its tables to a new scratch warehouse and returns the stored result.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators import expectations
from tillhouse.operators.joins import union_all
from tillhouse.plans import corrections, merges, repairs, star, upserts
from tillhouse.plans.gold import CUSTOMER_METRICS, DAILY_SALES, fill_daily_gaps
from tillhouse.plans.partial_keys import refresh_partial_key_star
from tillhouse.plans.refresh import (
    refresh_from_silver,
    refresh_gold,
    compute_table_totals,
)
from tillhouse.plans.silver import (
    STRICT_RULES,
    read_valid_sales,
    refresh_silver,
    compute_quality_metrics,
)
from tillhouse.schema import (
    ADDRESS,
    BRONZE,
    BUYER,
    CUSTOMER_GOLD,
    DAILY_GOLD,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT,
    PRODUCT,
    QUALITY_HISTORY,
    QUALITY_METRICS,
    QUARANTINE,
    SILVER,
)
from tillhouse.session import materialize
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.warehouse import Warehouse

QUARTER_STARTS = (date(2024, 4, 1), date(2024, 7, 1), date(2024, 10, 1))


def sales_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table from records with non-null transaction and product IDs."""
    bronze = read_dataset(spark, data_dir, "sales_raw")
    return cast_decimals_to_double(
        refresh_silver(Warehouse.scratch(spark), bronze, quarantine=False)
    )


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver and return the quarantined records with their failed checks."""
    warehouse = Warehouse.scratch(spark)
    refresh_silver(warehouse, read_dataset(spark, data_dir, "sales_raw"))
    return cast_decimals_to_double(warehouse.read(QUARANTINE))


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts for each mandatory check."""
    return _store_in_scratch(
        QUALITY_METRICS,
        compute_quality_metrics(read_dataset(spark, data_dir, "sales_raw")),
    )


def quality_history(
    spark: SparkSession, data_dir: str, prior_run_dates: Sequence[date] = QUARTER_STARTS
) -> DataFrame:
    """Refresh silver as of each of `prior_run_dates` and today, and return the quality history."""
    bronze = read_dataset(spark, data_dir, "sales_raw")
    warehouse = Warehouse.scratch(spark)
    for snapshot in (
        *(_split_loads(bronze, run_date)[0] for run_date in prior_run_dates),
        bronze,
    ):
        refresh_silver(warehouse, snapshot)
    return warehouse.read(QUALITY_HISTORY)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined records into silver and return each with its restored IDs and status."""
    warehouse = Warehouse.scratch(spark)
    refresh_silver(warehouse, read_dataset(spark, data_dir, "sales_raw"))
    columns = (
        "transaction_id",
        "product_id",
        "transaction_date",
        "product_name",
        "total_amount",
    )
    replayed = corrections.replay_quarantine(warehouse)
    return cast_decimals_to_double(
        replayed.select("filesource", *columns, "restored_ids", "status")
    )


def withdraw_faulty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the nine tables' totals before and after withdrawing files over 20% invalid."""
    warehouse = _copy_to_scratch_warehouse(
        spark, {BRONZE: read_dataset(spark, data_dir, "sales_raw")}
    )
    tables = {BRONZE: warehouse.read(BRONZE)}
    tables[SILVER] = refresh_silver(warehouse, tables[BRONZE])
    tables |= refresh_from_silver(warehouse, tables[SILVER])
    before = materialize(compute_table_totals(tables), "totals")
    faulty_files = corrections.find_faulty_files(tables[BRONZE])
    after = compute_table_totals(corrections.withdraw_files(warehouse, faulty_files))
    comparison = before.toDF("table_name", "rows_before", "revenue_before").join(
        after.toDF("table_name", "rows_after", "revenue_after"), "table_name"
    )
    metric_columns = ("rows_before", "rows_after", "revenue_before", "revenue_after")
    return cast_decimals_to_double(comparison.select("table_name", *metric_columns))


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records that pass the strict rules and summarize revenue by set of failed rules."""
    bronze = read_dataset(spark, data_dir, "sales_raw")
    _store_in_scratch(
        "completed_sales", expectations.expect_or_drop(bronze, STRICT_RULES)
    )
    return cast_decimals_to_double(
        expectations.summarize_failures(bronze, STRICT_RULES, "total_amount")
    )


def daily_sales_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven sales metrics per day and category."""
    return _store_in_scratch(
        DAILY_GOLD, DAILY_SALES.compute(read_valid_sales(spark, data_dir))
    )


def customer_metrics_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight lifetime metrics per customer name."""
    return _store_in_scratch(
        CUSTOMER_GOLD, CUSTOMER_METRICS.compute(read_valid_sales(spark, data_dir))
    )


def daily_sales_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily metrics, with one row for every day and category."""
    return cast_decimals_to_double(
        fill_daily_gaps(DAILY_SALES.compute(read_valid_sales(spark, data_dir)))
    )


def refreshed_gold_totals(
    spark: SparkSession, data_dir: str, since: date = date(2024, 7, 1)
) -> DataFrame:
    """Refresh gold tables that are stale from `since` onward and return row counts and revenue."""
    silver = read_valid_sales(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_gold(warehouse, _split_loads(silver, since)[0])
    return cast_decimals_to_double(
        compute_table_totals(refresh_gold(warehouse, silver))
    )


def silver_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and read it back by its catalog name, as a downstream job would."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(SILVER, read_valid_sales(spark, data_dir))
    return cast_decimals_to_double(spark.table(warehouse.qualified(SILVER)))


def silver_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables published by a silver refresh, with catalog comments and row counts."""
    warehouse = Warehouse.scratch(spark)
    refresh_silver(warehouse, read_dataset(spark, data_dir, "sales_raw"))
    return union_all(
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(warehouse.comment(name)).alias("comment"),
            F.count("*").alias("row_count"),
        )
        for name in (SILVER, QUARANTINE, QUALITY_METRICS)
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with a surrogate key per delivery address."""
    return _store_in_scratch(
        DIM_LOCATION, star.build_dim_location(read_valid_sales(spark, data_dir))
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension for complete addresses only and join in the address columns."""
    silver = read_valid_sales(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    locations = warehouse.replace(DIM_LOCATION, star.build_dim_location(silver))
    customers = star.build_dim_customer(silver, complete_addresses_only=True)
    customers = warehouse.replace(DIM_CUSTOMER, customers)
    return customers.join(locations, "location_key", "left").select(
        *customers.columns, *ADDRESS
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with a surrogate key per product version."""
    return _store_in_scratch(
        DIM_PRODUCT, star.build_dim_product(read_valid_sales(spark, data_dir))
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per day with a sale."""
    return _store_in_scratch(
        DIM_DATE, star.build_dim_date(read_valid_sales(spark, data_dir))
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return fact rows enriched with dimension attributes."""
    tables = star.refresh_star(
        Warehouse.scratch(spark), read_valid_sales(spark, data_dir)
    )
    attributes = (*BUYER, *ADDRESS, "product_id", "product_name", "category")
    enriched = star.with_dimension_attributes(tables[FACT], tables, attributes)
    return cast_decimals_to_double(enriched.selectExpr(*star.FACT_COLUMNS, *attributes))


def fact_sales_on_partial_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table using partial join keys, with each row's matched address and price."""
    tables = refresh_partial_key_star(
        Warehouse.scratch(spark), read_valid_sales(spark, data_dir)
    )
    return cast_decimals_to_double(tables[FACT])


def star_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales in the legacy star schema by month, delivery state and category."""
    return cast_decimals_to_double(
        star.aggregate_facts(
            star.read_mart(spark, data_dir),
            ["year", "month", "state", "category"],
            fact_rows="count(*)",
            transactions="count(DISTINCT transaction_id)",
            items="sum(quantity)",
            revenue="sum(total_amount)",
            discounts="sum(discount)",
        )
    )


def star_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy star schema with deduplicated dimensions and return the remapped keys."""
    report = repairs.deduplicate_dimensions(
        star.read_mart(spark, data_dir), Warehouse.scratch(spark)
    )
    return report.replace(star.MART_NAMES, subset="dimension")


def bronze_remove_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze with only the first load of each file and report removals per file."""
    bronze = read_dataset(spark, data_dir, "sales_raw")
    return cast_decimals_to_double(
        repairs.deduplicate_file_loads(bronze, Warehouse.scratch(spark))
    )


def daily_sales_merge(
    spark: SparkSession, data_dir: str, since: date = date(2024, 10, 1)
) -> DataFrame:
    """Build the daily table from the loads before `since`, then merge in the later ones."""
    silver = read_valid_sales(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    initial_load, incremental_load = _split_loads(silver, since)
    merges.store_daily_sales(warehouse, initial_load)
    return cast_decimals_to_double(
        merges.merge_daily_sales(warehouse, silver, incremental_load)
    )


def latest_lines_merge(
    spark: SparkSession, data_dir: str, since: date = date(2024, 7, 1)
) -> DataFrame:
    """Upsert two batches split at `since` and return the latest record for each order line."""
    warehouse = Warehouse.scratch(spark)
    initial_load, incremental_load = _split_loads(
        read_valid_sales(spark, data_dir), since
    )
    merges.merge_order_lines(warehouse, initial_load)
    return cast_decimals_to_double(
        merges.merge_order_lines(warehouse, incremental_load)
    )


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product versions from new sales into the legacy product dimension and return it."""
    mart = star.read_mart(spark, data_dir, DIM_PRODUCT)
    products = upserts.upsert_products(
        _copy_to_scratch_warehouse(spark, mart), read_valid_sales(spark, data_dir)
    )
    legacy_keys = (
        mart[DIM_PRODUCT]
        .selectExpr("product_key", "product_key AS stored_key")
        .distinct()
    )
    return cast_decimals_to_double(
        products.join(legacy_keys, "product_key", "left").select(
            "product_key", "stored_key", *PRODUCT, "last_sold_at"
        )
    )


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers into the legacy dimensions and return the inserted customers."""
    warehouse = _copy_to_scratch_warehouse(
        spark, star.read_mart(spark, data_dir, DIM_LOCATION, DIM_CUSTOMER)
    )
    return upserts.insert_customers(warehouse, read_valid_sales(spark, data_dir))


def fact_sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new sales to the legacy fact table and return each sale's keys and load status."""
    warehouse = _copy_to_scratch_warehouse(spark, star.read_mart(spark, data_dir))
    journal = upserts.append_facts(warehouse, read_valid_sales(spark, data_dir))
    columns = (
        "transaction_id",
        "product_id",
        "date_key",
        "total_amount",
        *star.NATURAL_KEYS,
    )
    return cast_decimals_to_double(journal.select(*columns, "status"))


def _store_in_scratch(name: str, rows: DataFrame) -> DataFrame:
    return cast_decimals_to_double(
        Warehouse.scratch(rows.sparkSession).replace(name, rows)
    )


def _copy_to_scratch_warehouse(spark: SparkSession, tables: star.Star) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_all(tables)
    return warehouse


def _split_loads(silver: DataFrame, since: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.expr(f"inserted_timestamp < '{since}'")
    return silver.filter(is_before_cutoff), silver.filter(~is_before_cutoff)
