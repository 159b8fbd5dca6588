"""Incremental loads into a legacy star schema whose existing keys must never change.

The legacy dimensions may contain duplicate rows and several surrogate keys per natural key.
Lookups use the smallest surrogate key to prevent join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import named_exprs
from tillhouse.operators.joins import block_join, match
from tillhouse.plans import star
from tillhouse.schema import (
    ADDRESS,
    BUYER,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT,
    LINEAGE_SCHEMA,
    PRODUCT,
)
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.warehouse import Warehouse

FACT_JOURNAL = "fact_sales_journal"
HELD_SALES = "fact_sales_held"


def upsert_products(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Insert new product versions, update `last_sold_at`, and return the dimension."""
    source = silver.groupBy(*PRODUCT).agg(
        *named_exprs(last_sold_at="max(transaction_date)")
    )

    def merge_products(target: DataFrame) -> DataFrame:
        last_sold_expr = "last_sold_at" if "last_sold_at" in target.columns else "NULL"
        existing = target.select(
            "product_key", *PRODUCT, *named_exprs(previous=last_sold_expr)
        ).distinct()
        updated = match(existing, source, PRODUCT, "left").select(
            "product_key",
            *PRODUCT,
            *named_exprs(last_sold_at="greatest(previous, last_sold_at)"),
        )
        new_products = match(
            source, target.select(*PRODUCT).distinct(), PRODUCT, "left_anti"
        )
        return updated.unionByName(star.with_keys(new_products, "product_key"))

    return warehouse.update(DIM_PRODUCT, merge_products)


def insert_customers(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Insert new addresses, then new customers, and return the inserted customers.

    `stored_location_key` is the address's existing key, or null if the address is also new.
    """
    dimensions = {name: warehouse.read(name) for name in (DIM_LOCATION, DIM_CUSTOMER)}
    source = silver.select(*BUYER, *ADDRESS).distinct()
    unmatched = match(
        source, _get_customer_keys(dimensions), BUYER + ADDRESS, "left_anti"
    )
    location_keys = _get_min_surrogate_keys(
        dimensions[DIM_LOCATION], "location_key", ADDRESS
    )
    new_customers = materialize(
        match(unmatched, location_keys, ADDRESS, "left")
        .withColumnRenamed("location_key", "stored_location_key")
        .transform(star.with_keys, "customer_key", "location_key")
        .withColumn("location_key", F.coalesce("stored_location_key", "location_key"))
        .select(
            "customer_key", "location_key", "stored_location_key", *BUYER, *ADDRESS
        ),
        "new-customers",
    )
    new_addresses = new_customers.filter("stored_location_key IS NULL").select(
        "location_key", *ADDRESS
    )
    warehouse.append(DIM_LOCATION, new_addresses.distinct())
    warehouse.append(
        DIM_CUSTOMER, new_customers.select("customer_key", "location_key", *BUYER)
    )
    return new_customers


def resolve_keys(silver: DataFrame, dimensions: star.Star) -> DataFrame:
    """Look up each sale's surrogate keys; `status` is 'held' if any is missing, else 'appended'."""
    lookups = {
        ADDRESS: _get_min_surrogate_keys(
            dimensions[DIM_LOCATION], "location_key", ADDRESS
        ),
        BUYER + ADDRESS: _get_customer_keys(dimensions),
        PRODUCT: _get_min_surrogate_keys(
            dimensions[DIM_PRODUCT], "product_key", PRODUCT
        ),
    }
    is_orphan = " OR ".join(f"{key} IS NULL" for key in star.NATURAL_KEYS)
    derived_columns = named_exprs(
        date_key="date(transaction_date)", status=f"if({is_orphan}, 'held', 'appended')"
    )
    return block_join(silver, lookups).select("*", *derived_columns)


def append_facts(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Append sales whose dimension keys resolve to the fact table, and hold the rest for retry.

    Each run processes new file loads and previously held sales, and returns them with their keys
    and status. The results go to a write-ahead journal first, so if a run fails before updating
    all tables, the next run completes the writes.
    """
    last_batch_id = warehouse.last_batch(FACT_JOURNAL)
    if last_batch_id:
        _apply_journal_entry(warehouse, str(last_batch_id))
        processed_loads = (
            warehouse.read(FACT_JOURNAL).select(LINEAGE_SCHEMA.names).distinct()
        )
        held_sales = warehouse.read(HELD_SALES).to(silver.schema.toNullable())
        silver = match(
            silver, processed_loads, LINEAGE_SCHEMA.names, "left_anti"
        ).unionByName(held_sales)
    dimensions = {
        name: warehouse.read(name) for name in (DIM_LOCATION, DIM_CUSTOMER, DIM_PRODUCT)
    }
    warehouse.append(
        FACT_JOURNAL, resolve_keys(silver, dimensions), str(last_batch_id + 1)
    )
    return _apply_journal_entry(warehouse, str(last_batch_id + 1))


def _apply_journal_entry(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Apply a journal entry idempotently, writing the fact table last, and return its rows."""
    journal_entry = warehouse.read_batches(FACT_JOURNAL, batch_id)
    if not warehouse.has_batch(FACT, batch_id):
        facts = journal_entry.filter("status = 'appended'").selectExpr(
            *star.FACT_COLUMNS
        )
        new_dates = star.build_dim_date(facts, "date_key").join(
            warehouse.read(DIM_DATE), "date_key", "left_anti"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(DIM_DATE, new_dates, batch_id),
            lambda: warehouse.replace(
                HELD_SALES, journal_entry.filter("status = 'held'")
            ),
        )
        warehouse.append(FACT, facts, batch_id)
    return journal_entry


def _get_customer_keys(dimensions: star.Star) -> DataFrame:
    customers_with_address = dimensions[DIM_CUSTOMER].join(
        dimensions[DIM_LOCATION].distinct(), "location_key"
    )
    return _get_min_surrogate_keys(
        customers_with_address, "customer_key", BUYER + ADDRESS
    )


def _get_min_surrogate_keys(
    dimension: DataFrame, key: str, natural_key: Sequence[str]
) -> DataFrame:
    return dimension.groupBy(*natural_key).agg(F.min(key).alias(key))
