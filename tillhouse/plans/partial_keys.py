"""Build a fact table by joining on partial natural keys, and measure the resulting errors.

Joining customers without the address, products without the version and locations without the
street duplicates some sales and drops others, since null keys never match. Use this module to
reproduce or explain reports built that way; `tillhouse.plans.star` is the correct implementation.
"""

from itertools import chain

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.money import total
from tillhouse.operators.joins import salted_join, block_join
from tillhouse.plans import star
from tillhouse.schema import (
    BUYER,
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT,
    SALES_COLUMNS,
)
from tillhouse.sources.warehouse import Warehouse

# The dimension with the highest fan-out is joined last, so that its output is never shuffled.
PARTIAL_KEYS = {
    DIM_CUSTOMER: BUYER,
    DIM_LOCATION: ("city", "state", "zip_code"),
    DIM_PRODUCT: ("product_id",),
}


def build_partial_key_dimensions(silver: DataFrame) -> dict[str, DataFrame]:
    """Build the three dimensions used in the partial-key joins."""
    return {
        DIM_LOCATION: star.build_dim_location(silver),
        DIM_CUSTOMER: star.build_dim_customer(silver, complete_addresses_only=True),
        DIM_PRODUCT: star.build_dim_product(silver),
    }


def build_partial_key_facts(silver: DataFrame, dimensions: star.Star) -> DataFrame:
    """Build one fact row per sale and combination of matching dimension rows.

    The fact columns are followed by the two addresses and the price, which distinguish a sale's
    duplicates. They are carried through the joins to avoid joining the fanned-out rows again.
    """
    addresses = dimensions[DIM_LOCATION].select("location_key", "delivery_address")
    enriched_dims = {
        **dimensions,
        DIM_CUSTOMER: dimensions[DIM_CUSTOMER].join(addresses, "location_key"),
    }
    attribute_exprs = {
        DIM_CUSTOMER: "delivery_address AS customer_address",
        DIM_LOCATION: "delivery_address AS location_address",
        DIM_PRODUCT: "price AS product_price",
    }
    lookups = {
        join_keys: enriched_dims[name]
        .selectExpr(star.DIMENSION_KEYS[name], attribute_exprs[name], *join_keys)
        .dropna(subset=join_keys)
        for name, join_keys in PARTIAL_KEYS.items()
    }
    source_columns = [column for column in star.FACT_COLUMNS if column in SALES_COLUMNS]
    sales = silver.select(
        *source_columns,
        *chain(*lookups),
        *named_exprs(date_key="date(transaction_date)"),
    )
    return block_join(sales, lookups, "inner", multiplying=True).selectExpr(
        *star.FACT_COLUMNS, "customer_address", "location_address", "product_price"
    )


def refresh_partial_key_star(warehouse: Warehouse, silver: DataFrame) -> star.Star:
    """Replace the three dimensions, then the fact table, and return the stored tables."""
    dimensions = warehouse.replace_all(build_partial_key_dimensions(silver))
    return dimensions | {
        FACT: warehouse.replace(FACT, build_partial_key_facts(silver, dimensions))
    }


def compute_partial_key_totals(silver: DataFrame) -> DataFrame:
    """Compute each transaction's row count and revenue in silver and in `build_partial_key_facts`.

    The fact table is not built: a sale's fan-out is the product of its three match counts.
    """
    match_counts = {}
    for name, dimension in build_partial_key_dimensions(silver).items():
        join_keys = PARTIAL_KEYS[name]
        match_counts[join_keys] = (
            dimension.groupBy(*join_keys).count().toDF(*join_keys, name).dropna()
        )
    fan_out_sql = " * ".join(PARTIAL_KEYS)
    sales = salted_join(silver, match_counts)
    return sales.groupBy("transaction_id").agg(
        *named_exprs(
            silver_rows="count(*)",
            fact_rows=total(fan_out_sql),
            silver_revenue=total("total_amount"),
            fact_revenue=total(f"total_amount * ({fan_out_sql})"),
        )
    )
