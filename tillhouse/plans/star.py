"""The star schema: four dimensions and a fact table with one row per line item.

Surrogate keys are hashes of the natural keys. Each of the five tables can therefore be derived
independently from silver, and the fact table, by far the largest, needs no join or shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.audit.reconciliation import require_fact_preserved
from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.keys import pack_key, surrogate_key
from tillhouse.operators.integrity import (
    ForeignKey,
    profile_foreign_keys,
    require_no_violations,
)
from tillhouse.operators.joins import block_join
from tillhouse.plans.layout import read_table, store_tables
from tillhouse.schema import (
    ADDRESS,
    BUYER,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT,
    PRODUCT,
)
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.warehouse import Warehouse

Star = Mapping[str, DataFrame]

DIMENSION_KEYS = {
    DIM_LOCATION: "location_key",
    DIM_CUSTOMER: "customer_key",
    DIM_PRODUCT: "product_key",
    DIM_DATE: "date_key",
}
NATURAL_KEYS = {
    "location_key": ADDRESS,
    "customer_key": BUYER + ADDRESS,
    "product_key": PRODUCT,
}
FOREIGN_KEYS = (
    *(ForeignKey(FACT, key, dimension) for dimension, key in DIMENSION_KEYS.items()),
    ForeignKey(DIM_CUSTOMER, "location_key", DIM_LOCATION),
)
FACT_COLUMNS = (
    "transaction_id",
    "customer_key",
    "product_key",
    "location_key",
    "date_key",
    "quantity",
    "price",
    "discount",
    "total_amount",
    "payment_method",
)

# Maps warehouse table names to the legacy star schema's dataset names in a data directory.
MART_NAMES = {
    DIM_LOCATION: "mart_location",
    DIM_CUSTOMER: "mart_customer",
    DIM_PRODUCT: "mart_product",
    DIM_DATE: "mart_date",
    FACT: "mart_fact",
}


def with_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Add the named surrogate keys, computed from the natural keys in `rows`."""
    return rows.withColumns(
        {key: surrogate_key(key, NATURAL_KEYS[key]) for key in keys}
    )


def build_dim_location(silver: DataFrame) -> DataFrame:
    """Build the location dimension with one row per address, including incomplete addresses."""
    members = silver.select(*ADDRESS).distinct()
    return with_keys(members, "location_key").select("location_key", *ADDRESS)


def build_dim_customer(
    silver: DataFrame, complete_addresses_only: bool = False
) -> DataFrame:
    """Build the customer dimension with one row per name, email and address.

    Excluding incomplete addresses gives a cleaner dimension but leaves some sales unmatched.
    """
    if complete_addresses_only:
        silver = silver.dropna(subset=ADDRESS)
    members = silver.select(*BUYER, *ADDRESS).distinct()
    keys = ("customer_key", "location_key")
    return with_keys(members, *keys).select(*keys, *BUYER)


def build_dim_product(silver: DataFrame) -> DataFrame:
    """Build the product dimension with one row per version (ID, name, category and price)."""
    members = silver.select(*PRODUCT).distinct()
    return with_keys(members, "product_key").select("product_key", *PRODUCT)


def build_dim_date(rows: DataFrame, date_column: str = "transaction_date") -> DataFrame:
    """Build the date dimension with one row per distinct calendar day in `date_column`."""
    dates = (
        rows.select(named_exprs(date_key=f"date({date_column})")).dropna().distinct()
    )
    date_parts = {part: f"{part}(date_key)" for part in ("year", "month", "day")}
    return dates.select("date_key", *named_exprs(**date_parts))


def facts(silver: DataFrame) -> DataFrame:
    """Build the fact table with exactly one row per silver row."""
    sales = silver.select("*", *named_exprs(date_key="date(transaction_date)"))
    return with_keys(sales, *NATURAL_KEYS).selectExpr(*FACT_COLUMNS)


def build_dimensions(silver: DataFrame) -> dict[str, DataFrame]:
    """Build the four dimensions, keyed by table name."""
    return {
        DIM_LOCATION: build_dim_location(silver),
        DIM_CUSTOMER: build_dim_customer(silver),
        DIM_PRODUCT: build_dim_product(silver),
        DIM_DATE: build_dim_date(silver),
    }


def refresh_star(warehouse: Warehouse, silver: DataFrame) -> Star:
    """Overwrite and return the five tables, validating the stored foreign keys and fact totals."""
    with cached(silver.select(*BUYER, *ADDRESS).distinct()) as buyers:
        buyer_dimensions = {
            DIM_LOCATION: build_dim_location(buyers),
            DIM_CUSTOMER: build_dim_customer(buyers),
        }
        dimensions = build_dimensions(silver) | buyer_dimensions
        star = store_tables(warehouse, dimensions | {FACT: facts(silver)})
    checks = partial(require_sound_keys, star), partial(
        require_fact_preserved, star[FACT], silver
    )
    run_concurrently(warehouse.spark, *checks)
    return star


def require_sound_keys(star: Star) -> None:
    """Raise unless every non-null foreign key matches exactly one dimension row."""
    violations = profile_foreign_keys(star, FOREIGN_KEYS).filter(
        "orphan_keys + ambiguous_keys > 0"
    )
    require_no_violations(violations, "foreign keys without exactly one dimension row")


def with_dimension_attributes(
    rows: DataFrame, star: Star, attributes: Sequence[str]
) -> DataFrame:
    """Join dimension attributes to `rows` by foreign key, with nulls for unmatched keys.

    Only dimensions with requested attributes are read, and they are deduplicated before the join.
    """
    missing_columns = [column for column in attributes if column not in rows.columns]
    lookups = {}
    for name, key in DIMENSION_KEYS.items():
        lookup_columns = [
            column
            for column in missing_columns
            if name in star and column in star[name].columns
        ]
        if lookup_columns:
            lookups[(key,)] = star[name].select(key, *lookup_columns).distinct()
    return block_join(rows, lookups) if lookups else rows


def aggregate_facts(
    star: Star, group_by: Sequence[str], where: str = "true", **measures: str
) -> DataFrame:
    """Group the fact table by fact or dimension columns, and compute the SQL `measures`.

    `where` is a predicate on fact columns only, and is pushed down to the table scan.
    """
    facts = star[FACT].filter(where)
    return (
        with_dimension_attributes(facts, star, group_by)
        .groupBy(*group_by)
        .agg(*named_exprs(**measures))
    )


def compute_star_coverage(star: Star) -> DataFrame:
    """Compute fact row count, revenue and distinct key counts per delivery state and category."""
    return aggregate_facts(
        {name: _with_packed_keys(df) for name, df in star.items()},
        ["state", "category"],
        fact_rows="count(*)",
        customers="count(DISTINCT customer_key)",
        products="count(DISTINCT product_key)",
        locations="count(DISTINCT location_key)",
        dates="count(DISTINCT date_key)",
        revenue="sum(total_amount)",
    )


def read_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the four dimensions and the fact table from `warehouse`."""
    return {name: read_table(warehouse, name) for name in (*DIMENSION_KEYS, FACT)}


def read_mart(spark: SparkSession, data_dir: str, *tables: str) -> dict[str, DataFrame]:
    """Read the given legacy star schema tables (all by default), keyed by warehouse table name."""
    return {
        name: read_dataset(spark, data_dir, MART_NAMES[name])
        for name in tables or MART_NAMES
    }


def _with_packed_keys(rows: DataFrame) -> DataFrame:
    keys = (key for key in NATURAL_KEYS if key in rows.columns)
    return rows.withColumns({key: F.expr(pack_key(key)) for key in keys})
