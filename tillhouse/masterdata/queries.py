"""Entry points that run the customer, location and price master data queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.masterdata import customers, locations
from tillhouse.masterdata.prices import PRICE_HISTORY, build_price_history
from tillhouse.plans.silver import read_valid_sales
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.warehouse import Warehouse


def customer_latest_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest address for each name and email."""
    return customers.get_latest_addresses(read_valid_sales(spark, data_dir))


def namesake_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer names under which the gold layer merges multiple emails."""
    return cast_decimals_to_double(
        customers.find_shared_names(read_valid_sales(spark, data_dir))
    )


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of names at the same address with an edit distance of at most two."""
    return customers.find_similar_names(read_valid_sales(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the names and emails that belong to the same customer, with their combined spend."""
    return cast_decimals_to_double(
        customers.resolve_identities(read_valid_sales(spark, data_dir))
    )


def location_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a single missing address field when exactly one complete address matches."""
    return locations.impute_address_fields(read_valid_sales(spark, data_dir))


def location_fuzzy_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each location to its canonical address and key."""
    return locations.canonicalize_locations(read_valid_sales(spark, data_dir))


def address_entry_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each address entered in the shop's forms to its canonical location."""
    return locations.resolve_address_entries(
        read_dataset(spark, data_dir, "address_entries")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price validity periods for each product."""
    periods = build_price_history(read_valid_sales(spark, data_dir))
    return cast_decimals_to_double(
        Warehouse.scratch(spark).replace(PRICE_HISTORY, periods)
    )
