"""Simple reports over a data directory that also serve as templates for custom reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import month_start
from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import cast_decimals_to_double, safe_ratio
from tillhouse.operators.joins import salted_join
from tillhouse.plans.silver import read_valid_sales
from tillhouse.plans.star import read_mart
from tillhouse.schema import (
    ADDRESS,
    BUYER,
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT,
)


def sales_with_list_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales with the pre-discount amount added as `list_amount`."""
    silver = read_valid_sales(spark, data_dir)
    return cast_decimals_to_double(
        silver.selectExpr("*", "price * quantity AS list_amount")
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of line item columns for export, excluding personal data."""
    line_items = read_valid_sales(spark, data_dir).select(
        named_exprs(
            order_id="transaction_id",
            sku="product_id",
            units="quantity",
            unit_price="price",
            amount_before_discount="total_amount + coalesce(discount, 0)",
        )
    )
    return cast_decimals_to_double(line_items)


def dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales with a non-null transaction date."""
    return cast_decimals_to_double(
        read_valid_sales(spark, data_dir).filter("transaction_date IS NOT NULL")
    )


def sale_and_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale date and load date of each line item."""
    date_columns = named_exprs(
        sale_date="date(transaction_date)", load_date="date(inserted_timestamp)"
    )
    return read_valid_sales(spark, data_dir).select(
        "transaction_id", "product_id", *date_columns
    )


def sales_with_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day from each line item's transaction date."""
    date_parts = {
        part: f"{part}(transaction_date)" for part in ("year", "month", "day")
    }
    return read_valid_sales(spark, data_dir).select(
        "transaction_id", "product_id", *named_exprs(**date_parts)
    )


def daily_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items by sale date and payment method."""
    return (
        read_valid_sales(spark, data_dir)
        .groupBy(*named_exprs(sale_date="date(transaction_date)"), "payment_method")
        .agg(*named_exprs(row_count="count(*)"))
    )


def state_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct transactions and customer names by delivery state."""
    distinct_counts = named_exprs(
        transactions="count(DISTINCT transaction_id)",
        customers="count(DISTINCT customer_name)",
    )
    return read_valid_sales(spark, data_dir).groupBy("state").agg(*distinct_counts)


def state_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value by delivery state."""
    avg_order_value = named_exprs(
        order_value=safe_ratio("sum(total_amount)", "count(DISTINCT transaction_id)")
    )
    return read_valid_sales(spark, data_dir).groupBy("state").agg(*avg_order_value)


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold, revenue and discounts by category."""
    sum_exprs = named_exprs(
        items="sum(quantity)", revenue="sum(total_amount)", discounts="sum(discount)"
    )
    return cast_decimals_to_double(
        read_valid_sales(spark, data_dir).groupBy("category").agg(*sum_exprs)
    )


def payment_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average line item price and amount by payment method."""
    averages = named_exprs(
        average_price=safe_ratio("sum(price)", "count(price)"),
        average_amount=safe_ratio("sum(total_amount)", "count(total_amount)"),
    )
    return read_valid_sales(spark, data_dir).groupBy("payment_method").agg(*averages)


def selling_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last sale timestamps for each product."""
    date_bounds = named_exprs(
        first_sold="min(transaction_date)", last_sold="max(transaction_date)"
    )
    return read_valid_sales(spark, data_dir).groupBy("product_id").agg(*date_bounds)


def delivery_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of delivery city, state and zip code."""
    return (
        read_valid_sales(spark, data_dir).select("city", "state", "zip_code").distinct()
    )


def monthly_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products sold in each month."""
    sale_month = named_exprs(sale_month=month_start("transaction_date"))
    return (
        read_valid_sales(spark, data_dir).select(*sale_month, "product_id").distinct()
    )


def keyed_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct name and email pairs with a surrogate key that is stable across exports."""
    buyers = read_valid_sales(spark, data_dir).select(*BUYER).distinct()
    return buyers.select(surrogate_key("buyer_key", BUYER).alias("buyer_key"), *BUYER)


def sales_of_known_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each line item to every distinct price of its product in the legacy mart."""
    dim_product = read_mart(spark, data_dir, DIM_PRODUCT)[DIM_PRODUCT]
    prices = dim_product.selectExpr("product_id", "price AS earlier_price").distinct()
    sales = salted_join(
        read_valid_sales(spark, data_dir), {("product_id",): prices}, "inner"
    )
    return cast_decimals_to_double(
        sales.select("transaction_id", "product_id", "price", "earlier_price")
    )


def sales_at_known_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join line items with a complete address to every matching legacy mart location key."""
    locations = (
        read_mart(spark, data_dir, DIM_LOCATION)[DIM_LOCATION].dropna().distinct()
    )
    sales = salted_join(
        read_valid_sales(spark, data_dir), {ADDRESS: locations}, "inner"
    )
    return sales.select("transaction_id", "product_id", "location_key")


def fully_linked_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the legacy fact rows that have a matching customer, product and location."""
    mart = read_mart(spark, data_dir, FACT, DIM_CUSTOMER, DIM_PRODUCT, DIM_LOCATION)
    lookups = {
        ("customer_key",): mart[DIM_CUSTOMER]
        .select("customer_key", "customer_name")
        .distinct(),
        ("product_key",): mart[DIM_PRODUCT]
        .select("product_key", "product_name")
        .distinct(),
        ("location_key",): mart[DIM_LOCATION].select("location_key", "city").distinct(),
    }
    output_columns = (
        "transaction_id",
        "customer_name",
        "product_name",
        "city",
        "total_amount",
    )
    return cast_decimals_to_double(
        salted_join(mart[FACT], lookups, "inner").select(*output_columns)
    )
