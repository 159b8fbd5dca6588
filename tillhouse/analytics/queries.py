"""Entry points for running analytics reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, estimates, products, revenue
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.plans.silver import read_valid_sales
from tillhouse.plans.star import read_mart
from tillhouse.schema import DIM_CUSTOMER, DIM_LOCATION, DIM_PRODUCT, FACT
from tillhouse.sources.warehouse import Warehouse


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, quarter and year, per category and overall."""
    return cast_decimals_to_double(
        revenue.compute_calendar_rollup(read_valid_sales(spark, data_dir))
    )


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's daily revenue with its last two weeks and its month so far."""
    return cast_decimals_to_double(
        revenue.compute_category_trend(read_valid_sales(spark, data_dir))
    )


def year_over_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly category revenue year over year, including history from the legacy mart."""
    mart = read_mart(spark, data_dir, FACT, DIM_PRODUCT)
    return cast_decimals_to_double(
        revenue.compute_yoy_growth(mart, read_valid_sales(spark, data_dir))
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per month and category."""
    return cast_decimals_to_double(
        products.get_top_products(read_valid_sales(spark, data_dir))
    )


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and discount band."""
    return cast_decimals_to_double(
        products.aggregate_sales_by_discount(read_valid_sales(spark, data_dir))
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together in at least five transactions."""
    return products.find_product_pairs(read_valid_sales(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two or more products bought together in at least ten transactions."""
    return products.find_frequent_itemsets(read_valid_sales(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and 30-day active customers per day."""
    return customers.compute_daily_engagement(read_valid_sales(spark, data_dir))


def purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's purchase frequency from the intervals between purchase dates."""
    return customers.compute_purchase_intervals(read_valid_sales(spark, data_dir))


def category_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's categories by spend."""
    return cast_decimals_to_double(
        customers.rank_customer_categories(read_valid_sales(spark, data_dir))
    )


def discount_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discount usage per customer."""
    return cast_decimals_to_double(
        customers.compute_discount_usage(read_valid_sales(spark, data_dir))
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention and lifetime value by month of first purchase."""
    return cast_decimals_to_double(
        customers.compute_cohort_metrics(read_valid_sales(spark, data_dir))
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        customers.compute_rfm_scores(read_valid_sales(spark, data_dir))
    )


def star_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers per state from the legacy mart."""
    mart = read_mart(spark, data_dir, FACT, DIM_CUSTOMER, DIM_LOCATION)
    return cast_decimals_to_double(customers.get_top_customers(mart))


def approx_unique_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate monthly and yearly distinct counts."""
    sketches = estimates.build_daily_sketches(read_valid_sales(spark, data_dir))
    stored_sketches = Warehouse.scratch(spark).replace(
        estimates.DAILY_SKETCHES, sketches
    )
    return estimates.estimate_distinct_per_period(stored_sketches)


def approx_transaction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of transaction value per month."""
    return estimates.estimate_order_value_quantiles(read_valid_sales(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 1% of their category's line items."""
    return estimates.estimate_best_sellers(read_valid_sales(spark, data_dir))
