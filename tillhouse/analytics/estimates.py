"""Approximate aggregations using mergeable sketches to avoid the shuffle cost of exact results."""

from pyspark.sql import DataFrame

from tillhouse.analytics.revenue import PERIOD_KEYS, in_periods
from tillhouse.functions.dates import month_start
from tillhouse.functions.expressions import named_exprs

DAILY_SKETCHES = "daily_sales_sketches"

# 2^14 buckets: about 8 KB per sketch and a standard error of 0.8%.
HLL_BUCKET_BITS = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Tracking this many products keeps the count error below 0.05% of the category's row count.
TRACKED_PRODUCTS = 10_000
COUNT_ERROR = 0.0005


def build_daily_sketches(silver_df: DataFrame) -> DataFrame:
    """Compute row counts and HLL sketches of customers and transactions per day and category."""

    def build_hll_expr(column: str) -> str:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {HLL_BUCKET_BITS})"

    return (
        silver_df.filter("transaction_date IS NOT NULL")
        .groupBy(*named_exprs(sale_date="date(transaction_date)"), "category")
        .agg(
            *named_exprs(
                row_count="count(*)",
                customers=build_hll_expr("customer_name"),
                transactions=build_hll_expr("transaction_id"),
            )
        )
    )


def estimate_distinct_per_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and transactions per month and year from `build_daily_sketches`."""
    return (
        sketches_df.groupBy(*named_exprs(month=month_start("sale_date")), "category")
        .agg(
            *named_exprs(
                row_count="sum(row_count)",
                customers="hll_union_agg(customers)",
                transactions="hll_union_agg(transactions)",
            )
        )
        .transform(in_periods, "month", ["month", "year"])
        .groupBy(*PERIOD_KEYS)
        .agg(
            *named_exprs(
                row_count="sum(row_count)",
                unique_customers="hll_sketch_estimate(hll_union_agg(customers))",
                total_transactions="hll_sketch_estimate(hll_union_agg(transactions))",
            )
        )
    )


def estimate_order_value_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of transaction value for each month."""
    quantiles_expr = (
        f"percentile_approx(value, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        silver_df.filter("transaction_date IS NOT NULL AND total_amount IS NOT NULL")
        .groupBy(
            *named_exprs(sale_month=month_start("transaction_date")), "transaction_id"
        )
        .agg(*named_exprs(value="double(sum(total_amount))"))
        .groupBy("sale_month")
        .agg(*named_exprs(transactions="count(*)", at=quantiles_expr))
        .select(
            "sale_month",
            "transactions",
            *named_exprs(p50="at[0]", p90="at[1]", p99="at[2]"),
        )
    )


def estimate_best_sellers(silver_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return products that account for at least `min_share` of their category's line items.

    Counts are approximate, so products just below the threshold may also be included.
    Each task shuffles one frequent-items sketch per category instead of a count per product.
    """
    if min_share <= 2 * COUNT_ERROR:
        raise ValueError(f"min_share must be above {2 * COUNT_ERROR}")
    top_k = int(1 / (min_share - 2 * COUNT_ERROR)) + 1
    return (
        silver_df.groupBy("category")
        .agg(
            *named_exprs(
                category_rows="count(*)",
                leaders=f"approx_top_k(product_id, {top_k}, {TRACKED_PRODUCTS})",
            )
        )
        .selectExpr(
            "category",
            "inline(leaders) AS (product_id, estimated_rows)",
            "category_rows",
        )
        .filter(f"estimated_rows >= {min_share - COUNT_ERROR} * category_rows")
    )
