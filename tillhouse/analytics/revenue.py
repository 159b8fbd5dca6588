"""Revenue rollups, trends and year-over-year growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_start
from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.money import safe_ratio, total
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.joins import match
from tillhouse.plans.star import Star
from tillhouse.schema import DIM_PRODUCT, FACT

PERIOD_KEYS = ("grain", "period_start", "all_categories", "category")


def in_periods(rows: DataFrame, day: str, grains: Sequence[str]) -> DataFrame:
    """Expand each row into a category row and an overall row per grain, keyed by `PERIOD_KEYS`."""
    stack_args = ", ".join(
        f"'{grain}', trunc({day}, '{grain}'), {all_categories}, if({all_categories}, NULL, own_category)"
        for grain in grains
        for all_categories in ("false", "true")
    )
    return (
        rows.withColumnRenamed("category", "own_category")
        .selectExpr(
            f"stack({2 * len(grains)}, {stack_args}) AS ({', '.join(PERIOD_KEYS)})", "*"
        )
        .drop("own_category", day)
    )


def compute_calendar_rollup(silver: DataFrame) -> DataFrame:
    """Roll up sales by month, quarter and year, per category and overall, with exact distinct counts."""
    grains = ["month", "quarter", "year"]
    dated_sales = silver.filter("transaction_date IS NOT NULL")
    measures = {
        "total_items_sold": "quantity",
        "total_revenue": "total_amount",
        "total_discounts": "discount",
    }
    totals = (
        dated_sales.groupBy(
            *named_exprs(month=month_start("transaction_date")), "category"
        )
        .agg(
            *named_exprs(
                **{name: f"sum({column})" for name, column in measures.items()}
            )
        )
        .transform(in_periods, "month", grains)
        .groupBy(*PERIOD_KEYS)
        .agg(*named_exprs(**{name: f"sum({name})" for name in measures}))
    )
    return match(_count_distinct_per_period(dated_sales, grains), totals, PERIOD_KEYS)


def compute_category_trend(silver: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day, previous 7-day and month-to-date revenue per category."""
    daily_revenue = (
        silver.filter("transaction_date IS NOT NULL")
        .groupBy(*named_exprs(sale_date="date(transaction_date)"), "category")
        .agg(*named_exprs(amount="sum(total_amount)"))
    )

    def rolling_sum_sql(start_offset: int, end_offset: int) -> str:
        frame = f"ROWS BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
        return f"coalesce(sum(amount) OVER (PARTITION BY category ORDER BY sale_date {frame}), 0)"

    month_window = (
        f"PARTITION BY category, {month_start('sale_date')} ORDER BY sale_date"
    )
    return fill_missing_days(daily_revenue, "sale_date", ["category"]).select(
        "sale_date",
        "category",
        *named_exprs(
            revenue="coalesce(amount, 0)",
            revenue_7d=rolling_sum_sql(6, 0),
            previous_7d=rolling_sum_sql(13, 7),
            month_to_date=f"coalesce(sum(amount) OVER ({month_window}), 0)",
        ),
    )


def compute_yoy_growth(star: Star, silver: DataFrame) -> DataFrame:
    """Compute year-over-year monthly revenue growth per category from a star schema and newer sales."""
    historical_sales = (
        star[FACT]
        .groupBy(*named_exprs(sale_month=month_start("date_key")), "product_key")
        .agg(*named_exprs(amount="sum(total_amount)"))
        .join(
            star[DIM_PRODUCT].select("product_key", "category").distinct(),
            "product_key",
            "left",
        )
        .drop("product_key")
    )
    current_sales = silver.select(
        "category",
        *named_exprs(sale_month=month_start("transaction_date"), amount="total_amount"),
    )
    prior_revenue_expr = (
        "max(revenue) OVER (PARTITION BY category, month(sale_month) ORDER BY year(sale_month)"
        " RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return (
        historical_sales.unionByName(current_sales)
        .filter("sale_month IS NOT NULL")
        .groupBy("sale_month", "category")
        .agg(*named_exprs(revenue=total("amount")))
        .select("*", *named_exprs(prior_revenue=prior_revenue_expr))
        .select(
            "*",
            *named_exprs(growth=safe_ratio("revenue - prior_revenue", "prior_revenue")),
        )
    )


def _count_distinct_per_period(
    dated_sales: DataFrame, grains: Sequence[str]
) -> DataFrame:
    """Count distinct transactions and customers, grouped by `PERIOD_KEYS`.

    Each transaction or customer is shuffled with a 12-bit mask of its active months in a year,
    rather than once per period. Only the counts per bitmask are then exploded into periods.
    """
    category_masks = (
        dated_sales.selectExpr(
            "year(transaction_date) AS year",
            "category",
            "stack(2, true, transaction_id, false, customer_name) AS (is_transaction, member)",
            "shiftleft(1, month(transaction_date)) AS months",
        )
        .groupBy("year", "category", "is_transaction", "member")
        .agg(*named_exprs(months="bit_or(months)", all_categories="false"))
    )
    overall_masks = category_masks.groupBy("year", "is_transaction", "member").agg(
        *named_exprs(
            months="bit_or(months)", all_categories="true", category="string(NULL)"
        )
    )
    period_structs = ", ".join(
        f"struct('{grain}' AS grain, trunc(make_date(year, m, 1), '{grain}') AS period_start)"
        for grain in grains
    )
    active_months = "filter(sequence(1, 12), m -> bit_get(months, m) = 1)"
    periods_expr = f"inline(array_distinct(flatten(transform({active_months}, m -> array({period_structs})))))"
    return (
        category_masks.unionByName(overall_masks)
        .groupBy("year", "all_categories", "category", "is_transaction", "months")
        .agg(*named_exprs(members="count(member)"))
        .selectExpr("*", periods_expr)
        .groupBy(*PERIOD_KEYS)
        .agg(
            *named_exprs(
                total_transactions=total("members", "is_transaction"),
                unique_customers=total("members", "NOT is_transaction"),
            )
        )
    )
