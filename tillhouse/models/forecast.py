"""Forecast daily revenue per category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.money import safe_ratio, total
from tillhouse.session import materialize

LEVEL_WEEKS = 12


def forecast_revenue(silver: DataFrame, cutoff: date, days: int = 28) -> DataFrame:
    """Return forecast, baseline (mean) and actual revenue per category and day from `cutoff`.

    The forecast is the category's recent level times the overall day-of-week seasonality. The level
    is a median, so it is robust to outliers such as promotions or outages.
    """
    start_date = f"DATE '{cutoff}'"
    end_date = f"DATE '{cutoff + timedelta(days - 1)}'"
    daily_revenue = materialize(
        silver.filter(f"category IS NOT NULL AND date(transaction_date) <= {end_date}")
        .groupBy("category", *named_exprs(sale_date="date(transaction_date)"))
        .agg(*named_exprs(revenue=total("total_amount"))),
        "daily-revenue",
    )
    history = daily_revenue.filter(f"sale_date < {start_date}")
    date_spine = (
        history.select("category")
        .distinct()
        .withColumn("first_day", history.selectExpr("min(sale_date)").scalar())
        .selectExpr(
            "category", f"explode(sequence(first_day, {end_date})) AS sale_date"
        )
        .join(daily_revenue, ["category", "sale_date"], "left")
        .select(
            "category",
            "sale_date",
            *named_exprs(
                actual_revenue="coalesce(revenue, 0)",
                known=f"if(sale_date < {start_date}, coalesce(revenue, 0), NULL)",
                weekday="weekday(sale_date)",
            ),
        )
    )
    seasonality = date_spine.groupBy("weekday").agg(
        *named_exprs(usual=safe_ratio("sum(known)", "count(known)"))
    )
    over_category = "OVER (PARTITION BY category)"
    baseline = f"double(sum(known) {over_category}) / count(known) {over_category}"
    recent_level = f"if(sale_date >= {start_date} - {7 * LEVEL_WEEKS}, {safe_ratio('known', 'usual')}, NULL)"
    forecast = f"greatest(coalesce(percentile({recent_level}, 0.5) {over_category} * usual, {baseline}), 0)"
    return (
        date_spine.join(seasonality, "weekday")
        .select(
            "category",
            "sale_date",
            "actual_revenue",
            *named_exprs(baseline_revenue=baseline, forecast_revenue=forecast),
        )
        .filter(f"sale_date >= {start_date}")
    )
