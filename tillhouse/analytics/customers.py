"""Customer behavior analytics. As in the gold layer, customers are identified by name.

Sales are pre-aggregated to one row per customer and day, month, category or order, so a hot key
such as the name shared by all guests does not cause data skew.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_start
from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.money import safe_ratio, total
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ranking import top_per_group, weight_before
from tillhouse.plans.star import Star
from tillhouse.schema import BUYER, DIM_CUSTOMER, DIM_LOCATION, FACT
from tillhouse.session import materialize

ACTIVE_DAYS = 30

# Maps each RFM score column to the SQL expression it ranks. Higher values score better.
RFM_MEASURES = {
    "recency_score": "unix_date(last_day)",
    "frequency_score": "purchases",
    "monetary_score": "spent",
}


def filter_attributed_sales(silver_df: DataFrame) -> DataFrame:
    """Return sales with a non-null customer name and transaction date, adding `sale_date`."""
    attributed_df = silver_df.filter(
        "customer_name IS NOT NULL AND transaction_date IS NOT NULL"
    )
    return attributed_df.select("*", *named_exprs(sale_date="date(transaction_date)"))


def compute_daily_engagement(silver_df: DataFrame) -> DataFrame:
    """Count active, new, returning and 30-day active customers for each day.

    A customer is active from a purchase until their next one, for at most 30 days. A customer's
    intervals never overlap, so counting the intervals covering a day counts distinct customers.
    """
    intervals_df = (
        _get_purchase_days(silver_df)
        .groupBy("sale_date", *named_exprs(days=f"least(days_to_next, {ACTIVE_DAYS})"))
        .agg(*named_exprs(customers="count(*)", newcomers="count_if(is_first)"))
    )
    daily_df = (
        intervals_df.selectExpr("*", "explode(sequence(0, days - 1)) AS age")
        .groupBy(named_exprs(sale_date="date_add(sale_date, age)"))
        .agg(
            *named_exprs(
                active=total("customers", "age = 0"),
                new_customers=total("newcomers", "age = 0"),
                returning_customers=total("customers - newcomers", "age = 0"),
                active_30d="sum(customers)",
            )
        )
    )
    filled_df = fill_missing_days(daily_df, "sale_date").drop("is_filled").fillna(0)
    last_sale_date = (
        filled_df.filter("active > 0").selectExpr("max(sale_date)").scalar()
    )
    return filled_df.filter(filled_df.sale_date <= last_sale_date)


def compute_purchase_intervals(silver_df: DataFrame) -> DataFrame:
    """Compute each customer's number of purchase days, the gaps between them, and recency."""
    customers_df = materialize(
        _get_purchase_days(silver_df)
        .groupBy("customer_name")
        .agg(
            *named_exprs(
                purchase_days="count(*)",
                mean_gap_days="avg(days_to_next)",
                median_gap_days="median(days_to_next)",
                longest_gap_days="max(days_to_next)",
                last_day="max(sale_date)",
            )
        ),
        "purchase-gaps",
    )
    return _with_recency(customers_df, "days_since_last").drop("last_day")


def rank_customer_categories(silver_df: DataFrame) -> DataFrame:
    """Rank each customer's categories by spend and compute each category's share of that spend."""
    customer_partition = "PARTITION BY customer_name"
    return (
        silver_df.filter("customer_name IS NOT NULL AND category IS NOT NULL")
        .groupBy("customer_name", "category")
        .agg(
            *named_exprs(
                spent=total("total_amount"), purchases="count(DISTINCT transaction_id)"
            )
        )
        .select(
            "*",
            *named_exprs(
                spend_share=safe_ratio(
                    "spent", f"sum(spent) OVER ({customer_partition})"
                ),
                preference=f"row_number() OVER ({customer_partition} ORDER BY spent DESC, category)",
            ),
        )
    )


def compute_discount_usage(silver_df: DataFrame) -> DataFrame:
    """Compute each customer's discounted purchase count and savings relative to list price."""
    return (
        silver_df.groupBy("customer_name", "transaction_id")
        .agg(
            *named_exprs(
                discounted="count_if(discount > 0) > 0",
                saved=total("discount"),
                spent=total("total_amount"),
            )
        )
        .groupBy("customer_name")
        .agg(
            *named_exprs(
                purchases="count(*)",
                discounted_purchases="count_if(discounted)",
                utilization="count_if(discounted) / count(*)",
                total_savings="sum(saved)",
                discounted_spend=total("spent", "discounted"),
                full_price_spend=total("spent", "NOT discounted"),
                savings_rate=safe_ratio("sum(saved)", "sum(saved) + sum(spent)"),
            )
        )
    )


def compute_cohort_metrics(silver_df: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per customer by first-purchase month and cohort age."""
    activity_df = materialize(
        filter_attributed_sales(silver_df)
        .groupBy("customer_name", *named_exprs(month=month_start("sale_date")))
        .agg(*named_exprs(spent="sum(total_amount)"))
        .select(
            "*",
            *named_exprs(cohort_month="min(month) OVER (PARTITION BY customer_name)"),
        )
        .groupBy("cohort_month", "month")
        .agg(*named_exprs(buyers="count(*)", spent="sum(spent)")),
        "cohorts",
    )
    months_expr = "posexplode(sequence(cohort_month, last_month, INTERVAL 1 MONTH))"
    cohort_months_df = (
        activity_df.filter("month = cohort_month")
        .withColumn("last_month", activity_df.selectExpr("max(month)").scalar())
        .selectExpr(
            "cohort_month",
            "buyers AS cohort_size",
            f"{months_expr} AS (months_since, month)",
        )
    )
    cumulative_revenue_expr = (
        "sum(coalesce(spent, 0)) OVER (PARTITION BY cohort_month ORDER BY month)"
    )
    return cohort_months_df.join(activity_df, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        *named_exprs(
            active="coalesce(buyers, 0)",
            retention="coalesce(buyers, 0) / cohort_size",
            revenue="coalesce(spent, 0)",
            value_per_customer=f"double({cumulative_revenue_expr}) / cohort_size",
        ),
    )


def compute_rfm_scores(silver_df: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value using exact quintiles.

    A distributed ranking of distinct values finds the lower bound of each score. These thresholds
    (at most twelve) are collected and used to score customers without a sort or a join.
    """
    customers_df = materialize(
        filter_attributed_sales(silver_df)
        .groupBy("customer_name")
        .agg(
            *named_exprs(
                last_day="max(sale_date)",
                purchases="count(DISTINCT transaction_id)",
                spent=total("total_amount"),
            )
        ),
        "customers",
    )
    stack_args = ", ".join(
        f"'{score_col}', CAST({measure} AS DECIMAL(28, 2))"
        for score_col, measure in RFM_MEASURES.items()
    )
    thresholds = (
        customers_df.selectExpr(
            f"stack({len(RFM_MEASURES)}, {stack_args}) AS (score, value)"
        )
        .groupBy("score", "value")
        .agg(*named_exprs(holders="count(*)"))
        .transform(weight_before, ["value"], weight="holders", keys=["score"])
        .groupBy("score", *named_exprs(points="1 + 5 * weight_before div group_weight"))
        .agg(*named_exprs(lowest="min(value)"))
        .filter("points > 1")
        .collect()
    )
    score_exprs = {}
    for score_col, measure in RFM_MEASURES.items():
        threshold_exprs = [
            f"if({measure} >= {row.lowest}, {row.points}, 1)"
            for row in thresholds
            if row.score == score_col
        ]
        score_exprs[score_col] = (
            f"array_max(array({', '.join(['1', *threshold_exprs])}))"
        )
    return _with_recency(customers_df, "recency_days").select(
        "customer_name",
        "recency_days",
        "purchases",
        "spent",
        *named_exprs(**score_exprs),
    )


def get_top_customers(star: Star, limit: int = 10) -> DataFrame:
    """Return the top customers by revenue per state of residence from a stored star schema."""
    customer_states_df = (
        star[DIM_CUSTOMER]
        .distinct()
        .join(
            star[DIM_LOCATION].select("location_key", "state").distinct(),
            "location_key",
        )
        .filter("state IS NOT NULL AND customer_name IS NOT NULL")
        .select("customer_key", "state", *BUYER)
    )
    return (
        salted_join(star[FACT], {("customer_key",): customer_states_df}, "inner")
        .groupBy("state", *BUYER)
        .agg(
            *named_exprs(
                revenue=total("total_amount"),
                transactions="count(DISTINCT transaction_id)",
            )
        )
        .transform(
            top_per_group, ["state"], "revenue DESC, customer_name, email", limit
        )
        .select("state", "position", *BUYER, "revenue", "transactions")
    )


def _get_purchase_days(silver_df: DataFrame) -> DataFrame:
    customer_window = "OVER (PARTITION BY customer_name ORDER BY sale_date)"
    return (
        filter_attributed_sales(silver_df)
        .select("customer_name", "sale_date")
        .distinct()
        .select(
            "*",
            *named_exprs(
                is_first=f"row_number() {customer_window} = 1",
                days_to_next=f"datediff(lead(sale_date) {customer_window}, sale_date)",
            ),
        )
    )


def _with_recency(customers_df: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, the days from each customer's `last_day` to the overall latest `last_day`."""
    return (
        customers_df.withColumn(
            "latest", customers_df.selectExpr("max(last_day)").scalar()
        )
        .selectExpr("*", f"datediff(latest, last_day) AS {output_col}")
        .drop("latest")
    )
