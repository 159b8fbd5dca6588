"""Reconciliation of published tables against their silver source records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import literal, named_exprs
from tillhouse.functions.money import total
from tillhouse.operators.integrity import require_no_violations
from tillhouse.operators.joins import salted_join, match, union_all
from tillhouse.plans.gold import CUSTOMER_METRICS, DAILY_SALES
from tillhouse.schema import DAILY_GOLD, DIM_PRODUCT, FACT, QUARANTINE, SILVER

_IN_BOTH = "gold IS NOT NULL AND truth IS NOT NULL"
CUSTOMER_CHECKS = {
    "missing_customer": "gold IS NULL",
    "extra_customer": "truth IS NULL",
    "wrong_purchases": f"{_IN_BOTH} AND NOT gold.purchases <=> truth.purchases",
    "wrong_spend": f"{_IN_BOTH} AND NOT gold.spend <=> truth.spend",
    "wrong_dates": f"{_IN_BOTH} AND NOT (gold.first <=> truth.first AND gold.last <=> truth.last)",
    "invalid_date_range": "gold.first > gold.last",
}

# Columns used together with transaction_id to match a fact row to a silver line item.
LINE_COLUMNS = (
    "date_key",
    "product_id",
    "quantity",
    "price",
    "discount",
    "total_amount",
    "payment_method",
)


def reconcile_revenue(daily_gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare gold and silver revenue for each date and category present in either table."""
    join_keys = list(DAILY_SALES.keys)
    actual = daily_gold.select(
        *join_keys,
        *named_exprs(gold_revenue=_round_to_cents("total_revenue"), in_gold="true"),
    )
    expected = silver.groupBy(named_exprs(**DAILY_SALES.keys)).agg(
        *named_exprs(silver_revenue="sum(total_amount)", in_silver="true")
    )
    difference_expr = "coalesce(gold_revenue, 0) - coalesce(silver_revenue, 0)"
    status_expr = f"""CASE
        WHEN in_gold IS NULL THEN 'missing'
        WHEN in_silver IS NULL THEN 'extra'
        WHEN {difference_expr} = 0 THEN 'ok'
        ELSE 'differs'
    END"""
    return match(actual, expected, join_keys, "full").select(
        *join_keys,
        "gold_revenue",
        "silver_revenue",
        *named_exprs(difference=difference_expr, status=status_expr),
    )


def assert_revenue_matches(daily_gold: DataFrame, silver: DataFrame) -> None:
    """Raise unless the daily gold table and silver have the same groups and revenue per group."""
    mismatches = reconcile_revenue(daily_gold, silver).filter("status <> 'ok'")
    require_no_violations(mismatches, "daily revenue differs from silver")


def require_fact_preserved(fact: DataFrame, silver: DataFrame) -> None:
    """Raise unless the fact table's daily row counts and revenue match silver."""
    daily_totals = _aggregate_totals(_with_date_key(silver), fact, "date_key")
    mismatches = daily_totals.filter(
        "silver_rows <> fact_rows OR silver_revenue <> fact_revenue"
    )
    require_no_violations(mismatches, "the fact table differs from silver")


def count_customer_violations(customer_gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the customers that fail each check in `CUSTOMER_CHECKS`, one row per check."""
    metrics_struct = (
        f"struct(total_purchases AS purchases, {_round_to_cents('total_spent')} AS spend,"
        " first_purchase_date AS first, last_purchase_date AS last)"
    )
    actual = customer_gold.select("customer_name", *named_exprs(gold=metrics_struct))
    expected = CUSTOMER_METRICS.compute(silver).select(
        "customer_name", *named_exprs(truth=metrics_struct)
    )
    check_structs = ", ".join(
        f"struct({literal(name)} AS check_name, count_if({predicate}) AS violations)"
        for name, predicate in CUSTOMER_CHECKS.items()
    )
    return (
        match(actual, expected, ["customer_name"], "full")
        .agg(*named_exprs(checks=f"array({check_structs})"))
        .selectExpr("inline(checks)")
    )


def compute_transaction_totals(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute each transaction's row count and revenue in both silver and the fact table."""
    return _aggregate_totals(silver, fact, "transaction_id")


def reconcile_line_items(
    fact: DataFrame, dim_product: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return the `compute_transaction_totals` metrics with unmatched line item counts and a status.

    Identical line items are matched one-to-one. `missing_rows` counts unmatched silver rows and
    `surplus_rows` counts unmatched fact rows. Product IDs for fact rows are looked up in `dim_product`.
    """
    product_ids = dim_product.select("product_key", "product_id").distinct()
    line_totals = _aggregate_totals(
        _with_date_key(silver),
        salted_join(fact, {("product_key",): product_ids}),
        "transaction_id",
        *LINE_COLUMNS,
    )
    sum_exprs = {
        **{name: f"sum({name})" for name in line_totals.columns[-4:]},
        "missing_rows": "sum(greatest(silver_rows - fact_rows, 0))",
        "surplus_rows": "sum(greatest(fact_rows - silver_rows, 0))",
    }
    status_expr = """CASE
        WHEN fact_rows = 0 THEN 'lost'
        WHEN silver_rows = 0 THEN 'extra'
        WHEN missing_rows + surplus_rows > 0 THEN 'differs'
        ELSE 'ok'
    END"""
    return (
        line_totals.groupBy("transaction_id")
        .agg(*named_exprs(**sum_exprs))
        .select("*", *named_exprs(status=status_expr))
    )


def reconcile_categories(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report silver, quarantine and fact row counts and gold revenue per category after a refresh."""
    categories = tables[DIM_PRODUCT].select("product_key", "category")
    tables_by_metric = {
        "kept_rows": tables[SILVER],
        "rejected_rows": tables[QUARANTINE],
        "fact_rows": salted_join(tables[FACT], {("product_key",): categories}),
    }
    tagged_dfs = [
        df.selectExpr("category", f"'{name}' AS side", "NULL AS total_revenue")
        for name, df in tables_by_metric.items()
    ]
    gold = tables[DAILY_GOLD].selectExpr("category", "NULL AS side", "total_revenue")
    count_exprs = {name: f"count_if(side = '{name}')" for name in tables_by_metric}
    return (
        union_all([*tagged_dfs, gold])
        .groupBy("category")
        .agg(*named_exprs(**count_exprs, gold_revenue="sum(total_revenue)"))
    )


def with_preservation_status(totals: DataFrame) -> DataFrame:
    """Add a `status` to `compute_transaction_totals` output, flagging row or revenue mismatches."""
    status_expr = """CASE
        WHEN fact_rows = 0 THEN 'lost'
        WHEN fact_rows < silver_rows THEN 'reduced'
        WHEN fact_rows > silver_rows THEN 'multiplied'
        WHEN fact_revenue <> silver_revenue THEN 'changed'
        ELSE 'ok'
    END"""
    return totals.select("*", *named_exprs(status=status_expr))


def _with_date_key(silver: DataFrame) -> DataFrame:
    return silver.select("*", *named_exprs(date_key="date(transaction_date)"))


def _aggregate_totals(silver: DataFrame, fact: DataFrame, *keys: str) -> DataFrame:
    columns = dict.fromkeys((*keys, "total_amount"))
    return (
        silver.selectExpr(*columns, "false AS in_fact")
        .unionByName(fact.selectExpr(*columns, "true AS in_fact"))
        .groupBy(*keys)
        .agg(
            *named_exprs(
                silver_rows="count_if(NOT in_fact)",
                fact_rows="count_if(in_fact)",
                silver_revenue=total("total_amount", "NOT in_fact"),
                fact_revenue=total("total_amount", "in_fact"),
            )
        )
    )


def _round_to_cents(amount: str) -> str:
    # Published tables may store monetary amounts as doubles.
    return f"CAST({amount} AS DECIMAL(28, 2))"
