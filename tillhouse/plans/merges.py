"""Incremental merges into warehouse tables that rewrite only the affected monthly partitions."""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_start
from tillhouse.functions.expressions import named_exprs
from tillhouse.operators.joins import match
from tillhouse.plans.gold import DAILY_SALES
from tillhouse.schema import DAILY_GOLD
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Warehouse

CURRENT_LINES = "current_order_lines"
LINE_KEY = ["transaction_id", "product_id"]

# When deduplicating an order line, keep the record that sorts highest by these columns.
LINE_PRECEDENCE = ("inserted_timestamp", "filesource", "total_amount", "quantity")


def store_daily_sales(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Replace the daily table, partitioned by `sale_month` to support incremental merges."""
    daily = _rebalance_by_month(
        _with_sale_month(DAILY_SALES.compute(silver)), "sale_month"
    )
    return warehouse.replace(DAILY_GOLD, daily, "sale_month")


def merge_daily_sales(
    warehouse: Warehouse, silver: DataFrame, batch: DataFrame
) -> DataFrame:
    """Update the daily table for `batch`, whose rows must already be in `silver`.

    Distinct counts are not additive, so the affected groups are recomputed from the silver rows
    for their dates, which also makes the merge idempotent. Returns the table with the `action`
    taken on each group.
    """
    keys = list(DAILY_SALES.keys)
    batch_keys = batch.select(named_exprs(**DAILY_SALES.keys)).distinct()
    existing_keys = warehouse.read(DAILY_GOLD).selectExpr(*keys, "'updated' AS action")
    actions = match(batch_keys, existing_keys, keys, "left").fillna(
        "inserted", "action"
    )
    affected_keys = materialize(actions, "touched-groups")
    months = _collect_months(affected_keys, month_start("sale_date"))
    candidates = silver.filter(_min_timestamp_filter_sql(months, "transaction_date"))
    candidates = candidates.select(
        "*", *named_exprs(sale_date=DAILY_SALES.keys["sale_date"])
    )
    recomputed = DAILY_SALES.compute(
        match(candidates, affected_keys, keys, "left_semi")
    )

    def merge_into(target: DataFrame) -> DataFrame:
        unchanged = match(target, affected_keys, keys, "left_anti")
        if "sale_month" not in target.columns:
            return unchanged.unionByName(recomputed)
        unchanged = unchanged.filter(_month_filter_sql(months, "sale_month"))
        return _rebalance_by_month(
            unchanged.unionByName(_with_sale_month(recomputed)), "sale_month"
        )

    table = warehouse.update(DAILY_GOLD, merge_into).drop("sale_month")
    return match(table, affected_keys, keys, "left").fillna("kept", "action")


def merge_order_lines(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert valid records into the table of current order lines, and return that table.

    A resent or corrected record replaces an earlier one and never the reverse, so batches can be
    replayed or arrive out of order. A line stays in the partition of the month it was first
    loaded; corrections target recent lines, so old partitions are rarely rewritten.
    """
    incoming = batch.select(
        *LINE_KEY,
        *LINE_PRECEDENCE,
        *named_exprs(first_inserted="inserted_timestamp", load_month="date(NULL)"),
    )

    def merge_into(target: DataFrame) -> DataFrame:
        matched = target.join(
            incoming.select(LINE_KEY).distinct(), LINE_KEY, "left_semi"
        )
        incoming_months = incoming.selectExpr(month_start("inserted_timestamp"))
        months = _collect_months(
            matched.select("load_month").union(incoming_months), "load_month"
        )
        return _deduplicate_order_lines(
            target.filter(_month_filter_sql(months, "load_month")).unionByName(incoming)
        )

    if warehouse.has_partitions(CURRENT_LINES):
        table = warehouse.update(CURRENT_LINES, merge_into)
    else:
        table = warehouse.replace(
            CURRENT_LINES, _deduplicate_order_lines(incoming), "load_month"
        )
    return table.select(*LINE_KEY, *reversed(LINE_PRECEDENCE), "first_inserted")


def _deduplicate_order_lines(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy(LINE_KEY)
        .agg(
            *named_exprs(
                winner=f"max(struct({', '.join(LINE_PRECEDENCE)}))",
                first_inserted="min(first_inserted)",
                load_month=f"coalesce(min(load_month), {month_start('min(first_inserted)')})",
            )
        )
        .select(*LINE_KEY, "winner.*", "first_inserted", "load_month")
        .transform(_rebalance_by_month, "load_month")
    )


def _rebalance_by_month(rows: DataFrame, month: str) -> DataFrame:
    """Rebalance `rows` by month into evenly sized partitions to avoid small files."""
    return rows.hint("rebalance", month)


def _with_sale_month(daily: DataFrame) -> DataFrame:
    return daily.select("*", *named_exprs(sale_month=month_start("sale_date")))


def _collect_months(rows: DataFrame, month: str) -> list[date | None]:
    """Collect the distinct months in `rows`; safe for the driver at only twelve per year."""
    return [row[0] for row in rows.selectExpr(month).distinct().collect()]


def _month_filter_sql(months: list[date | None], column: str) -> str:
    date_literals = ", ".join(f"DATE '{month}'" for month in months if month) or "NULL"
    return f"{column} IN ({date_literals})" + (
        f" OR {column} IS NULL" if None in months else ""
    )


def _min_timestamp_filter_sql(months: list[date | None], column: str) -> str:
    """Return a SQL predicate that lets a scan skip files where `column` precedes all `months`."""
    min_month = min(filter(None, months), default=date.max)
    return f"{column} >= '{min_month}'" + (
        f" OR {column} IS NULL" if None in months else ""
    )
