"""The gold layer: sales metrics per day and category, and lifetime metrics per customer."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.money import safe_ratio
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.schema import CUSTOMER_GOLD, DAILY_GOLD


@dataclass(frozen=True)
class GoldTableSpec:
    """A gold table definition shared by the full refresh, incremental merge and streaming jobs.

    Attributes:
        keys: Grouping columns, as SQL expressions over silver.
        distinct_counts: Distinct-count columns, each mapped to the silver string column it counts.
        aggregates: Other aggregates, as SQL expressions over silver. They must ignore nulls.
        averages: Columns derived from `distinct_counts` and `aggregates`.
        columns: Output columns that follow the keys, in order.
    """

    table: str
    keys: Mapping[str, str]
    distinct_counts: Mapping[str, str]
    aggregates: Mapping[str, str]
    averages: Mapping[str, str]
    columns: tuple[str, ...]

    def keyed(self, silver: DataFrame) -> DataFrame:
        """Add the grouping columns to `silver`."""
        return silver.withColumns(
            {name: F.expr(sql) for name, sql in self.keys.items()}
        )

    def compute(self, silver: DataFrame) -> DataFrame:
        """Aggregate all of `silver` in one scan, including null keys and duplicate rows.

        Spark distributes the distinct counts across the cluster regardless of group size.
        """
        counts = {
            name: f"count(DISTINCT {column})"
            for name, column in self.distinct_counts.items()
        }
        return self._publish(self.keyed(silver), counts)

    def running(
        self, silver: DataFrame, deduplicate: Callable[..., DataFrame]
    ) -> DataFrame:
        """Compute the same table for a stream, where distinct aggregations are unsupported.

        `deduplicate(df, keys, columns)` emits each value of the columns once per group, with its
        column index as `counter`. Counting those rows gives the distinct counts.
        """
        keyed = self.keyed(silver)
        distinct_values = deduplicate(
            keyed, list(self.keys), list(self.distinct_counts.values())
        )
        counts = {
            name: f"count_if(counter = {i})"
            for i, name in enumerate(self.distinct_counts)
        }
        return self._publish(
            keyed.unionByName(distinct_values, allowMissingColumns=True), counts
        )

    def _publish(self, df: DataFrame, counts: Mapping[str, str]) -> DataFrame:
        output_exprs = {
            name: self.averages.get(name, name) for name in (*self.keys, *self.columns)
        }
        aggregated = df.groupBy(*self.keys).agg(
            *named_exprs(**counts, **self.aggregates)
        )
        return aggregated.select(named_exprs(**output_exprs))


DAILY_SALES = GoldTableSpec(
    table=DAILY_GOLD,
    keys={"sale_date": "date(transaction_date)", "category": "category"},
    distinct_counts={
        "total_transactions": "transaction_id",
        "unique_customers": "customer_name",
    },
    aggregates={
        "total_items_sold": "sum(quantity)",
        "total_revenue": "sum(total_amount)",
        "total_discounts": "sum(discount)",
        "price_sum": "sum(price)",
        "priced_rows": "count(price)",
    },
    averages={
        "average_price": safe_ratio("price_sum", "priced_rows"),
        "average_transaction_value": safe_ratio("total_revenue", "total_transactions"),
    },
    columns=(
        "total_transactions",
        "unique_customers",
        "total_items_sold",
        "total_revenue",
        "total_discounts",
        "average_price",
        "average_transaction_value",
    ),
)

# The average is per order line, not per order. Customers are keyed by name, so those who share a
# name are merged; override `keys` with `dataclasses.replace` to distinguish them.
CUSTOMER_METRICS = GoldTableSpec(
    table=CUSTOMER_GOLD,
    keys={"customer_name": "customer_name"},
    distinct_counts={
        "total_purchases": "transaction_id",
        "unique_categories_bought": "category",
    },
    aggregates={
        "total_spent": "sum(total_amount)",
        "charged_rows": "count(total_amount)",
        "first_purchase_date": "min(transaction_date)",
        "last_purchase_date": "max(transaction_date)",
        "total_items_bought": "sum(quantity)",
        "total_savings": "sum(discount)",
    },
    averages={"average_purchase_value": safe_ratio("total_spent", "charged_rows")},
    columns=(
        "total_purchases",
        "total_spent",
        "average_purchase_value",
        "unique_categories_bought",
        "last_purchase_date",
        "first_purchase_date",
        "total_items_bought",
        "total_savings",
    ),
)


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """Build both gold tables, keyed by table name."""
    return {
        spec.table: spec.compute(silver) for spec in (DAILY_SALES, CUSTOMER_METRICS)
    }


def fill_daily_gaps(daily: DataFrame) -> DataFrame:
    """Add a row for each missing day and category, with zero totals and null averages."""
    zero_fill_columns = [
        name for name in DAILY_SALES.columns if name not in DAILY_SALES.averages
    ]
    return fill_missing_days(daily, "sale_date", ["category"]).withColumns(
        {name: F.expr(f"if(is_filled, 0, {name})") for name in zero_fill_columns}
    )
