"""Streaming metrics, updated incrementally as silver records arrive.

There is no watermark, so late records are always counted under their event date. The cost of a
batch is proportional to its own size, because earlier aggregates are kept in Spark's state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.expressions import named_exprs
from tillhouse.plans.gold import GoldTableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import start_job
from tillhouse.streaming.distinct import first_values
from tillhouse.streaming.tables import LiveTable


def get_live_metrics_table(warehouse: Warehouse, metrics: GoldTableSpec) -> LiveTable:
    """Return the streaming version of a gold table, under the same name a full refresh uses."""
    return LiveTable(warehouse, metrics.table, list(metrics.keys))


def start_metrics(
    silver: DataFrame,
    warehouse: Warehouse,
    metrics: GoldTableSpec,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the groups updated by each batch into the table from `get_live_metrics_table`.

    Streams do not support distinct counts, so values are deduplicated per group and then counted.
    This keeps one state row per value, distributed over the cluster, instead of one set per group.
    """
    aggregated_df = metrics.running(silver, first_values)
    return _start_upsert_stream(
        get_live_metrics_table(warehouse, metrics), aggregated_df, every
    )


def get_hourly_sales_table(warehouse: Warehouse) -> LiveTable:
    """Return the table of volume and revenue per payment method and sliding window.

    Windows are one hour long and start every 15 minutes.
    """
    return LiveTable(warehouse, "hourly_sales_live", ["window_start", "payment_method"])


def start_hourly_sales(
    silver: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the windows updated by each batch into the table from `get_hourly_sales_table`."""
    measures = {
        "row_count": "count(*)",
        "items": "sum(quantity)",
        "revenue": "sum(total_amount)",
    }
    windowed_df = (
        silver.groupBy(
            F.window("transaction_date", "1 hour", "15 minutes"), "payment_method"
        )
        .agg(*named_exprs(**measures))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "payment_method",
            *measures
        )
    )
    return _start_upsert_stream(get_hourly_sales_table(warehouse), windowed_df, every)


def _start_upsert_stream(
    table: LiveTable, aggregated_df: DataFrame, every: str | None
) -> StreamingQuery:
    table.create(aggregated_df.schema)
    return start_job(
        aggregated_df, table.warehouse, table.name, table.upsert, every, "update"
    )
