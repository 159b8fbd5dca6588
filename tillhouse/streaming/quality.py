"""Streaming data quality validation of bronze records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.money import safe_ratio
from tillhouse.operators.expectations import Rules
from tillhouse.plans.silver import (
    SILVER_RULES,
    record_quality,
    get_rejected_sales,
    compute_quality_metrics,
    valid_sales,
)
from tillhouse.schema import QUARANTINE, SILVER
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import (
    read_source_files,
    select_source_files,
    start_job,
)
from tillhouse.streaming.tables import LiveTable

# Per-batch revenue by day and category, used to reconcile gold without rereading silver.
SILVER_TOTALS = "sales_silver_totals"

# Maps each quality counter to the SQL condition for the records it counts.
COUNTER_CONDITIONS = {
    "received": "true",
    "kept": "failed_rules IS NULL",
    "dropped": "failed_rules IS NOT NULL",
    "null_transaction_ids": "transaction_id IS NULL",
    "null_product_ids": "product_id IS NULL",
}


def get_daily_quality_table(warehouse: Warehouse) -> LiveTable:
    """Return the table of received, kept and dropped record counts per load date."""
    return LiveTable(warehouse, "daily_quality_live", ["load_date"])


def start_validation(
    bronze: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    rules: Rules = SILVER_RULES,
    table: str | None = None,
) -> StreamingQuery:
    """Append valid records to silver, quarantine the rest, and record data quality metrics.

    Each batch updates the daily quality table and appends its counts to the quality history.
    Records are validated only once, so changes to `rules` apply only to later records. If `bronze`
    reads a warehouse table, pass its name as `table` so that columns added while the job is
    running also propagate to silver.
    """
    if "inserted_timestamp" not in bronze.columns:
        raise ValueError(
            "validating a stream needs the lineage column inserted_timestamp"
        )
    quality_table = get_daily_quality_table(warehouse)

    def prepare_output_tables(records_df: DataFrame) -> dict[str, DataFrame]:
        tables = {
            SILVER: valid_sales(records_df, rules),
            QUARANTINE: get_rejected_sales(records_df, rules),
        }
        for name, df in tables.items():
            warehouse.declare(name, df.schema)
        return tables

    def upsert_daily_quality(counters_df: DataFrame, batch_id: str) -> None:
        if not quality_table.has_batch(batch_id):
            dates_df = counters_df.select("load_date").distinct()
            existing_df = (
                quality_table.read()
                .join(dates_df, "load_date", "left_semi")
                .drop("pass_pct")
            )
            quality_table.upsert(
                _aggregate_quality_counters(existing_df.unionByName(counters_df)),
                batch_id,
            )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if table:
            # A stream's schema is fixed at startup, but the table may have gained columns since.
            batch_df = read_source_files(
                warehouse.spark, batch_df, warehouse.stored_schema(table)
            )
        tables = prepare_output_tables(batch_df)
        warehouse.append_all(tables, batch_id)
        valid_df, rejected_df = (
            warehouse.read_batches(name, batch_id, schema=df.schema)
            for name, df in tables.items()
        )
        metrics = compute_quality_metrics(
            valid_df.union(rejected_df.drop("failed_rules")), rules
        )
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.append, SILVER_TOTALS, _aggregate_revenue(valid_df), batch_id
            ),
            partial(record_quality, warehouse, metrics, batch_id),
            partial(
                upsert_daily_quality,
                _build_quality_counters(valid_df, rejected_df),
                batch_id,
            ),
        )

    quality_table.create(
        _aggregate_quality_counters(
            _build_quality_counters(*prepare_output_tables(bronze).values())
        ).schema
    )
    warehouse.declare(SILVER_TOTALS, _aggregate_revenue(bronze).schema)
    return start_job(
        select_source_files(bronze) if table else bronze,
        warehouse,
        SILVER,
        write_batch,
        every,
    )


def _aggregate_revenue(sales_df: DataFrame) -> DataFrame:
    grouped = sales_df.groupBy(
        *named_exprs(transaction_date="date(transaction_date)"), "category"
    )
    return grouped.agg(*named_exprs(total_amount="sum(total_amount)"))


def _build_quality_counters(valid_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    indicator_exprs = {
        name: f"bigint({condition})" for name, condition in COUNTER_CONDITIONS.items()
    }
    records_df = valid_df.unionByName(rejected_df, allowMissingColumns=True)
    return records_df.select(
        named_exprs(load_date="date(inserted_timestamp)", **indicator_exprs)
    )


def _aggregate_quality_counters(counters_df: DataFrame) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in COUNTER_CONDITIONS}
    pass_pct = safe_ratio("100 * sum(kept)", "sum(received)")
    return counters_df.groupBy("load_date").agg(
        *named_exprs(**sum_exprs, pass_pct=pass_pct)
    )
