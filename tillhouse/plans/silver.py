"""The silver layer: bronze records with non-null transaction and product IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.expectations import (
    Rules,
    expect_or_drop,
    passes_rules_sql,
    get_rejected_rows,
    compute_rule_metrics,
)
from tillhouse.plans.layout import store_tables
from tillhouse.schema import QUALITY_HISTORY, QUALITY_METRICS, QUARANTINE, SILVER
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.warehouse import Warehouse

MANDATORY_CHECKS = {
    "transaction_id_present": "transaction_id IS NOT NULL",
    "product_id_present": "product_id IS NOT NULL",
}
SILVER_RULES = {"valid_transaction": passes_rules_sql(MANDATORY_CHECKS)}

# For consumers that need completed sales only: excludes refunds and sales dated after ingestion.
STRICT_RULES = SILVER_RULES | {
    "positive_quantity": "quantity > 0",
    "not_from_future": "transaction_date <= inserted_timestamp",
}


def valid_sales(bronze: DataFrame, rules: Rules = SILVER_RULES) -> DataFrame:
    """Return records that pass `rules`, unchanged. The default rules keep duplicates and refunds."""
    return expect_or_drop(bronze, rules)


def get_rejected_sales(bronze: DataFrame, rules: Rules = SILVER_RULES) -> DataFrame:
    """Return rejected records with their failed rules (by default, the failed mandatory checks)."""
    return get_rejected_rows(bronze, _expand_rules(rules))


def compute_quality_metrics(
    bronze: DataFrame, rules: Rules = SILVER_RULES
) -> DataFrame:
    """Compute pass and fail counts for each rule and, by default, for each mandatory check."""
    return compute_rule_metrics(bronze, {**_expand_rules(rules), **rules})


def refresh_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    quarantine: bool = True,
    rules: Rules = SILVER_RULES,
) -> DataFrame:
    """Overwrite the silver, quality metrics and (if enabled) quarantine tables, and return silver.

    The metrics are also appended to the quality history table.
    """
    tables = {
        SILVER: valid_sales(bronze, rules),
        QUALITY_METRICS: compute_quality_metrics(bronze, rules),
    }
    if quarantine:
        tables[QUARANTINE] = get_rejected_sales(bronze, rules)
    stored_tables = store_tables(warehouse, tables)
    record_quality(warehouse, stored_tables[QUALITY_METRICS])
    return stored_tables[SILVER]


def record_quality(
    warehouse: Warehouse, metrics: DataFrame, batch_id: str | None = None
) -> None:
    """Append `metrics` to the history with the next `refresh_run` and a `measured_at` timestamp.

    Streaming callers pass `batch_id` to make replays idempotent. `measured_at` never decreases
    between runs, even if the system clock moves backwards.
    """
    last_run = warehouse.last_batch(QUALITY_HISTORY)
    measured_at = F.current_timestamp()
    if batch_id and warehouse.has_batch(QUALITY_HISTORY, f"{last_run}/{batch_id}"):
        return
    if last_run:
        last_measured_at = warehouse.read_batches(QUALITY_HISTORY, last_run).select(
            F.max("measured_at")
        )
        measured_at = F.greatest(measured_at, last_measured_at.scalar())
    run_metrics = metrics.select(
        F.lit(last_run + 1).alias("refresh_run"), "*", measured_at.alias("measured_at")
    )
    warehouse.append(
        QUALITY_HISTORY, run_metrics, f"{last_run + 1}/{batch_id or 'refresh'}"
    )


def read_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `sales_raw` from `data_dir` and return the valid records."""
    return valid_sales(read_dataset(spark, data_dir, "sales_raw"))


def _expand_rules(rules: Rules) -> Rules:
    return MANDATORY_CHECKS if rules is SILVER_RULES else rules
