"""Entry points for running audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audit import dimensions, duplicates, files, records
from tillhouse.audit.reconciliation import with_preservation_status
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.operators.integrity import profile_foreign_keys
from tillhouse.operators.profiling import profile_columns
from tillhouse.plans.partial_keys import compute_partial_key_totals
from tillhouse.plans.silver import read_valid_sales
from tillhouse.plans.star import DIMENSION_KEYS, FOREIGN_KEYS, MART_NAMES, read_mart
from tillhouse.schema import SALES_COLUMNS
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.warehouse import Warehouse


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit table of each file's record count, load times and load count."""
    load_summary = files.summarize_file_loads(
        read_dataset(spark, data_dir, "sales_raw")
    )
    return Warehouse.scratch(spark).replace("file_audit", load_summary)


def layer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records from each file pass silver validation."""
    return cast_decimals_to_double(
        files.compute_file_lineage(read_dataset(spark, data_dir, "sales_raw"))
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's arrival-to-bronze latency against the 15-minute limit."""
    arrivals = read_dataset(spark, data_dir, "file_arrivals")
    return files.compute_load_latency(
        read_dataset(spark, data_dir, "sales_raw"), arrivals
    )


def file_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files were loaded exactly once and which were missed, reloaded or rewritten."""
    arrivals = read_dataset(spark, data_dir, "file_arrivals")
    return files.compute_load_status(
        read_dataset(spark, data_dir, "sales_raw"), arrivals
    )


def arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive hours with no new file arrivals."""
    return files.find_arrival_gaps(read_dataset(spark, data_dir, "file_arrivals"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were reloaded under a different name."""
    return duplicates.find_duplicate_files(read_dataset(spark, data_dir, "sales_raw"))


def repeated_record_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate records inflate daily revenue, by cause."""
    return cast_decimals_to_double(
        duplicates.summarize_duplicates_by_cause(read_valid_sales(spark, data_dir))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sales column for nulls, blanks, distinct values and skew."""
    return profile_columns(read_dataset(spark, data_dir, "sales_raw"), SALES_COLUMNS)


def transaction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose line items conflict on timestamp, customer, address or payment method."""
    return records.find_conflicting_transactions(read_valid_sales(spark, data_dir))


def late_record_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay in days between sale and load."""
    return cast_decimals_to_double(
        records.profile_load_delay(read_valid_sales(spark, data_dir))
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose transaction count is far below or above the baseline for that weekday."""
    return records.detect_volume_anomalies(read_valid_sales(spark, data_dir))


def check_dimension_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate surrogate and natural keys in the legacy mart's dimensions."""
    return dimensions.build_uniqueness_report(_read_mart_dimensions(spark, data_dir))


def check_dimension_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null attribute values in the legacy mart's dimensions."""
    return dimensions.build_completeness_report(_read_mart_dimensions(spark, data_dir))


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned and null values in the legacy mart's five foreign keys."""
    report = profile_foreign_keys(read_mart(spark, data_dir), FOREIGN_KEYS)
    return report.replace(MART_NAMES, subset="child_table").drop("ambiguous_keys")


def check_fact_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which transactions a fact table joined on partial keys would drop or duplicate."""
    totals = compute_partial_key_totals(read_valid_sales(spark, data_dir))
    return cast_decimals_to_double(with_preservation_status(totals))


def _read_mart_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = read_mart(spark, data_dir, *DIMENSION_KEYS)
    return {MART_NAMES[name]: df for name, df in tables.items()}
