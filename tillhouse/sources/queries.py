"""Schema and data quality queries over a data directory's `landing_files` table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import inference
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.lines import extract_archived_headers, extract_archived_lines
from tillhouse.sources.records import MALFORMED, find_malformed_records
from tillhouse.sources.warehouse import Warehouse


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the column names and types inferred from the CSV files."""
    lines = extract_archived_lines(
        read_dataset(spark, data_dir, "landing_files"), ["csv"]
    )
    inferred_columns = inference.store_inferred_schema(Warehouse.scratch(spark), lines)
    return inferred_columns.drop("stored_type", "fewest_names")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV files with missing, added or reordered columns."""
    files = read_dataset(spark, data_dir, "landing_files")
    return inference.detect_header_drift(extract_archived_headers(files, ["csv"]))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return malformed records with their file path, line number and failure reason."""
    lines = extract_archived_lines(read_dataset(spark, data_dir, "landing_files"))
    return Warehouse.scratch(spark).replace(MALFORMED, find_malformed_records(lines))
