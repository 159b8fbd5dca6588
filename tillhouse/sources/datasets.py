"""Input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a directory of Parquet files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
