"""Skew-tolerant global sort for tables with heavily duplicated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_with_range_partitioning(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Sort rows by `sort_keys` in ascending order, within and across partitions.

    A plain sort sends all rows with equal keys to one task. Here the input partition id, which is
    stable across retries, breaks ties so they can span as many adjacent partitions as needed.
    """
    salted = df.withColumn("read_by", F.spark_partition_id())
    return (
        salted.repartitionByRange(*sort_keys, "read_by")
        .drop("read_by")
        .sortWithinPartitions(*sort_keys)
    )
