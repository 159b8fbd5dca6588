"""Helpers for running Python functions over text columns on the executors."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import iter_text_slices
from tillhouse.operators.joins import salted_join
from tillhouse.session import materialize, ship_package

# Estimated per-row overhead, so that large numbers of empty texts are also spread across partitions.
ROW_BYTES = 128

# Duplicate rows are numbered in chunks of about this size, which can be distributed across tasks.
_SLICE_BYTES = 8 << 20


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, and ship the package for use in Python tasks."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), sanitize_text())


def with_partition_hash(docs: DataFrame) -> DataFrame:
    """Add a hash column `lot` to `select_id_and_text` output for even, deterministic partitioning.

    Identical rows would get the same hash and cause skew, so rows with a duplicate id (including
    null) are counted first and each copy is hashed with its sequence number.
    """
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").drop("count")
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    if duplicate_ids.isEmpty():
        return docs.withColumn("lot", F.xxhash64("doc_id", "text"))
    unique_df, duplicate_df = (
        salted_join(docs, {("doc_id",): duplicate_ids}, how) for how in ("anti", "semi")
    )
    chunk_rows = f"({_SLICE_BYTES} div (octet_length(text) + {ROW_BYTES}L) + 1)"
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered_df = (
        duplicate_df.groupBy("doc_id", "text")
        .count()
        .selectExpr("*", f"explode(sequence(0, count - 1, {chunk_rows})) AS first")
        .repartition(num_partitions, "doc_id", "text", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {chunk_rows}, count) - 1)) AS number",
        )
    )
    combined_df = unique_df.unionByName(numbered_df, allowMissingColumns=True)
    return combined_df.select(
        "doc_id", "text", F.xxhash64("doc_id", "text", "number").alias("lot")
    )


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to `text` one slice at a time, as an Arrow UDF of SQL type `return_type`."""
    ship_package(spark)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    # Mark as nondeterministic so Spark does not inline the UDF into a later filter and run it twice.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()(
        sanitize_text()
    )


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into slices with a bounded amount of `text`."""
    for batch in batches:
        start = 0
        for texts in iter_text_slices(batch["text"]):
            yield batch.slice(start, len(texts))
            start += len(texts)


def estimate_partition_count(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of `partition_bytes` the documents need (at least one)."""
    total_bytes = docs.select(
        F.sum(F.octet_length("text").cast("long") + ROW_BYTES)
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / partition_bytes))
