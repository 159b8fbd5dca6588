"""Deterministic shuffling into shards, in pure Spark SQL.

Rows are numbered in key order. A Feistel network permutes the row numbers, and shard and slot are
derived from the permuted number by division, so the permutation itself moves no data.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.ordering import sort_with_range_partitioning
from tillhouse.session import materialize

FEISTEL_ROUNDS = 6


def shuffle_into_shards(
    df: DataFrame, shards: int = 16, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add an int `shard` column and a long `slot` column, consecutive from 0 within each shard.

    Shard row counts differ by at most one. The result depends on the rows and the seed, not on the
    input partitioning. Null keys sort first, ties are broken by a hash of the row's content, and
    duplicate rows get distinct slots. All columns pass through one sort, so drop any that are not
    needed beforehand.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, n_rows = _assign_row_numbers(df.drop("shard", "slot"), keys)
    permuted_df = numbered_df.select(
        "row", permute(F.col("number"), n_rows, seed).alias("position")
    )
    return permuted_df.selectExpr(
        "row.*", f"int(position % {shards}) AS shard", f"position div {shards} AS slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard`, sorted by `slot` when files are read in name order.

    The number of tasks that write a shard scales with its size.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def permute(row_number: Column, n_rows: int, seed: int = 0) -> Column:
    """Apply a seeded permutation to the integers from 0 to `n_rows - 1`.

    The Feistel network treats each value as two digits and permutes the smallest square domain that
    covers the range. Out-of-range results are permuted again until they are in range (cycle
    walking). A walk visits each out-of-range value at most once, which gives an exact bound on its
    length, and only about 2 * sqrt(n_rows) rows need one.
    """
    base = F.lit(math.isqrt(max(n_rows, 1) - 1) + 1).cast("long")

    def apply_round(value: Column, round_number: Column) -> Column:
        high = F.call_function("div", value, base)
        low = value % base
        return (
            low * base
            + (high + F.pmod(F.xxhash64(F.lit(seed), round_number, low), base)) % base
        )

    def apply_feistel(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), value, apply_round
        )

    def permute_if_out_of_range(value: Column, _: Column) -> Column:
        return F.when(value < n_rows, value).otherwise(apply_feistel(value))

    def cycle_walk(value: Column) -> Column:
        steps = F.sequence(F.lit(n_rows).cast("long"), base * base)
        return F.when(value < n_rows, value).otherwise(
            F.aggregate(steps, value, permute_if_out_of_range)
        )

    return F.transform(F.array(apply_feistel(row_number.cast("long"))), cycle_walk)[0]


def _assign_row_numbers(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Return each `row` as a struct with its zero-based `number`, and the total row count."""
    row = F.col("row")
    sort_cols = [*(row[key] for key in keys), F.xxhash64(row.cast("string"))]
    sorted_df = sort_with_range_partitioning(
        df.select(F.struct("*").alias("row")), *sort_cols
    )
    id_cols = {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    # Materialize the ids, because Spark resamples the range boundaries each time it runs the plan.
    indexed_df = materialize(sorted_df.withColumns(id_cols), "numbered")

    # This has only one row per shuffle partition, regardless of the table's size.
    partitions_df = indexed_df.groupBy("part").agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    offsets_df = partitions_df.select(
        "part", (preceding_rows - F.col("first")).alias("shift")
    )
    numbered_df = indexed_df.join(F.broadcast(offsets_df), "part").selectExpr(
        "row", "place + shift AS number"
    )
    return numbered_df, indexed_df.count()
