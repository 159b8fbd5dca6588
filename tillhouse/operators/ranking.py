"""Ranking and cumulative sums that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import named_exprs
from tillhouse.operators.joins import match
from tillhouse.session import materialize


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top `limit` rows per group by the SQL sort `order_by`, with their `position`.

    Spark applies the limit within each task before the shuffle, so group size does not matter.
    """
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{row_number_sql} AS position").filter(
        f"position <= {limit}"
    )


def partition_by_range(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `rows` evenly by `order_by` and add the partition ID as `piece`.

    Spark resamples the range boundaries on every execution, so the result is materialized.
    """
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        "piece", F.spark_partition_id()
    )
    return materialize(partitioned, "ranges")


def weight_before(
    rows: DataFrame,
    order_by: Sequence[str],
    weight: str = "1",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each group's exclusive running sum (`weight_before`) and total (`group_weight`).

    The `order_by` columns sort ascending and must uniquely identify rows within a group. `weight`
    is summed separately in each range partition, and only the partition totals are combined.
    """
    partitioned = partition_by_range(rows, [*keys, *order_by])
    group_window = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offsets = (
        partitioned.groupBy(*keys, "piece")
        .agg(*named_exprs(piece_weight=f"sum({weight})"))
        .selectExpr(
            *keys,
            "piece",
            f"sum(piece_weight) OVER ({group_window} ORDER BY piece) - piece_weight AS piece_start",
            f"sum(piece_weight) OVER ({group_window}) AS group_weight",
        )
    )
    partition_window = (
        f"PARTITION BY {', '.join([*keys, 'piece'])} ORDER BY {', '.join(order_by)} "
        "ROWS UNBOUNDED PRECEDING"
    )
    exclusive_sum_sql = (
        f"piece_start + sum({weight}) OVER ({partition_window}) - ({weight})"
    )
    return (
        match(partitioned, offsets, [*keys, "piece"])
        .select("*", *named_exprs(weight_before=exclusive_sum_sql))
        .drop("piece", "piece_start")
    )
