"""Exact statistics for many columns in one scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tillhouse.functions.expressions import quote_identifier, literal, named_exprs
from tillhouse.functions.money import total


def unpivot_columns(
    df: DataFrame, labels: Mapping[str, str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns in `labels` into `column_name` (the label) and a string `value`.

    Each unpivoted row has `weight` 1. A null placeholder row with weight 0 is added per column, so
    every column appears in the output even when `df` is empty.
    """

    def stack_sql(values: Sequence[str]) -> str:
        pairs = (
            f"{literal(label)}, string({sql})"
            for label, sql in zip(labels.values(), values)
        )
        return f"stack({len(labels)}, {', '.join(pairs)}) AS (column_name, value)"

    unpivoted = df.selectExpr(
        stack_sql([quote_identifier(name) for name in labels]),
        "1 AS weight",
        *id_columns,
    )
    placeholders = df.sparkSession.range(1, numPartitions=1).selectExpr(
        stack_sql(["NULL"] * len(labels)), "0 AS weight"
    )
    return unpivoted.unionByName(placeholders, allowMissingColumns=True)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, distinct and top-value counts, plus blank count and max length for strings."""
    string_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    is_string = (
        f"column_name IN ({', '.join(map(literal, string_columns))})"
        if string_columns
        else "false"
    )
    return (
        unpivot_columns(df, {name: name for name in columns})
        .groupBy("column_name", "value")
        .agg(*named_exprs(holders="sum(weight)"))
        .groupBy("column_name")
        .agg(
            *named_exprs(
                null_count=total("holders", "value IS NULL"),
                distinct_count="count(value)",
                top_count="max(if(value IS NULL, 0, holders))",
                blank_count=f"sum(if(trim(value) = '', holders, 0)) FILTER (WHERE {is_string})",
                max_length=f"max(length(value)) FILTER (WHERE {is_string})",
            )
        )
    )
