"""Fill date gaps in daily tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.joins import match
from tillhouse.session import materialize


def fill_missing_days(
    df: DataFrame, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add rows so that every `keys` group covers each day in the table's overall date range.

    Added rows have `is_filled` true and null in the other columns. Null-date rows pass through.
    """
    df = materialize(df, "daily")
    date_range = df.selectExpr(
        f"struct(min({date_col}) AS first, max({date_col}) AS last) AS span"
    )
    if keys:
        date_range = df.select(*keys).distinct().withColumn("span", date_range.scalar())
    date_spine = date_range.selectExpr(
        f"explode(sequence(span.first, span.last)) AS {date_col}", *keys
    )
    missing_days = match(date_spine, df, [date_col, *keys], "left_anti")
    return df.selectExpr("*", "false AS is_filled").unionByName(
        missing_days.selectExpr("*", "true AS is_filled"), allowMissingColumns=True
    )
