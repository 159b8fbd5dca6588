"""Monetary sums and ratios. Amounts remain exact decimals until the final report output."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from tillhouse.functions.expressions import quote_identifier


def total(amount: str, where: str | None = None) -> str:
    """Return SQL that sums `amount` with an optional filter, yielding 0 instead of null."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({amount}){filter_clause}, 0)"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio as a double, or null unless `denominator` is positive."""
    return f"if(({denominator}) > 0, double({numerator}) / double({denominator}), NULL)"


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for report output."""
    columns = []
    for field in df.schema:
        name = quote_identifier(field.name)
        is_decimal = isinstance(field.dataType, DecimalType)
        columns.append(f"double({name}) AS {name}" if is_decimal else name)
    return df.selectExpr(*columns)
