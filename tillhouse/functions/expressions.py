"""Helpers for building columns from Spark SQL expression strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Convert `name="SQL expression"` arguments to aliased columns for `select` or `agg`."""
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]


def quote_identifier(name: str) -> str:
    """Quote a table or column name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape `text` as a Spark SQL string literal, preventing `${variable}` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
