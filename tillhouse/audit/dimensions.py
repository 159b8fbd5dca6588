"""Data quality reports for dimension tables. Each table's first column must be its surrogate key."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import literal, named_exprs
from tillhouse.operators.integrity import count_nulls, count_duplicate_keys
from tillhouse.operators.joins import union_all


def build_uniqueness_report(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate surrogate and natural keys, returning one row per dimension and key type."""
    return union_all(
        count_duplicate_keys(df, key_columns).select(
            *named_exprs(dimension=literal(name), check_name=literal(check_name)), "*"
        )
        for name, df in dimensions.items()
        for check_name, key_columns in (
            ("surrogate_key", df.columns[:1]),
            ("natural_key", df.columns[1:]),
        )
    )


def build_completeness_report(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls, returning one row per dimension and attribute."""
    return union_all(
        count_nulls(df, df.columns[1:]).select(
            *named_exprs(dimension=literal(name)), "*"
        )
        for name, df in dimensions.items()
    )
