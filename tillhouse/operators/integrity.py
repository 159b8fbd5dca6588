"""Uniqueness, completeness and foreign key checks for tables without enforced constraints."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import quote_identifier, literal, named_exprs
from tillhouse.functions.keys import pack_key
from tillhouse.functions.money import safe_ratio, total
from tillhouse.operators.joins import union_all


class ValidationError(RuntimeError):
    """Raised to fail the job when stored tables are inconsistent."""


class ForeignKey(NamedTuple):
    """A foreign key: column `key` of table `child` references the same column of `parent`."""

    child: str
    key: str
    parent: str


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise `ValidationError`, with a few examples, if there are any `violations`."""
    examples = violations.take(5)
    if examples:
        raise ValidationError(f"{message}, for example: {examples}")


def count_duplicate_keys(table: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with the number of duplicated keys and the resulting number of excess rows."""
    return (
        table.groupBy(*key_cols)
        .agg(*named_exprs(copies="count(*)"))
        .agg(
            *named_exprs(
                repeated_values="count_if(copies > 1)", surplus_rows=total("copies - 1")
            )
        )
    )


def count_nulls(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and completeness percentage, one row per column."""
    non_null_counts = ", ".join(
        f"struct({literal(name)} AS column_name, count({quote_identifier(name)}) AS filled)"
        for name in columns
    )
    return (
        table.agg(
            *named_exprs(row_count="count(*)", columns=f"array({non_null_counts})")
        )
        .selectExpr("row_count", "inline(columns)")
        .select(
            "column_name",
            "row_count",
            *named_exprs(
                null_rows="row_count - filled",
                complete_pct=safe_ratio("100 * filled", "row_count"),
            ),
        )
    )


def profile_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count null keys, orphans and keys matching multiple parent rows, one row per foreign key.

    Each child table is scanned once. Both sides are aggregated by key instead of joined, so partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    key_dfs = [
        tables[fk.parent].selectExpr(
            f"{index} AS link", f"{pack_key(fk.key)} AS key", "false AS is_child"
        )
        for index, fk in enumerate(foreign_keys)
    ]
    for child in dict.fromkeys(fk.child for fk in foreign_keys):
        key_structs = ", ".join(
            f"struct({index} AS link, {pack_key(fk.key)} AS key)"
            for index, fk in enumerate(foreign_keys)
            if fk.child == child
        )
        key_dfs.append(
            tables[child].selectExpr(
                f"inline(array({key_structs}))", "true AS is_child"
            )
        )

    def summary_sql(index: int, fk: ForeignKey) -> str:
        matches_fk = f"link = {index}"
        is_referenced = f"{matches_fk} AND key IS NOT NULL AND children > 0"
        return f"""struct(
            {literal(fk.child)} AS child_table,
            {literal(fk.key)} AS key_column,
            {total("children", matches_fk)} AS child_rows,
            {total("children", f"{matches_fk} AND key IS NULL")} AS null_keys,
            {total("children", f"{is_referenced} AND parents = 0")} AS orphan_rows,
            count_if({is_referenced} AND parents = 0) AS orphan_keys,
            count_if({is_referenced} AND parents > 1) AS ambiguous_keys
        )"""

    summaries = ", ".join(
        summary_sql(index, fk) for index, fk in enumerate(foreign_keys)
    )
    return (
        union_all(key_dfs)
        .groupBy("link", "key")
        .agg(
            *named_exprs(
                children="count_if(is_child)", parents="count_if(NOT is_child)"
            )
        )
        .agg(*named_exprs(links=f"array({summaries})"))
        .selectExpr("inline(links)")
    )
