"""Named data quality rules for dropping, quarantining or counting invalid rows.

Rules map a name to a SQL condition. A row passes only where the condition is true, so a null
fails, and every input row is either valid or rejected.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import literal, named_exprs
from tillhouse.functions.money import safe_ratio, total

Rules = Mapping[str, str]


def passes_rules_sql(rules: Rules) -> str:
    """Return a SQL predicate that is true when all `rules` pass."""
    return " AND ".join(f"({condition})" for condition in rules.values()) or "true"


def failed_rules(rules: Rules) -> Column:
    """Return a column of each row's failed rule names, sorted and comma-separated, or empty."""
    failure_exprs = "".join(
        f", if({rules[name]}, NULL, {literal(name)})" for name in sorted(rules)
    )
    return F.expr(f"concat_ws(','{failure_exprs}) AS failed_rules")


def expect_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. Also supports streaming DataFrames."""
    return df.filter(passes_rules_sql(rules))


def get_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that `expect_or_drop` drops, with their `failed_rules`."""
    return df.filter(f"({passes_rules_sql(rules)}) IS NOT TRUE").select(
        "*", failed_rules(rules)
    )


def compute_rule_metrics(df: DataFrame, rules: Rules) -> DataFrame:
    """Return pass and fail counts and percentages, one row per rule."""
    count_exprs = ", ".join(
        f"struct({literal(name)} AS rule_name, count_if({condition}) AS passed)"
        for name, condition in rules.items()
    )
    return (
        df.agg(*named_exprs(total="count(*)", rules=f"array({count_exprs})"))
        .selectExpr("total", "inline(rules)")
        .select(
            "rule_name",
            "total",
            "passed",
            *named_exprs(
                failed="total - passed",
                pass_pct=safe_ratio("100 * passed", "total"),
                fail_pct=safe_ratio("100 * (total - passed)", "total"),
            ),
        )
    )


def summarize_failures(df: DataFrame, rules: Rules, amount_col: str) -> DataFrame:
    """Count rows and sum `amount_col` as revenue for each combination of failed rules."""
    return (
        df.groupBy(failed_rules(rules))
        .agg(*named_exprs(row_count="count(*)", revenue=total(amount_col)))
        .selectExpr("failed_rules", "failed_rules = '' AS kept", "row_count", "revenue")
    )
