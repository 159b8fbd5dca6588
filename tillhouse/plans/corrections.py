"""Corrections to full-refresh tables: withdraw faulty files and replay quarantined records.

Each correction replaces its tables atomically, so it is safe to rerun after an interruption.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.audit.reconciliation import (
    require_fact_preserved,
    assert_revenue_matches,
)
from tillhouse.functions.expressions import quote_identifier, named_exprs
from tillhouse.operators.expectations import Rules, passes_rules_sql
from tillhouse.operators.joins import salted_join, match
from tillhouse.plans import star
from tillhouse.plans.gold import CUSTOMER_METRICS, DAILY_SALES, GoldTableSpec
from tillhouse.plans.layout import read_table, store_tables
from tillhouse.plans.refresh import require_full_refresh
from tillhouse.plans.silver import SILVER_RULES
from tillhouse.schema import (
    BRONZE,
    BUYER,
    CUSTOMER_GOLD,
    DAILY_GOLD,
    FACT,
    QUARANTINE,
    SILVER,
    WITHDRAWN,
)
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.files import has_unread_files

WAREHOUSE_TABLES = (
    BRONZE,
    SILVER,
    DAILY_GOLD,
    CUSTOMER_GOLD,
    *star.DIMENSION_KEYS,
    FACT,
)

# For each ID column, the join keys used to recover a missing ID from valid records.
ID_RECOVERY_KEYS = {
    "transaction_id": ("transaction_date", *BUYER),
    "product_id": ("product_name", "price"),
}


def find_faulty_files(
    bronze: DataFrame, max_percent: int = 20, rules: Rules = SILVER_RULES
) -> DataFrame:
    """Return each `filesource` in which more than `max_percent` percent of records fail `rules`."""
    excess = f"100 * count_if(({passes_rules_sql(rules)}) IS NOT TRUE) - {max_percent} * count(*)"
    files = bronze.groupBy("filesource").agg(*named_exprs(excess=excess))
    return files.filter("excess > 0").select("filesource")


def withdraw_files(warehouse: Warehouse, files: DataFrame) -> dict[str, DataFrame]:
    """Roll back the load of each `filesource` in `files` from all nine warehouse tables.

    Their bronze records move to `sales_withdrawn`, and the files are not ingested again. Only the
    affected gold groups and dimension members are recomputed, so keys never change. Returns the
    tables, or raises `ValidationError` if they do not reconcile with silver.
    """
    require_full_refresh(warehouse)
    if has_unread_files(warehouse, BRONZE):
        raise ValueError("an ingest is unfinished; run it to its end first")
    tables = {name: read_table(warehouse, name) for name in WAREHOUSE_TABLES}
    files = materialize(files.select("filesource").distinct(), "files")
    withdrawn, bronze = _split_by_match(tables[BRONZE], files)
    if not withdrawn.isEmpty():
        if warehouse.exists(WITHDRAWN):
            withdrawn = withdrawn.unionByName(
                warehouse.read(WITHDRAWN), allowMissingColumns=True
            )
        removed, silver = _split_by_match(tables[SILVER], files)
        updates = {
            WITHDRAWN: withdrawn,
            BRONZE: bronze,
            SILVER: silver,
            FACT: star.facts(silver),
        }
        if warehouse.exists(QUARANTINE):
            _, updates[QUARANTINE] = _split_by_match(warehouse.read(QUARANTINE), files)
        updates |= _correct_derived_tables(
            tables, materialize(removed, "removed"), silver
        )
        stored = store_tables(warehouse, updates)
        tables = {name: stored[name] for name in WAREHOUSE_TABLES}
    run_concurrently(
        warehouse.spark,
        lambda: assert_revenue_matches(tables[DAILY_GOLD], tables[SILVER]),
        lambda: require_fact_preserved(tables[FACT], tables[SILVER]),
        lambda: star.require_sound_keys(tables),
    )
    return tables


def replay_quarantine(warehouse: Warehouse, rules: Rules = SILVER_RULES) -> DataFrame:
    """Fill in missing IDs that can be inferred unambiguously from valid records, then revalidate.

    Records that now pass `rules` move to silver, flagged `is_recovered`; the rest are unchanged.
    Recovered records are never used to infer IDs, so the replay is idempotent. Returns every
    record that was in quarantine with its IDs, `restored_ids` and `status`.

    A refresh rebuilds silver from bronze, so replay after it, then update gold and the star schema
    with `refresh_from_silver`.
    """
    require_full_refresh(warehouse)
    silver, quarantine = read_table(warehouse, SILVER), warehouse.read(QUARANTINE)
    if "is_recovered" not in silver.columns:
        silver = silver.withColumn("is_recovered", F.lit(False))
    id_lookups = {
        keys: _find_unambiguous_ids(
            silver.filter("NOT is_recovered"), name, keys, quarantine
        )
        for name, keys in ID_RECOVERY_KEYS.items()
    }
    joined = salted_join(quarantine, id_lookups).selectExpr(
        "*", *(f"{name} AS given_{name}" for name in ID_RECOVERY_KEYS)
    )
    restored_count_sql = " + ".join(
        f"int(given_{name} IS NULL AND {name} IS NOT NULL)" for name in ID_RECOVERY_KEYS
    )
    status_sql = f"if({passes_rules_sql(rules)}, 'recovered', 'rejected')"
    replayed = joined.withColumns(
        {name: F.coalesce(name, f"only_{name}") for name in ID_RECOVERY_KEYS}
    )
    outcome = named_exprs(
        outcome=f"struct({restored_count_sql} AS restored_ids, {status_sql} AS status)"
    )
    replayed = materialize(replayed.select("*", *outcome), "replayed")

    columns = [quote_identifier(name) for name in quarantine.columns]
    recovered = (
        replayed.filter("outcome.status = 'recovered'")
        .select(columns)
        .drop("failed_rules")
    )
    if not recovered.isEmpty():
        rejected = replayed.filter("outcome.status = 'rejected'")
        rejected = rejected.withColumns(
            {name: F.col(f"given_{name}") for name in ID_RECOVERY_KEYS}
        )
        silver = silver.unionByName(recovered.withColumn("is_recovered", F.lit(True)))
        store_tables(warehouse, {SILVER: silver, QUARANTINE: rejected.select(columns)})
    return replayed.select(*columns, "outcome.*")


def _split_by_match(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (matched, unmatched) rows against `keys_df`, whose rows must be distinct."""
    flagged = salted_join(
        df, {tuple(keys_df.columns): keys_df.withColumn("is_listed", F.lit(True))}
    )
    predicates = ("is_listed", "is_listed IS NULL")
    return tuple(
        flagged.filter(predicate).drop("is_listed") for predicate in predicates
    )


def _correct_derived_tables(
    tables: Mapping[str, DataFrame], removed: DataFrame, silver: DataFrame
) -> dict[str, DataFrame]:
    """Return gold and dimension tables corrected for `removed`, given the remaining `silver`."""

    def recompute_gold(spec: GoldTableSpec) -> DataFrame:
        affected_keys = materialize(
            removed.select(named_exprs(**spec.keys)).distinct(), "groups"
        )
        affected_rows, _ = _split_by_match(spec.keyed(silver), affected_keys)
        return _split_by_match(tables[spec.table], affected_keys)[1].unionByName(
            spec.compute(affected_rows)
        )

    def prune_dimension(name: str) -> DataFrame:
        key = star.DIMENSION_KEYS[name]
        natural_key = star.NATURAL_KEYS.get(key, ["date(transaction_date) AS date_key"])
        affected_keys = materialize(
            removed.selectExpr(*natural_key).distinct(), "members"
        )
        referenced, _ = _split_by_match(silver.selectExpr(*natural_key), affected_keys)
        unreferenced = match(
            affected_keys, referenced.distinct(), affected_keys.columns, "left_anti"
        )
        unreferenced = (
            star.with_keys(unreferenced, key)
            if key in star.NATURAL_KEYS
            else unreferenced
        )
        return tables[name].join(
            materialize(unreferenced.select(key), "keys"), key, "left_anti"
        )

    steps = {
        spec.table: partial(recompute_gold, spec)
        for spec in (DAILY_SALES, CUSTOMER_METRICS)
    }
    steps |= {name: partial(prune_dimension, name) for name in star.DIMENSION_KEYS}
    return dict(zip(steps, run_concurrently(silver.sparkSession, *steps.values())))


def _find_unambiguous_ids(
    silver: DataFrame, id_column: str, keys: Sequence[str], rejected: DataFrame
) -> DataFrame:
    """Look up silver's `id_column` for the `keys` of records missing it; null if ambiguous."""
    lookup_keys = materialize(
        rejected.filter(f"{id_column} IS NULL").select(*keys).dropna().distinct(),
        id_column,
    )
    candidates, _ = _split_by_match(silver.select(*keys, id_column), lookup_keys)
    unique_id_agg = {
        f"only_{id_column}": f"if(min({id_column}) = max({id_column}), min({id_column}), NULL)"
    }
    return materialize(
        candidates.groupBy(*keys).agg(*named_exprs(**unique_id_agg)), "evidence"
    )
