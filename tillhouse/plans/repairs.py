"""Deduplication jobs that repair tables written by an unreliable loader."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import literal, named_exprs
from tillhouse.functions.money import total
from tillhouse.operators.integrity import ValidationError
from tillhouse.operators.joins import salted_join, match, union_all
from tillhouse.plans.star import DIMENSION_KEYS, Star
from tillhouse.schema import (
    BRONZE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT,
    LINEAGE_SCHEMA,
)
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources.warehouse import Warehouse


def deduplicate_file_loads(bronze: DataFrame, target: Warehouse) -> DataFrame:
    """Write `bronze` to `target` with only the first load of each file, and report the removals.

    Duplicates within that load and copies under other file names are retained. The input is not
    modified, so it must not be the target's own bronze table.
    """
    report = materialize(
        bronze.groupBy(LINEAGE_SCHEMA.names)
        .agg(*named_exprs(records="count(*)", revenue=total("total_amount")))
        .groupBy("filesource")
        .agg(
            *named_exprs(
                inserted_timestamp="min(inserted_timestamp)",
                kept_rows="min_by(records, inserted_timestamp)",
                removed_rows="sum(records) - min_by(records, inserted_timestamp)",
                removed_revenue="sum(revenue) - min_by(revenue, inserted_timestamp)",
            )
        ),
        "first-loads",
    )
    # Few files are reloaded. As long as the list can be broadcast, the anti join avoids a shuffle.
    reloaded_files = (
        report.filter("removed_rows > 0")
        .select(LINEAGE_SCHEMA.names)
        .toDF("file", "first")
    )
    is_reload = F.expr("filesource = file AND inserted_timestamp > first")
    target.replace(
        BRONZE,
        bronze.join(materialize(reloaded_files, "reloaded"), is_reload, "left_anti"),
    )
    return report


def deduplicate_dimensions(star: Star, target: Warehouse) -> DataFrame:
    """Write `star` to `target` with one key per dimension member, and report the remapped keys.

    When a location, product version or customer has several surrogate keys, the smallest is
    retained. Customers are deduplicated after their location keys have been remapped. Raises
    `ValidationError` if the fact table's row count or revenue changes.
    """
    key_mappings = {}
    key_mappings[DIM_LOCATION], key_mappings[DIM_PRODUCT] = run_concurrently(
        target.spark,
        lambda: _build_key_mapping(star[DIM_LOCATION], "location_key"),
        lambda: _build_key_mapping(star[DIM_PRODUCT], "product_key"),
    )
    repaired = {**star, DIM_DATE: star[DIM_DATE].distinct()}
    repaired[DIM_CUSTOMER] = _remap_foreign_keys(
        star[DIM_CUSTOMER], {DIM_LOCATION: key_mappings[DIM_LOCATION]}
    )
    key_mappings[DIM_CUSTOMER] = _build_key_mapping(
        repaired[DIM_CUSTOMER], "customer_key"
    )
    repaired[FACT] = _remap_foreign_keys(star[FACT], key_mappings)

    reports = []
    for name, mapping in key_mappings.items():
        key = DIMENSION_KEYS[name]
        old_keys = mapping.selectExpr(f"old_key AS {key}")
        repaired[name] = repaired[name].distinct().join(old_keys, key, "left_anti")
        fact_counts = star[FACT].groupBy(named_exprs(old_key=key)).count()
        reports.append(
            mapping.join(fact_counts, "old_key", "left").selectExpr(
                f"{literal(name)} AS dimension",
                "old_key",
                "new_key",
                "nvl(count, 0) AS fact_rows",
            )
        )

    stored_tables = target.replace_all(repaired)
    before = _compute_fact_totals(star[FACT])
    after = _compute_fact_totals(stored_tables[FACT])
    if before != after:
        raise ValidationError(
            f"the repair changed the fact table from {before} to {after}"
        )
    return union_all(reports)


def _build_key_mapping(dimension: DataFrame, key: str) -> DataFrame:
    attributes = [column for column in dimension.columns if column != key]
    members = dimension.distinct().withColumnRenamed(key, "old_key")
    canonical_keys = (
        members.groupBy(attributes)
        .agg(*named_exprs(new_key="min(old_key)", keys="count(*)"))
        .filter("keys > 1")
    )
    mapping = match(members, canonical_keys, attributes).filter("old_key <> new_key")
    return materialize(mapping.select("old_key", "new_key"), "retired-keys")


def _remap_foreign_keys(
    df: DataFrame, key_mappings: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace foreign keys in `df` with the canonical keys from each dimension's mapping."""
    lookups = {DIMENSION_KEYS[name]: mapping for name, mapping in key_mappings.items()}
    return (
        salted_join(
            df,
            {
                (key,): mapping.toDF(key, f"new_{key}")
                for key, mapping in lookups.items()
            },
        )
        .withColumns({key: F.coalesce(f"new_{key}", key) for key in lookups})
        .select(df.columns)
    )


def _compute_fact_totals(fact: DataFrame) -> dict:
    return (
        fact.agg(*named_exprs(row_count="count(*)", revenue="sum(total_amount)"))
        .first()
        .asDict()
    )
