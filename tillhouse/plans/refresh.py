"""Scheduled jobs that run the pipeline end to end, from landing directory to output tables.

Ingestion appends each file exactly once, and all downstream tables are recomputed from the stored
bronze table. To recover from a failure at any stage, rerun the job.
"""

from collections.abc import Mapping, Sequence
from enum import IntEnum
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.audit.reconciliation import assert_revenue_matches
from tillhouse.functions.expressions import literal, named_exprs
from tillhouse.operators.expectations import Rules
from tillhouse.operators.joins import union_all
from tillhouse.plans.gold import gold_tables
from tillhouse.plans.silver import SILVER_RULES, refresh_silver
from tillhouse.plans.star import refresh_star
from tillhouse.schema import BRONZE, CUSTOMER_GOLD, DAILY_GOLD, FACT, SILVER
from tillhouse.session import run_concurrently
from tillhouse.sources.lines import FORMATS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingest import IngestJob

REVENUE_COLUMNS = {
    BRONZE: "total_amount",
    SILVER: "total_amount",
    DAILY_GOLD: "total_revenue",
    CUSTOMER_GOLD: "total_spent",
    FACT: "total_amount",
}


class Layer(IntEnum):
    """The last pipeline layer to include in a refresh."""

    BRONZE = 1
    SILVER = 2
    GOLD = 3
    STAR = 4


def refresh(
    landing: str,
    warehouse: Warehouse,
    through: Layer = Layer.STAR,
    formats: Sequence[str] = FORMATS,
    rules: Rules = SILVER_RULES,
    **ingest_options,
) -> dict[str, DataFrame]:
    """Ingest new files, refresh the layers up to and including `through`, and return their tables.

    `rules` maps names to the SQL conditions that silver records must meet. They are applied to all
    of bronze, so rule changes propagate downstream and can restore previously rejected records.
    `ingest_options` are passed to `IngestJob`. Raises `ValidationError` if the stored daily revenue
    or fact table does not reconcile with silver, or a foreign key is orphaned or ambiguous.
    """
    require_full_refresh(warehouse)
    tables = {
        BRONZE: IngestJob(landing, warehouse, formats=formats, **ingest_options).run()
    }
    if through >= Layer.SILVER:
        tables[SILVER] = refresh_silver(warehouse, tables[BRONZE], rules=rules)
    if through >= Layer.GOLD:
        tables |= refresh_from_silver(warehouse, tables[SILVER], through)
    return tables


def refresh_from_silver(
    warehouse: Warehouse, silver: DataFrame, through: Layer = Layer.STAR
) -> dict[str, DataFrame]:
    """Rebuild, validate and return the gold tables and, if `through` includes it, the star schema."""
    builders = [refresh_gold, refresh_star] if through >= Layer.STAR else [refresh_gold]
    tasks = (partial(builder, warehouse, silver) for builder in builders)
    results = run_concurrently(warehouse.spark, *tasks)
    return {name: df for tables in results for name, df in tables.items()}


def refresh_gold(warehouse: Warehouse, silver: DataFrame) -> dict[str, DataFrame]:
    """Overwrite and return both gold tables, reconciling daily revenue against silver."""
    gold = warehouse.replace_all(gold_tables(silver))
    assert_revenue_matches(gold[DAILY_GOLD], silver)
    return gold


def require_full_refresh(warehouse: Warehouse) -> None:
    """Raise `ValueError` if a stream maintains silver, since streaming state cannot be rewritten."""
    if warehouse.is_streamed(SILVER):
        raise ValueError(f"silver in {warehouse.folder.root} is maintained by a stream")


def compute_table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and total revenue (null if it has no revenue column)."""
    totals = (
        df.agg(
            *named_exprs(
                table_name=literal(name),
                row_count="count(*)",
                revenue=f"sum({REVENUE_COLUMNS.get(name, 'CAST(NULL AS DECIMAL(18, 2))')})",
            )
        )
        for name, df in tables.items()
    )
    return union_all(totals)
