"""Incremental warehouse refresh using chained streaming jobs, each reading its upstream table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.audit.reconciliation import assert_revenue_matches
from tillhouse.operators.expectations import Rules
from tillhouse.plans.gold import CUSTOMER_METRICS, DAILY_SALES
from tillhouse.plans.silver import SILVER_RULES
from tillhouse.plans.star import read_star
from tillhouse.schema import BRONZE, DAILY_GOLD, SILVER
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import read_parquet_stream
from tillhouse.streaming.distinct import start_distinct_sales
from tillhouse.streaming.ingest import IngestJob
from tillhouse.streaming.metrics import (
    get_live_metrics_table,
    start_hourly_sales,
    start_metrics,
)
from tillhouse.streaming.quality import SILVER_TOTALS, start_validation
from tillhouse.streaming.star import start_star_load

# Maps each job name to its source table and start function.
JOBS = {
    "silver": (BRONZE, partial(start_validation, table=BRONZE)),
    "daily": (SILVER, partial(start_metrics, metrics=DAILY_SALES)),
    "customers": (SILVER, partial(start_metrics, metrics=CUSTOMER_METRICS)),
    "star": (SILVER, partial(start_star_load, table=SILVER)),
    "hourly": (SILVER, start_hourly_sales),
    "distinct": (SILVER, start_distinct_sales),
}


def start_refresh_job(
    warehouse: Warehouse,
    job_name: str,
    every: str | None = None,
    state_partitions: int | None = None,
    rules: Rules = SILVER_RULES,
) -> StreamingQuery:
    """Start a job from `JOBS` to process rows appended to its source table since its last run.

    `rules` applies only to the "silver" job.
    """
    table, start_fn = JOBS[job_name]
    if warehouse.exists(SILVER) and not warehouse.is_streamed(SILVER):
        raise ValueError(f"{warehouse.folder.root} is maintained by the full refresh")
    if not warehouse.is_streamed(table):
        raise ValueError(f"no stream appends to {table} in {warehouse.folder.root} yet")
    source_path = warehouse.folder.path(table)
    schema = warehouse.stored_schema(table)
    source_df = read_parquet_stream(
        warehouse.spark, source_path, schema, state_partitions
    )
    return start_fn(
        source_df,
        warehouse,
        every=every,
        **({"rules": rules} if job_name == "silver" else {}),
    )


def refresh_incrementally(
    landing: str,
    warehouse: Warehouse,
    state_partitions: int | None = None,
    rules: Rules = SILVER_RULES,
    **ingest_options,
) -> dict[str, DataFrame]:
    """Process newly landed files through every layer and return the nine tables by name.

    Table names, rows and validation checks match `tillhouse.plans.refresh.refresh`, but each layer
    reads only the rows appended upstream, so `rules` applies only to new records. Do not mix full
    and incremental refreshes on the same warehouse.
    """
    if not ingest_options.get("lineage", True):
        raise ValueError("the incremental refresh needs the lineage columns")

    def run_job(name: str) -> None:
        start_refresh_job(
            warehouse, name, state_partitions=state_partitions, rules=rules
        ).awaitTermination()

    bronze_df = IngestJob(landing, warehouse, **ingest_options).run()
    run_job("silver")
    downstream_jobs = (
        partial(run_job, name) for name in ("daily", "customers", "star")
    )
    run_concurrently(warehouse.spark, *downstream_jobs)
    gold_tables = {
        metrics.table: get_live_metrics_table(warehouse, metrics).read()
        for metrics in (DAILY_SALES, CUSTOMER_METRICS)
    }
    assert_revenue_matches(gold_tables[DAILY_GOLD], warehouse.read(SILVER_TOTALS))
    return {
        BRONZE: bronze_df,
        SILVER: warehouse.read(SILVER),
        **gold_tables,
        **read_star(warehouse),
    }
