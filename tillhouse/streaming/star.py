"""Streaming load of the star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.audit.reconciliation import require_fact_preserved
from tillhouse.operators.joins import is_broadcastable
from tillhouse.plans.star import (
    DIMENSION_KEYS,
    build_dimensions,
    facts,
    require_sound_keys,
)
from tillhouse.schema import DIM_CUSTOMER, DIM_LOCATION, FACT
from tillhouse.session import cached, run_concurrently, materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import (
    read_source_files,
    select_source_files,
    start_job,
)


def start_star_load(
    silver: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    table: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each micro-batch's new dimension members, then its fact rows.

    Keys match those of a full refresh, so only key columns are read from stored dimensions. Each
    scan is filtered to the batch's keys unless they are too large to broadcast, in which case the
    semi join would shuffle more data than it saves. The job fails with `ValidationError` if the
    stored fact rows differ from the batch or a foreign key does not match exactly one dimension row.

    If `silver` streams all rows of a warehouse table, pass its name as `table`. Each step then reads
    only the columns it needs from the batch's source files, which avoids caching the batch.
    """
    for name, df in (build_dimensions(silver) | {FACT: facts(silver)}).items():
        warehouse.declare(name, df.schema)

    def append_new_members(
        name: str, members_df: DataFrame, batch_id: str, filter_keys: bool
    ) -> DataFrame:
        """Append new members and return the dimension, limited to the batch's keys if `filter_keys`."""
        join_key = DIMENSION_KEYS[name]

        def read_dimension() -> DataFrame:
            dim_df = warehouse.read(name)
            return (
                dim_df.join(members_df.select(join_key), join_key, "left_semi")
                if filter_keys
                else dim_df
            )

        warehouse.append(
            name, members_df.join(read_dimension(), join_key, "left_anti"), batch_id
        )
        return read_dimension()

    def load_dimensions(batch_df: DataFrame, batch_id: str) -> dict[str, DataFrame]:
        dimensions = build_dimensions(batch_df)
        tasks = (partial(materialize, df, name) for name, df in dimensions.items())
        members = dict(zip(dimensions, run_concurrently(warehouse.spark, *tasks)))
        can_filter = {
            name: is_broadcastable(members[name].select(key))
            for name, key in DIMENSION_KEYS.items()
        }
        # Filter locations only if customers are filtered too: the key check needs each customer's location.
        can_filter[DIM_LOCATION] &= can_filter[DIM_CUSTOMER]
        tasks = (
            partial(append_new_members, name, members[name], batch_id, can_filter[name])
            for name in members
        )
        return dict(zip(members, run_concurrently(warehouse.spark, *tasks)))

    def load_and_validate(batch_df: DataFrame, batch_id: str) -> None:
        star_tables = load_dimensions(batch_df, batch_id)
        warehouse.append(FACT, facts(batch_df), batch_id)
        star_tables[FACT] = warehouse.read_batches(
            FACT, batch_id, schema=warehouse.stored_schema(FACT)
        )
        run_concurrently(
            warehouse.spark,
            partial(require_sound_keys, star_tables),
            partial(require_fact_preserved, star_tables[FACT], batch_df),
        )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if table:
            load_and_validate(
                read_source_files(
                    warehouse.spark, batch_df, warehouse.stored_schema(table)
                ),
                batch_id,
            )
        else:
            with cached(batch_df):
                load_and_validate(batch_df, batch_id)

    return start_job(
        select_source_files(silver) if table else silver,
        warehouse,
        FACT,
        write_batch,
        every,
    )
