"""Stateful deduplication of streaming DataFrames."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.keys import fingerprint
from tillhouse.schema import SALES_COLUMNS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import advance_state, start_job

DISTINCT_SALES = "sales_distinct"

# Bytes of input that a task buffers at a time for local deduplication and sorting.
RUN_BYTES = 16 << 20


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from `stream`, keeping 32 bytes of state per distinct row.

    Spark shuffles all copies of a row to one task without a map-side combine, so each Arrow batch
    is deduplicated first.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return (
        stream.mapInArrow(deduplicate_batches, stream.schema.toNullable())
        .withColumn("row_digest", fingerprint(stream.columns))
        .dropDuplicates(["row_digest"])
        .drop("row_digest")
    )


def first_values(
    stream: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Emit each distinct non-null string in `columns` once per column and group of `keys`.

    Output rows contain the `keys`, the column index as `counter` and the value as `counted`. They
    are small enough to use directly as state keys. Unlike hashes, they can reach the state store
    in sorted runs, which makes lookups and writes much faster than with randomly ordered keys.
    """
    value_columns = {f"counted_{index}": column for index, column in enumerate(columns)}
    schema = stream.selectExpr(
        *keys, "0 AS counter", "'' AS counted"
    ).schema.toNullable()

    def deduplicate_and_sort(batches):
        for chunk in buffer_batches(batches):
            for index, value_col in enumerate(value_columns):
                values = chunk.group_by(
                    [*keys, value_col], use_threads=False
                ).aggregate([])
                values = values.filter(values[value_col].is_valid())
                values = values.sort_by(
                    [(name, "ascending") for name in (*keys, value_col)]
                )
                column_indices = pa.repeat(pa.scalar(index, pa.int32()), len(values))
                arrays = [
                    *(values[key] for key in keys),
                    column_indices,
                    values[value_col],
                ]
                yield from pa.table(arrays, schema.names).to_batches()

    def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= RUN_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    return (
        stream.select(*keys, *named_exprs(**value_columns))
        .mapInArrow(deduplicate_and_sort, schema)
        .dropDuplicates()
    )


def start_distinct_sales(
    silver: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate sales records across all source files and append them to `sales_distinct`."""
    distinct_df = deduplicate_stream(silver.selectExpr(*SALES_COLUMNS))
    warehouse.declare(DISTINCT_SALES, distinct_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if warehouse.has_batch(DISTINCT_SALES, batch_id):
            advance_state(batch_df)
        warehouse.append(DISTINCT_SALES, batch_df, batch_id)

    return start_job(distinct_df, warehouse, DISTINCT_SALES, write_batch, every)
