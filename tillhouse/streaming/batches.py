"""Helpers for starting and stopping streams that write micro-batches to a warehouse."""

import re
import time
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import build_stream_session, temporary_tables
from tillhouse.sources.warehouse import Warehouse

# By default Spark skips files a week older than the newest one and stops tracking them as seen.
KEEP_ALL_FILE_NAMES = {"maxFileAge": "36500d"}

MAX_BYTES_PER_BATCH = 256 << 30


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    state_partitions: int | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive under `folder`, such as an append-only table's files."""
    reader = build_stream_session(spark, state_partitions).readStream.schema(schema)
    reader.options(**KEEP_ALL_FILE_NAMES, maxBytesPerTrigger=max_bytes_per_batch)
    return reader.parquet(folder, recursiveFileLookup=True)


def select_source_files(stream: DataFrame) -> DataFrame:
    """Select the source file path of each row in a Parquet stream, for `read_source_files`."""
    return stream.select("_metadata.file_path")


def read_source_files(
    spark: SparkSession, files_df: DataFrame, schema: StructType
) -> DataFrame:
    """Read the files listed in a micro-batch from `select_source_files`.

    A micro-batch DataFrame decodes every column on each use. Reading its files directly allows
    column pruning.
    """
    # Safe to collect: the batch size, and therefore the number of files, is bounded.
    uris = files_df.distinct().collect()
    paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for (uri,) in uris)
    return spark.read.schema(schema).parquet(*paths)


def start_job(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch(df, batch_id)` for each micro-batch, resuming from the job's checkpoint.

    Batch IDs sort chronologically and stay the same when a batch is replayed after a restart. If
    `every` is a trigger interval such as "1 minute", the job keeps running. Otherwise it processes
    the input available at startup and stops. Temporary tables materialized by `write_batch` are
    released after each batch.
    """
    # Batch numbers restart when the checkpoint is deleted; the stream ID keeps batch IDs unique.
    stream_id_path = f"_progress/{job_name}/identity"
    if not warehouse.folder.last_note(stream_id_path):
        warehouse.folder.add_note(stream_id_path, str(time.time_ns() // 1_000_000))
    stream_id = warehouse.folder.last_note(stream_id_path)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with temporary_tables(warehouse.spark):
            write_batch(batch_df, f"{stream_id}-{batch_number:09d}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.folder.path(f"_progress/{job_name}"))
        .trigger(**trigger)
        .start()
    )


def drain(query: StreamingQuery) -> None:
    """Process all available input, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def advance_state(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch whose output is already stored, so that Spark commits its state."""
    batch_df.write.format("noop").mode("append").save()
