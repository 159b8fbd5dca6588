"""Streaming file discovery for a landing folder, with an audit table of each file's status.

New files are appended to a queue table, which Spark reads as a stream. The queue also records every
file seen so far, so new paths are found with a join and no single process has to hold them all.
"""

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.expressions import literal, named_exprs
from tillhouse.operators.ranking import weight_before
from tillhouse.session import materialize, build_stream_session, temporary_tables
from tillhouse.sources.landing import FILE_COLUMNS, file_exists, list_files
from tillhouse.sources.lines import has_format
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import KEEP_ALL_FILE_NAMES

# `skipped` holds the reason for skipping a file, or null if it should be read.
_QUEUE_COLUMNS = f"{FILE_COLUMNS}, ingest_run int, skipped string"
_AUDIT_COLUMNS = (
    "file_path string, ingest_run int, status string, size_bytes long, record_count long, "
    "processed_at timestamp"
)


def get_queue_table_name(table: str) -> str:
    """Return the name of the table that queues input files for `table`."""
    return f"{table}_queue"


def get_audit_table_name(table: str) -> str:
    """Return the name of the audit table that records every file discovered for `table`."""
    return f"{table}_files"


def has_unread_files(warehouse: Warehouse, table: str) -> bool:
    """Return whether any queued file has no audit record yet, e.g. after an interrupted ingest."""
    if not warehouse.exists(get_audit_table_name(table)):
        return False
    return (
        warehouse.read(get_queue_table_name(table)).count()
        > warehouse.read(get_audit_table_name(table)).count()
    )


@dataclass(frozen=True)
class FileFeed:
    """Discovers, queues and audits the files in one landing folder for one target table."""

    landing: str
    warehouse: Warehouse
    table: str
    formats: Sequence[str]
    max_files_per_batch: int
    max_bytes_per_batch: int

    def stream(self) -> DataFrame:
        """Stream the queued files, one batch per trigger."""
        schema = StructType.fromDDL(_QUEUE_COLUMNS)
        queue_table = get_queue_table_name(self.table)
        self.warehouse.declare(queue_table, schema)
        self.warehouse.declare(
            get_audit_table_name(self.table), StructType.fromDDL(_AUDIT_COLUMNS)
        )
        reader = build_stream_session(self.warehouse.spark).readStream.schema(schema)
        reader.options(**KEEP_ALL_FILE_NAMES, maxFilesPerTrigger=1)
        return reader.parquet(
            self.warehouse.folder.path(queue_table), recursiveFileLookup=True
        )

    def announce(self, run_id: int, loaded_files_df: DataFrame | None = None) -> None:
        """Enqueue newly discovered files, marking those in `loaded_files_df` as skipped.

        A file that was ignored because of its format is enqueued again once that format is enabled.
        """
        with temporary_tables(self.warehouse.spark):
            self._enqueue(
                materialize(self._new_files(run_id, loaded_files_df), "new-files")
            )

    def account(
        self, files_df: DataFrame, records_df: DataFrame, batch_id: str
    ) -> None:
        """Append a batch of files to the audit table. `records_df` has a `file_path` per record.

        The status is 'ignored', 'already_loaded', 'empty', 'no_records', 'loaded' or, for a file
        that was removed before it could be read, 'missing'.
        """
        counts_df = files_df.join(
            records_df.groupBy("file_path").count(), "file_path", "left"
        )
        path_to_check = F.expr("if(skipped IS NULL AND count IS NULL, file_path, NULL)")
        is_present = file_exists(files_df.sparkSession, self.landing, path_to_check)
        status_sql = """CASE
            WHEN skipped IS NOT NULL THEN skipped
            WHEN count > 0 THEN 'loaded'
            WHEN size_bytes = 0 THEN 'empty'
            WHEN present THEN 'no_records'
            ELSE 'missing'
        END"""
        audit_df = counts_df.withColumn("present", is_present).select(
            "file_path",
            "ingest_run",
            *named_exprs(status=status_sql),
            "size_bytes",
            *named_exprs(
                record_count="coalesce(count, 0)", processed_at="current_timestamp()"
            ),
        )
        self.warehouse.append(get_audit_table_name(self.table), audit_df, batch_id)

    def _new_files(self, run_id: int, loaded_files_df: DataFrame | None) -> DataFrame:
        queue_table = get_queue_table_name(self.table)
        matches_format = has_format(self.formats)
        files_df = list_files(self.warehouse.spark, self.landing)
        seen_df = self.warehouse.read(queue_table).selectExpr(
            "file_path AS seen_path", "skipped"
        )
        is_seen = f"file_path = seen_path AND NOT (skipped <=> 'ignored' AND {matches_format})"
        files_df = files_df.join(seen_df, F.expr(is_seen), "left_anti")
        skip_reason = "NULL"
        if loaded_files_df is not None:
            reasons_df = loaded_files_df.selectExpr(
                "file_path", "'already_loaded' AS reason"
            )
            files_df = files_df.join(reasons_df, "file_path", "left")
            skip_reason = "reason"
        queue_exprs = named_exprs(
            ingest_run=str(run_id),
            skipped=f"if({matches_format}, {skip_reason}, 'ignored')",
        )
        return files_df.select("*", *queue_exprs).drop("reason")

    def _enqueue(self, files_df: DataFrame) -> None:
        # Give each file a minimum weight so that the byte limit also caps the files per batch.
        weight_sql = f"greatest(size_bytes, {-(-self.max_bytes_per_batch // self.max_files_per_batch)})"
        total_weight = files_df.selectExpr(f"sum({weight_sql})").first()[0]
        if not total_weight:
            return
        if total_weight <= self.max_bytes_per_batch:
            batched_df = files_df.coalesce(1)
        else:
            cumulative_df = weight_before(
                files_df, ["landed_at", "file_path"], weight_sql
            )
            batch_index = F.expr(f"int(weight_before div {self.max_bytes_per_batch})")
            batched_df = cumulative_df.repartitionById(
                total_weight // self.max_bytes_per_batch + 1, batch_index
            )
        self.warehouse.append(
            get_queue_table_name(self.table), batched_df.select(files_df.columns)
        )


class PollingStream:
    """Wraps a running file stream and polls for new files. Use it like a `StreamingQuery`."""

    def __init__(
        self,
        query: StreamingQuery,
        warehouse: Warehouse,
        enqueue_files: Callable[[], None],
        every: str,
    ):
        self.query = query
        self._announce = enqueue_files
        self._announcing = threading.Lock()
        interval = warehouse.spark.sql(f"SELECT INTERVAL {literal(every)}").first()[0]
        executor = ThreadPoolExecutor(1)
        self._watching = executor.submit(
            self._watch, max(interval.total_seconds(), 0.01)
        )
        executor.shutdown(wait=False)

    def processAllAvailable(self) -> None:
        """Block until every file that has landed so far is loaded."""
        self._look()
        self.query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Wait until the stream is stopped, or raise the error that terminated it."""
        try:
            self._watching.result()
        finally:
            self.query.stop()

    def stop(self) -> None:
        self.query.stop()
        self._watching.result()

    def _look(self) -> None:
        with self._announcing:
            self._announce()

    def _watch(self, interval_seconds: float) -> None:
        try:
            while not self.query.awaitTermination(interval_seconds):
                self._look()
        finally:
            self.query.stop()
