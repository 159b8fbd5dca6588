"""Load landed CSV and JSON Lines files into the bronze table, each file exactly once."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.schema import BRONZE, LINEAGE_SCHEMA, RESCUED, RUN_SCHEMA, SALES_SCHEMA
from tillhouse.session import materialize
from tillhouse.sources.folders import Folder
from tillhouse.sources.landing import read_lines
from tillhouse.sources.lines import FORMATS
from tillhouse.sources.records import (
    MALFORMED,
    find_malformed_records,
    get_source_schema,
    is_inferred,
    parse_records,
    split_records,
    find_unknown_columns,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import MAX_BYTES_PER_BATCH, start_job
from tillhouse.streaming.files import FileFeed, PollingStream, get_audit_table_name


@dataclass(frozen=True)
class IngestJob:
    """Incrementally appends the files under a landing folder to a bronze table.

    Files are identified by relative path: a rewritten file is skipped, while a copy at a new path
    is loaded. Files must be delivered atomically, by a rename. Every discovered file, regardless
    of its name, gets a row in the audit table (see `trail`). No records are validated or dropped
    here. The schema is set when the table is created; later runs read it from the warehouse.

    With inferred columns or `add_new_columns`, no data is lost: values that do not match their
    column's type, or that have no column in the table, are kept as strings in the
    `rescued_values` map.

    Attributes:
        schema: The columns to read from the files; see also `infer_folder_schema`.
        lineage: Add `filesource` and `inserted_timestamp`.
        track_runs: Add `ingest_run` and `landed_timestamp`.
        add_new_columns: Evolve the schema by adding a string column for each new field with values.
        skip_loaded_files: Skip files that the table already references. Use this for a table that
            was populated by another loader, or whose checkpoint was lost.
        keep_malformed: Also append lines that cannot be parsed cleanly to `malformed_records`.
        max_bytes_per_batch: Soft limit; a batch exceeds it by at most the size of its last file.
    """

    landing: str
    warehouse: Warehouse
    table: str = BRONZE
    formats: Sequence[str] = FORMATS
    schema: StructType = field(default_factory=lambda: SALES_SCHEMA)
    lineage: bool = True
    track_runs: bool = False
    add_new_columns: bool = False
    skip_loaded_files: bool = False
    keep_malformed: bool = False
    max_files_per_batch: int = 1_000_000
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH

    def __post_init__(self):
        if self.skip_loaded_files and not self.lineage:
            raise ValueError("skip_loaded_files needs the lineage column filesource")
        landing_folder = Folder(self.warehouse.spark, self.landing)
        if self.warehouse.folder.path("").startswith(landing_folder.path("")):
            raise ValueError("the target must not lie in the landing folder")

    def run(self) -> DataFrame:
        """Load the files that have landed so far, stop, and return the bronze table."""
        self.start(every=None).awaitTermination()
        return self.warehouse.read(self.table)

    def start(self, every: str | None = "1 minute") -> StreamingQuery | PollingStream:
        """Start ingesting, polling for new files at the given interval (only once if None)."""
        self.warehouse.declare(self.table, self._table_schema())
        started_at = datetime.now(timezone.utc).isoformat()
        run_id = self.warehouse.folder.add_note(f"_runs/{self.table}", started_at)
        batch_limits = self.max_files_per_batch, self.max_bytes_per_batch
        feed = FileFeed(
            self.landing, self.warehouse, self.table, self.formats, *batch_limits
        )
        files_df = feed.stream()
        enqueue_files = partial(feed.announce, run_id, self._loaded_files())
        enqueue_files()
        query = start_job(
            files_df, self.warehouse, self.table, partial(self._load, feed), every
        )
        return (
            PollingStream(query, self.warehouse, enqueue_files, every)
            if every
            else query
        )

    def trail(self) -> DataFrame:
        """Return the audit table, with each file's ingest run, status, size and record count."""
        return self.warehouse.read(get_audit_table_name(self.table))

    def _table_schema(self) -> StructType:
        schema = self.warehouse.stored_schema(self.table)
        if schema is None and self.warehouse.exists(self.table):
            schema = self.warehouse.read(self.table).schema
        if schema is None:
            schema = StructType(
                self.schema.fields
                + (LINEAGE_SCHEMA.fields if self.lineage else [])
                + (RUN_SCHEMA.fields if self.track_runs else [])
            )
        should_rescue = self.add_new_columns or any(map(is_inferred, schema))
        return (
            schema.add(RESCUED)
            if should_rescue and RESCUED.name not in schema.names
            else schema
        )

    def _loaded_files(self) -> DataFrame | None:
        if not self.skip_loaded_files:
            return None
        paths_df = (
            self.warehouse.read(self.table)
            .selectExpr("filesource AS file_path")
            .distinct()
        )
        return materialize(paths_df, "loaded-files")

    def _load(self, feed: FileFeed, files_df: DataFrame, batch_id: str) -> None:
        if self.warehouse.has_batch(get_audit_table_name(self.table), batch_id):
            return
        lines_df = read_lines(
            files_df.filter("skipped IS NULL"), self.landing, self.keep_malformed
        )
        if not self.warehouse.has_batch(self.table, batch_id):
            self._append(lines_df, batch_id)
        schema = self._table_schema()
        if "filesource" in schema.names:
            stored_df = self.warehouse.read_batches(self.table, batch_id, schema=schema)
            feed.account(
                files_df, stored_df.selectExpr("filesource AS file_path"), batch_id
            )
        else:
            feed.account(files_df, split_records(lines_df), batch_id)

    def _append(self, lines_df: DataFrame, batch_id: str) -> None:
        schema = self._table_schema()
        if self.add_new_columns:
            schema = StructType(
                schema.fields
                + find_unknown_columns(lines_df, get_source_schema(schema))
            )
            self.warehouse.declare(self.table, schema)
        if self.keep_malformed:
            self.warehouse.append(
                MALFORMED,
                find_malformed_records(lines_df, get_source_schema(schema)),
                batch_id,
            )
        metadata_exprs = {
            "filesource": "file_path",
            "inserted_timestamp": "current_timestamp()",
            "ingest_run": self.warehouse.folder.last_number(f"_runs/{self.table}"),
            "landed_timestamp": "landed_at",
        }
        metadata_columns = {
            column.name: f"CAST({metadata_exprs[column.name]} AS {column.dataType.simpleString()})"
            for column in schema
            if column.name in metadata_exprs
        }
        should_rescue = RESCUED.name in schema.names
        records_df = parse_records(
            lines_df, get_source_schema(schema), should_rescue, **metadata_columns
        )
        self.warehouse.append(self.table, records_df, batch_id)
