"""Named Parquet tables stored under one root folder and registered in the Spark catalog."""

import hashlib
import json
import re
import threading
import time
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.expressions import quote_identifier, literal
from tillhouse.schema import TABLE_COMMENTS
from tillhouse.session import run_concurrently, scratch_folder
from tillhouse.sources.folders import Folder

# Metadata file for a replaced table: its schema and partition column, which the Parquet files lack.
_LAYOUT = "_layout.json"
_PARTITION_GLOB = "[^_.]*=*"

_rename_lock = threading.Lock()


class Warehouse:
    """A job's output tables. Table `name` is stored in `root/name` and queried as `database.name`.

    All state is stored in the root folder. Tables missing from a session's catalog are registered
    on first use. Only one job may write to a table at a time.

    Data is never overwritten in place. Writes are staged in `_drafts` and committed by a rename,
    and the replaced data is archived in `_retired`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        comments: Mapping[str, str] = TABLE_COMMENTS,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.comments = comments
        location = self.folder.root
        self.database = (
            database or f"sales_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} "
            f"LOCATION {literal(location)}"
        )
        if database:
            db_location = unquote(
                spark.catalog.getDatabase(quote_identifier(database)).locationUri
            )
            if db_location != location:
                raise ValueError(
                    f"the database {database} belongs to {db_location}, not {location}"
                )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        _validate_table_name(name)
        return f"{quote_identifier(self.database)}.{quote_identifier(name)}"

    def exists(self, name: str) -> bool:
        self._finish_pending()
        return self.folder.exists(name) or self.folder.exists(f"_views/{name}")

    def has_partitions(self, name: str) -> bool:
        """Return whether the table exists, is partitioned and has rows."""
        return self.exists(name) and bool(self.folder.entries(name, _PARTITION_GLOB))

    def is_streamed(self, name: str) -> bool:
        """Return whether a stream has declared the table as an append sink."""
        return self.stored_schema(name) is not None

    def comment(self, name: str) -> str | None:
        """Return the catalog description of a table that this session has already used."""
        return self.spark.catalog.getTable(self.qualified(name)).description

    def read(self, name: str) -> DataFrame:
        """Return the current contents of a table or view."""
        qualified_name = self.qualified(name)
        self._finish_pending()
        if view_definition := self.folder.last_note(f"_views/{name}"):
            source, query = json.loads(view_definition)
            self.read(source)
            comment = literal(self.comments.get(name, ""))
            query = query.replace("{source}", self.qualified(source))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {qualified_name} COMMENT {comment} AS {query}"
            )
        elif self.spark.catalog.tableExists(qualified_name):
            self._refresh(name)
        else:
            self._register(name, self.stored_schema(name))
        return self.spark.table(qualified_name)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the stored table."""
        return self.replace_all({name: df}, partition_by)[name]

    def replace_all(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> dict[str, DataFrame]:
        """Atomically replace all `tables`. The new data may be derived from the existing data.

        Tables that contain the `partition_by` column are partitioned by it.
        """
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        write_tasks = (
            partial(
                self._write_draft,
                name,
                df,
                f"{staging_dir}/tables/{name}",
                partition_by,
            )
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *write_tasks)
        self._commit(staging_dir)
        return {name: self.spark.table(self.qualified(name)) for name in tables}

    def append(self, name: str, df: DataFrame, batch_id: str | None = None) -> None:
        """Atomically append `df` as the subfolder `batch_id`, unless that batch already exists."""
        batch_id = batch_id or uuid.uuid4().hex
        if self.has_batch(name, batch_id):
            return
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        if self.exists(name):
            if self._layout(name).get("partition_by"):
                raise ValueError(f"{name} is partitioned; change it with update")
            batch_dir, _, subpath = batch_id.partition("/")
            self._write(df, f"{staging_dir}/{subpath}")
            self.folder.publish(staging_dir, f"{name}/{batch_dir}")
        else:
            self._write(df, f"{staging_dir}/{batch_id}")
            self.folder.publish(staging_dir, name)
            self._register(name, df.schema)

    def append_all(
        self, tables: Mapping[str, DataFrame], batch_id: str | None = None
    ) -> None:
        """Append to several tables concurrently."""
        append_tasks = (
            partial(self.append, name, df, batch_id) for name, df in tables.items()
        )
        run_concurrently(self.spark, *append_tasks)

    def has_batch(self, name: str, batch_id: str) -> bool:
        return self.folder.exists(f"{name}/{batch_id}")

    def last_batch(self, name: str) -> int:
        """Return the latest batch number, or 0 if none. Assumes batches are numbered from 1."""
        return self.folder.last_number(name)

    def read_batches(
        self, name: str, *batch_ids: str | int, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given batches without listing the rest of the table's files."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        paths = (self.folder.path(f"{name}/{batch_id}") for batch_id in batch_ids)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def update(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Atomically rewrite the table by applying `transform`, and return the stored table.

        For a partitioned table, only the partitions present in the result are replaced.
        """
        updated_df = transform(self.read(name))
        partition_by = self._layout(name).get("partition_by")
        if not partition_by:
            return self.replace(name, updated_df)
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        self._write_draft(
            name, updated_df, f"{staging_dir}/partitions/{name}", partition_by
        )
        self._commit(staging_dir)
        return self.read(name)

    def define_view(self, name: str, source: str, query: str) -> None:
        """Create or replace a view. `query` refers to its single source table as `{source}`."""
        definition = json.dumps([source, query])
        has_changed = self.folder.last_note(f"_views/{name}") != definition
        if has_changed:
            self.folder.add_note(f"_views/{name}", definition)
        if has_changed or not self.spark.catalog.tableExists(self.qualified(name)):
            self.read(name)

    def declare(self, name: str, schema: StructType) -> None:
        """Create an append-only table or evolve its schema. New columns are null in older rows."""
        if self.stored_schema(name) != schema:
            self.folder.add_note(f"_schemas/{name}", schema.json())
        self.folder.make(name)
        qualified_name = self.qualified(name)
        if not self.spark.catalog.tableExists(qualified_name):
            self._register(name, schema)
            return
        existing_columns = self.spark.table(qualified_name).columns
        new_columns_ddl = ", ".join(
            f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schema
            if field.name not in existing_columns
        )
        if new_columns_ddl:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} ADD COLUMNS ({new_columns_ddl})"
            )

    def stored_schema(self, name: str) -> StructType | None:
        """Return the table's most recently declared schema, if any."""
        schema_json = self.folder.last_note(f"_schemas/{name}")
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def _write(
        self, df: DataFrame, folder: str, partition_by: str | None = None
    ) -> None:
        """Write Parquet, using zstd unless a codec is set: Snappy cannot compress UUID strings."""
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        df.write.parquet(
            self.folder.path(folder), partitionBy=partition_by, compression=codec
        )

    def _write_draft(
        self, name: str, df: DataFrame, staging_dir: str, partition_by: str | None
    ) -> None:
        _validate_table_name(name)
        partition_by = partition_by if partition_by in df.columns else None
        self._write(df, staging_dir, partition_by)
        layout = {"schema": df.schema.jsonValue(), "partition_by": partition_by}
        self.folder.write(f"{staging_dir}/{_LAYOUT}", json.dumps(layout).encode())

    def _commit(self, staging_dir: str) -> None:
        """Commit with one rename. If the job then stops, the next reader applies the changes."""
        self.folder.move_once(
            staging_dir, f"_pending/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        )
        self._finish_pending()

    def _finish_pending(self) -> None:
        with _rename_lock:
            for commit_id in self.folder.entries("_pending"):
                for scope in self.folder.entries(f"_pending/{commit_id}"):
                    pending_dir = f"_pending/{commit_id}/{scope}"
                    for name in self.folder.entries(pending_dir):
                        self._swap_in(
                            name,
                            pending_dir,
                            f"_retired/{commit_id}",
                            scope == "partitions",
                        )
                self.folder.move_once(f"_pending/{commit_id}", f"_drafts/{commit_id}")

    def _swap_in(
        self, name: str, pending_dir: str, archive_dir: str, by_partition: bool
    ) -> None:
        paths = [name]
        if by_partition:
            partitions = self.folder.entries(f"{pending_dir}/{name}", _PARTITION_GLOB)
            paths = [f"{name}/{partition}" for partition in partitions]
        for path in paths:
            self.folder.move_once(path, f"{archive_dir}/{path}")
            self.folder.move_once(f"{pending_dir}/{path}", path)
        self._register_anew(name)

    def _refresh(self, name: str) -> None:
        """Sync the catalog with the files, partitions and columns written by other jobs."""
        qualified_name = self.qualified(name)
        layout = self._layout(name)
        self.spark.catalog.refreshTable(qualified_name)
        schema = self.stored_schema(name)
        if schema is None and layout:
            schema = StructType.fromJson(layout["schema"])
        if schema and set(schema.names) != set(
            self.spark.table(qualified_name).columns
        ):
            self._register_anew(name)
        elif layout.get("partition_by"):
            self.spark.catalog.recoverPartitions(qualified_name)

    def _register_anew(self, name: str) -> None:
        # The table is external, so dropping it from the catalog does not delete its files.
        if self.spark.catalog.tableExists(self.qualified(name)):
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self._register(name, self.stored_schema(name))

    def _layout(self, name: str) -> dict:
        path = f"{name}/{_LAYOUT}"
        return json.loads(self.folder.read(path)) if self.folder.exists(path) else {}

    def _register(self, name: str, schema: StructType | None) -> None:
        if not self.folder.exists(name):
            raise LookupError(f"no table {name} in {self.folder.root}")
        qualified_name = self.qualified(name)
        path = self.folder.path(name)
        layout = self._layout(name)
        if schema is None and layout:
            schema = StructType.fromJson(layout["schema"])
        comment = self.comments.get(name)
        if not layout.get("partition_by"):
            self.spark.catalog.createTable(
                qualified_name,
                path,
                "parquet",
                schema,
                comment,
                recursiveFileLookup="true",
            )
            return
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"PARTITIONED BY ({quote_identifier(layout['partition_by'])}) LOCATION {literal(path)}"
            + (f" COMMENT {literal(comment)}" if comment else "")
        )
        self.spark.catalog.recoverPartitions(qualified_name)


def _validate_table_name(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z]\w*", name):
        raise ValueError(f"{name!r} cannot name a table")
