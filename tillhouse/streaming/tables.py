"""A merge-on-read table maintained by streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import advance_state

SNAPSHOT_EVERY = 16


@dataclass(frozen=True)
class LiveTable:
    """A table with one current row per value of `keys`, upserted on each micro-batch.

    Parquet does not support in-place updates, and rewriting the table would make a small batch as
    expensive as a full refresh. Each batch therefore appends only its changed rows to
    `<name>_versions`, and the view `name` returns the latest row per key. Every `SNAPSHOT_EVERY`
    batches, a full snapshot is written so that readers can skip earlier versions.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]

    @property
    def versions(self) -> str:
        return f"{self.name}_versions"

    def create(self, schema: StructType) -> None:
        """Create an empty versions table if none exists, and define the view over it."""
        versioned_schema = StructType(
            [*schema.fields, StructField("version", IntegerType())]
        )
        self.warehouse.declare(self.versions, versioned_schema)
        self._publish()

    def has_batch(self, batch_id: str) -> bool:
        """Return whether `batch_id` is the last committed batch, the only one a stream can replay."""
        return self.warehouse.has_batch(
            self.versions, f"{self._last_version()}/{batch_id}"
        )

    def upsert(self, updates_df: DataFrame, batch_id: str) -> None:
        """Atomically upsert the rows of `updates_df`. The write is idempotent per `batch_id`."""
        if self.has_batch(batch_id):
            advance_state(updates_df)
            return
        version = self._last_version() + 1
        versioned_df = updates_df.selectExpr("*", f"{version} AS version")
        is_snapshot = version == _get_snapshot_version(version)
        if is_snapshot:
            versioned_df = self._newest(self._recent().unionByName(versioned_df))
            versioned_df = versioned_df.selectExpr("*", f"{version} AS version")
        self.warehouse.append(self.versions, versioned_df, f"{version}/{batch_id}")
        if is_snapshot:
            self._publish()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._recent())

    def _last_version(self) -> int:
        return self.warehouse.last_batch(self.versions)

    def _recent(self) -> DataFrame:
        last_version = self._last_version()
        if not last_version:
            return self.warehouse.read(self.versions)
        recent_versions = range(
            max(_get_snapshot_version(last_version), 1), last_version + 1
        )
        schema = self.warehouse.stored_schema(self.versions)
        return self.warehouse.read_batches(
            self.versions, *recent_versions, schema=schema
        )

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        ranked_df = versioned_df.selectExpr("*", f"{self._age()} AS age")
        return ranked_df.filter("age = 1").drop("version", "age")

    def _publish(self) -> None:
        view_sql = f"""SELECT * EXCEPT (version, age)
            FROM (
                SELECT *, {self._age()} AS age
                FROM {{source}}
                WHERE version >= {_get_snapshot_version(self._last_version())}
            )
            WHERE age = 1"""
        self.warehouse.define_view(self.name, self.versions, view_sql)

    def _age(self) -> str:
        return f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY version DESC)"


def _get_snapshot_version(version: int) -> int:
    return version - version % SNAPSHOT_EVERY
