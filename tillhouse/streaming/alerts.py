"""Latency alerts for files that are not loaded into bronze soon enough after their arrival notice.

Arrival notices and load events come from separate streams with no ordering guarantee. Each notice
therefore remains an open alert until a matching load event is received, however late that is.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.audit.files import LATENCY_LIMIT_SECONDS
from tillhouse.functions.dates import seconds_between
from tillhouse.functions.expressions import named_exprs
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import start_job
from tillhouse.streaming.tables import LiveTable

LOAD_SPANS = "file_load_spans"
NOTICE_COLUMNS = ("notice_id", "file_path", "arrived_at")

_ALERT_COLUMNS = (
    "notice_id bigint, file_path string, arrived_at timestamp_ntz, is_open boolean"
)
_LATENCY_INTERVAL = f"INTERVAL {LATENCY_LIMIT_SECONDS} SECONDS"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def get_open_alerts(warehouse: Warehouse, as_of: datetime | None = None) -> DataFrame:
    """Return notices with no matching load, optionally limited to those due by `as_of`."""
    open_df = _get_alerts_table(warehouse).read().filter("is_open")
    alerts_df = open_df.select(
        *NOTICE_COLUMNS, *named_exprs(due_at=f"arrived_at + {_LATENCY_INTERVAL}")
    )
    return (
        alerts_df.filter(f"due_at <= TIMESTAMP_NTZ '{as_of}'") if as_of else alerts_df
    )


def start_latency_alerts(
    arrivals: DataFrame,
    bronze: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start the stream that maintains the alerts returned by `get_open_alerts`.

    A load matches a notice for the same file if the two are less than 15 minutes apart. Notices
    for empty files are ignored.
    """
    alerts_table = _get_alerts_table(warehouse)
    alerts_table.create(StructType.fromDDL(_ALERT_COLUMNS))
    notices_df = arrivals.filter("NOT size_bytes <=> 0").select(*NOTICE_COLUMNS)
    loads_df = bronze.select(
        named_exprs(
            file_path="filesource",
            loaded_at="CAST(inserted_timestamp AS TIMESTAMP_NTZ)",
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        warehouse.append(
            LOAD_SPANS,
            _aggregate_load_spans(batch_df.filter("loaded_at IS NOT NULL")),
            batch_id,
        )
        if alerts_table.has_batch(batch_id):
            return
        new_notices_df = batch_df.filter("loaded_at IS NULL").selectExpr(
            *NOTICE_COLUMNS, "false AS is_open"
        )
        pending_df = alerts_table.read().filter("is_open").unionByName(new_notices_df)
        # Open alerts were already checked against all earlier loads, so only read the load
        # history for the dates around the new notices.
        nearby_days_sql = (
            "explode(sequence(date(arrived_at) - 1, date(arrived_at) + 1))"
        )
        days = [
            day
            for (day,) in new_notices_df.selectExpr(nearby_days_sql)
            .distinct()
            .collect()
        ]
        history_df = warehouse.read(LOAD_SPANS).filter(F.col("day").isin(days))
        spans_df = history_df.union(
            warehouse.read_batches(LOAD_SPANS, batch_id, schema=history_df.schema)
        )
        alerts_table.upsert(_find_alert_changes(pending_df, spans_df), batch_id)

    events_df = notices_df.unionByName(loads_df, allowMissingColumns=True)
    return start_job(events_df, warehouse, alerts_table.name, write_batch, every)


def _get_alerts_table(warehouse: Warehouse) -> LiveTable:
    return LiveTable(warehouse, "latency_alerts", ["notice_id"])


def _time_bucket_sql(timestamp_col: str) -> str:
    return f"bigint(floor({seconds_between(_EPOCH, timestamp_col)} / {LATENCY_LIMIT_SECONDS}))"


def _aggregate_load_spans(loads_df: DataFrame) -> DataFrame:
    """Return each file's first and last load time per 15-minute bucket.

    Loads in between cannot match any additional notice. Rows are sorted by `day` so that scans
    can skip the days they do not need.
    """
    return (
        loads_df.groupBy(
            "file_path",
            *named_exprs(day="date(loaded_at)", slot=_time_bucket_sql("loaded_at")),
        )
        .agg(*named_exprs(first_load="min(loaded_at)", last_load="max(loaded_at)"))
        .sortWithinPartitions("day")
    )


def _find_alert_changes(pending_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return the pending notices whose alert should be opened or closed."""
    arrival_bucket = _time_bucket_sql("arrived_at")
    match_condition = f"last_load > arrived_at - {_LATENCY_INTERVAL} AND first_load < arrived_at + {_LATENCY_INTERVAL}"
    return (
        pending_df.distinct()
        .selectExpr(
            "*",
            f"explode(sequence({arrival_bucket} - 1, {arrival_bucket} + 1)) AS slot",
        )
        .join(spans_df, ["file_path", "slot"], "left")
        .groupBy(*NOTICE_COLUMNS)
        .agg(
            *named_exprs(
                was_open="any(is_open)", unserved=f"count_if({match_condition}) = 0"
            )
        )
        .filter("was_open <> unserved")
        .selectExpr(*NOTICE_COLUMNS, "unserved AS is_open")
    )
