"""File-level ingestion audits: arrivals, load status, load counts and latency.

`bronze` must include the lineage columns. `arrivals` contains storage event notifications
(`notice_id`, `file_path`, `arrived_at`, `size_bytes`), which may be delivered more than once.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import seconds_between
from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.money import total
from tillhouse.operators.expectations import Rules, passes_rules_sql
from tillhouse.plans.silver import SILVER_RULES

LATENCY_LIMIT_SECONDS = 15 * 60


def summarize_file_loads(bronze: DataFrame) -> DataFrame:
    """Return each file's record count, load count, and load and transaction time ranges."""
    return bronze.groupBy("filesource").agg(
        *named_exprs(
            record_count="count(*)",
            load_count="count(DISTINCT inserted_timestamp)",
            first_inserted="min(inserted_timestamp)",
            last_inserted="max(inserted_timestamp)",
            first_transaction="min(transaction_date)",
            last_transaction="max(transaction_date)",
        )
    )


def compute_file_totals(bronze: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute record count and revenue, grouped by file and any `extra_keys` columns."""
    return bronze.groupBy("filesource", *extra_keys).agg(
        *named_exprs(record_count="count(*)", revenue="sum(total_amount)")
    )


def flag_new_files(bronze_before: DataFrame, bronze_after: DataFrame) -> DataFrame:
    """Return file totals after a run, setting `is_new` for files absent from `bronze_before`."""
    existing_files = bronze_before.selectExpr(
        "filesource", "false AS is_new"
    ).distinct()
    return (
        compute_file_totals(bronze_after)
        .join(existing_files, "filesource", "left")
        .selectExpr(
            "filesource", "coalesce(is_new, true) AS is_new", "record_count", "revenue"
        )
    )


def compute_file_lineage(bronze: DataFrame, rules: Rules = SILVER_RULES) -> DataFrame:
    """Compute the count and revenue of records that pass and fail silver validation, per file."""
    is_valid = passes_rules_sql(rules)
    is_rejected = f"({passes_rules_sql(rules)}) IS NOT TRUE"
    return bronze.groupBy("filesource").agg(
        *named_exprs(
            received="count(*)",
            kept=f"count_if({is_valid})",
            dropped=f"count_if({is_rejected})",
            kept_revenue=total("total_amount", is_valid),
            dropped_revenue=total("total_amount", is_rejected),
        )
    )


def compute_load_latency(
    bronze: DataFrame, arrivals: DataFrame, limit_seconds: int = LATENCY_LIMIT_SECONDS
) -> DataFrame:
    """Compute each loaded file's latency from its first notification to its first load."""
    first_loads = bronze.groupBy("filesource").agg(
        *named_exprs(inserted_at="min(inserted_timestamp)")
    )
    first_arrivals = _get_first_arrivals(arrivals).withColumnRenamed(
        "file_path", "filesource"
    )
    latency_expr = seconds_between("arrived_at", "inserted_at")
    return first_loads.join(first_arrivals, "filesource", "left").select(
        "filesource",
        "arrived_at",
        "inserted_at",
        *named_exprs(
            latency_seconds=f"double({latency_expr})",
            within_limit=f"{latency_expr} < {limit_seconds}",
        ),
    )


def compute_landing_latency(bronze: DataFrame) -> DataFrame:
    """Compute each file's record count and landing-to-bronze latency in seconds.

    Requires data ingested with `track_runs`.
    """
    latency_expr = (
        "(unix_micros(inserted_timestamp) - unix_micros(landed_timestamp)) / 1e6"
    )
    return bronze.groupBy("filesource").agg(
        *named_exprs(record_count="count(*)", latency_seconds=f"max({latency_expr})")
    )


def compute_load_status(bronze: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Report whether each file in `arrivals` or `bronze` was processed exactly once."""
    notifications = arrivals.groupBy("file_path").agg(
        *named_exprs(
            notice_count="count(DISTINCT notice_id)", is_empty="every(size_bytes <=> 0)"
        )
    )
    loads = summarize_file_loads(bronze).selectExpr(
        "filesource AS file_path", "load_count", "record_count"
    )
    count_columns = ["notice_count", "load_count", "record_count"]
    status_expr = """CASE
        WHEN load_count = 0 THEN if(is_empty, 'empty', 'missed')
        WHEN load_count > 1 THEN 'reloaded'
        WHEN notice_count = 0 THEN 'unannounced'
        WHEN notice_count > 1 THEN 'rewritten'
        ELSE 'ok'
    END"""
    return (
        notifications.join(loads, "file_path", "full")
        .fillna(0, count_columns)
        .select("file_path", *count_columns, *named_exprs(status=status_expr))
    )


def find_arrival_gaps(arrivals: DataFrame) -> DataFrame:
    """Return one row per gap of consecutive clock hours with no new file arrivals."""
    hour_expr = "CAST(date(arrived_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(arrived_at))"
    # The unpartitioned window only sorts distinct hours, fewer than 9,000 rows per year.
    return (
        _get_first_arrivals(arrivals)
        .select(named_exprs(hour=hour_expr))
        .distinct()
        .select(
            named_exprs(
                gap_start="lag(hour) OVER (ORDER BY hour) + INTERVAL 1 HOUR",
                gap_end="hour",
            )
        )
        .select(
            "*", *named_exprs(missing_hours="(gap_end - gap_start) div INTERVAL 1 HOUR")
        )
        .filter("missing_hours > 0")
    )


def _get_first_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("file_path").agg(*named_exprs(arrived_at="min(arrived_at)"))
