"""Tests that streaming jobs match batch results regardless of batch boundaries or failures."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    make_df,
    make_edge_case_sales,
    make_edge_case_tables,
    make_sale,
)
from tests.comparison import assert_rows, assert_tables_equal
from tests.failures import stop_at
from tests.shuffles import formatted_plan
from tillhouse.plans.gold import CUSTOMER_METRICS, DAILY_SALES
from tillhouse.plans.silver import get_rejected_sales, valid_sales
from tillhouse.plans.star import build_dimensions, facts, read_star, require_sound_keys
from tillhouse.schema import DIM_CUSTOMER, FACT, QUARANTINE, SALES_COLUMNS, SILVER
from tillhouse.streaming import distinct, star, tables
from tillhouse.streaming.alerts import (
    LOAD_SPANS,
    NOTICE_COLUMNS,
    get_open_alerts,
    start_latency_alerts,
)
from tillhouse.streaming.batches import read_parquet_stream
from tillhouse.streaming.distinct import (
    DISTINCT_SALES,
    first_values,
    start_distinct_sales,
)
from tillhouse.streaming.metrics import (
    get_hourly_sales_table,
    get_live_metrics_table,
    start_hourly_sales,
    start_metrics,
)
from tillhouse.streaming.quality import get_daily_quality_table, start_validation
from tillhouse.streaming.refresh import start_refresh_job
from tillhouse.streaming.star import start_star_load

RECORDS = make_edge_case_sales(random.Random(7), 300)


class StreamHarness:
    """A source directory for test rows and the Parquet stream that reads from it."""

    def __init__(self, spark, source_dir, table="sales_raw"):
        source_dir.mkdir()
        self.folder, self.table = source_dir, table
        schema = make_df(spark, [], table).schema
        self.stream = read_parquet_stream(
            spark, str(source_dir), schema, state_partitions=2
        )

    def send(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{file_index}.parquet"
        )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path / "sales")


def run_with_injected_failure(feed, start_query, table):
    """Stream `RECORDS` in three batches, failing the job after it writes the second to `table`."""
    feed.send(RECORDS[:100])
    start_query().awaitTermination()
    feed.send(RECORDS[100:200])
    with stop_at("append", table):
        start_query().awaitTermination()
    feed.send(RECORDS[200:])
    start_query().awaitTermination()


@pytest.mark.parametrize(
    "metrics", [DAILY_SALES, CUSTOMER_METRICS], ids=lambda m: m.table
)
def test_live_metrics_match_full_refresh(spark, feed, warehouse, metrics):
    live_table = get_live_metrics_table(warehouse, metrics)
    run_with_injected_failure(
        feed,
        lambda: start_metrics(valid_sales(feed.stream), warehouse, metrics),
        live_table.versions,
    )
    assert_tables_equal(
        live_table.read(), metrics.compute(valid_sales(make_df(spark, RECORDS)))
    )


@pytest.mark.parametrize("run_bytes", [1, distinct.RUN_BYTES])
def test_values_are_deduplicated_per_group_and_column(
    spark, configure, monkeypatch, run_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    monkeypatch.setattr(distinct, "RUN_BYTES", run_bytes)
    rows = [(None, "x", "x"), ("", "x", None), (None, "", "x"), ("k", None, None)] * 3
    input_df = spark.createDataFrame(rows, "key string, a string, b string").coalesce(1)
    distinct_df = first_values(input_df, ["key"], ["a", "b"])
    assert_rows(
        distinct_df, (None, 0, "x"), (None, 0, ""), (None, 1, "x"), ("", 0, "x")
    )
    assert "sha2" not in formatted_plan(distinct_df)


def test_records_are_deduplicated_across_batches(spark, feed, warehouse):
    run_with_injected_failure(
        feed,
        lambda: start_distinct_sales(valid_sales(feed.stream), warehouse),
        DISTINCT_SALES,
    )
    expected_df = valid_sales(make_df(spark, RECORDS)).select(*SALES_COLUMNS).distinct()
    assert_tables_equal(warehouse.read(DISTINCT_SALES), expected_df)


@pytest.mark.parametrize("last_written", [SILVER, "daily_quality_live_versions"])
def test_validation_accounts_for_every_record(spark, feed, warehouse, last_written):
    run_with_injected_failure(
        feed, lambda: start_validation(feed.stream, warehouse), last_written
    )
    bronze_df = make_df(spark, RECORDS)
    assert_tables_equal(warehouse.read(SILVER), valid_sales(bronze_df))
    assert_tables_equal(warehouse.read(QUARANTINE), get_rejected_sales(bronze_df))
    for day in get_daily_quality_table(warehouse).read().collect():
        loaded = [
            row for row in RECORDS if row["inserted_timestamp"].date() == day.load_date
        ]
        valid_count = sum(
            None not in (row["transaction_id"], row["product_id"]) for row in loaded
        )
        assert (day.received, day.kept, day.dropped) == (
            len(loaded),
            valid_count,
            len(loaded) - valid_count,
        )
        assert day.null_product_ids == sum(row["product_id"] is None for row in loaded)
        assert day.pass_pct == 100 * valid_count / len(loaded)
    assert_rows(
        get_daily_quality_table(warehouse).read().selectExpr("sum(received)"),
        (len(RECORDS),),
    )


def test_star_load_matches_full_refresh(spark, feed, warehouse, scratch_tables):
    def start_query():
        if warehouse.exists(FACT):
            require_sound_keys(read_star(warehouse))
        return start_star_load(valid_sales(feed.stream), warehouse)

    run_with_injected_failure(feed, start_query, DIM_CUSTOMER)
    assert scratch_tables() == []
    silver_df = valid_sales(make_df(spark, RECORDS))
    for name, expected_df in (
        build_dimensions(silver_df) | {FACT: facts(silver_df)}
    ).items():
        assert_tables_equal(warehouse.read(name), expected_df)


def test_large_star_batch_is_validated_without_dimension_joins(
    spark, tmp_path, warehouse, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    feed = StreamHarness(spark, tmp_path / "sales")
    plans = []

    def capture_plans_and_check(star_tables):
        plans.extend(map(formatted_plan, star_tables.values()))
        require_sound_keys(star_tables)

    monkeypatch.setattr(star, "require_sound_keys", capture_plans_and_check)
    for records in (RECORDS[:280], RECORDS[280:]):
        feed.send(records)
        start_star_load(valid_sales(feed.stream), warehouse).awaitTermination()
    assert plans and not any("Join" in plan for plan in plans)
    silver_df = valid_sales(make_df(spark, RECORDS))
    for name, expected_df in (
        build_dimensions(silver_df) | {FACT: facts(silver_df)}
    ).items():
        assert_tables_equal(warehouse.read(name), expected_df)


def test_star_stream_prunes_unused_silver_columns(spark, warehouse, monkeypatch):
    plans = []
    original_check = star.require_fact_preserved

    def capture_plan_and_check(fact_df, records_df):
        plans.append(formatted_plan(records_df.select("total_amount")))
        original_check(fact_df, records_df)

    monkeypatch.setattr(star, "require_fact_preserved", capture_plan_and_check)
    silver_df = valid_sales(make_df(spark, RECORDS))
    warehouse.declare(SILVER, silver_df.schema)
    for batch_df in (silver_df.limit(0), silver_df):
        warehouse.append(SILVER, batch_df)
        start_refresh_job(warehouse, "star").awaitTermination()
    assert "ReadSchema: struct<total_amount:decimal(18,2)>" in plans[-1]
    for name, expected_df in (
        build_dimensions(silver_df) | {FACT: facts(silver_df)}
    ).items():
        assert_tables_equal(warehouse.read(name), expected_df)


def test_sale_is_counted_in_four_sliding_windows_even_when_late(feed, warehouse):
    for event_time in (
        "2024-03-10 02:00:00",
        "2025-01-01 00:00:00",
        "2024-03-10 02:29:59",
    ):
        feed.send(
            [make_sale(transaction_date=event_time), make_sale(transaction_date=None)]
        )
        start_hourly_sales(feed.stream, warehouse).awaitTermination()
    window_starts = [
        datetime(2024, 3, 10, 1, 15) + timedelta(minutes=15 * step) for step in range(5)
    ]
    assert_rows(
        get_hourly_sales_table(warehouse).read().filter("year(window_end) = 2024"),
        *(
            (start, start + timedelta(hours=1), "card", count, count, 10 * count)
            for start, count in zip(window_starts, [1, 2, 2, 2, 1])
        ),
    )


def test_alerts_are_independent_of_batch_order(spark, feed, warehouse, tmp_path):
    data = make_edge_case_tables(seed=3)
    notifications = data["file_arrivals"]
    sales = data["sales_raw"][:400]
    sales.sort(key=lambda row: row["inserted_timestamp"], reverse=True)
    arrivals_feed = StreamHarness(spark, tmp_path / "arrivals", "file_arrivals")

    def run_alerts():
        start_latency_alerts(
            arrivals_feed.stream, feed.stream, warehouse
        ).awaitTermination()

    arrivals_feed.send(notifications[:25])
    run_alerts()
    feed.send(sales[:200])
    with stop_at("append", LOAD_SPANS):
        run_alerts()
    arrivals_feed.send(notifications[25:])
    feed.send(sales[200:])
    run_alerts()

    max_latency = timedelta(minutes=15)
    expected = {
        (
            *(notification[name] for name in NOTICE_COLUMNS),
            notification["arrived_at"] + max_latency,
        )
        for notification in notifications
        if notification["size_bytes"] != 0
        and not any(
            row["filesource"] == notification["file_path"]
            and abs(row["inserted_timestamp"] - notification["arrived_at"])
            < max_latency
            for row in sales
        )
    }
    assert_rows(get_open_alerts(warehouse), *expected)
    as_of = datetime(2024, 7, 1)
    assert_rows(
        get_open_alerts(warehouse, as_of), *(row for row in expected if row[3] <= as_of)
    )


def test_live_table_reads_from_latest_snapshot(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 3)
    live_table = tables.LiveTable(warehouse, "counts", ["key"])
    batches = [[(None, 1), ("a", 1)], [("b", 2)], [("a", 3)], [(None, 4)]]
    for batch_index, rows in enumerate(batches):
        updates_df = spark.createDataFrame(rows, "key string, value int")
        live_table.create(updates_df.schema)
        live_table.upsert(updates_df, f"batch-{batch_index}")
    expected = [(None, 4), ("a", 3), ("b", 2)]
    assert_rows(live_table.read(), *expected)
    assert {path.split("/")[-3] for path in live_table.read().inputFiles()} == {
        "3",
        "4",
    }
    assert_rows(spark.newSession().table(warehouse.qualified("counts")), *expected)
