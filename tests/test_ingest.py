"""Tests for ingesting files from the landing folder into the bronze table."""

import json
import os
import time
from datetime import datetime

import pytest

from tests.builders import (
    to_csv_text,
    make_df,
    to_json_lines,
    write_landing_file,
    make_sale,
)
from tests.comparison import assert_rows, assert_tables_equal
from tests.failures import stop_at
from tillhouse.audit.files import (
    compute_file_totals,
    flag_new_files,
    compute_landing_latency,
)
from tillhouse.audit.records import profile_column_usage, value_counts
from tillhouse.schema import BRONZE, SALES_COLUMNS, SALES_SCHEMA
from tillhouse.sources.inference import infer_folder_schema
from tillhouse.sources.records import MALFORMED
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import drain
from tillhouse.streaming.ingest import IngestJob

EDGE_CASE_SALES = [
    make_sale(),
    make_sale(),
    make_sale(
        transaction_id=None, customer_name=' Zoë "Z", 🎁 ', quantity=-2, discount=None
    ),
    make_sale(
        transaction_date=None, delivery_address="x\\" * 2000, total_amount="-0.01"
    ),
]


def test_preserves_records_across_formats_and_column_orders(spark, landing, warehouse):
    file_names = ["a.csv", "b 100%+é[1].csv", "c#?.json"]
    write_landing_file(landing, file_names[0], to_csv_text(EDGE_CASE_SALES))
    write_landing_file(
        landing,
        file_names[1],
        to_csv_text(EDGE_CASE_SALES, SALES_COLUMNS[::-1], end="\r\n"),
    )
    write_landing_file(
        landing, file_names[2], to_json_lines(EDGE_CASE_SALES, SALES_COLUMNS[::-1])
    )
    write_landing_file(landing, "unfinished.csv.tmp", to_csv_text(EDGE_CASE_SALES))
    write_landing_file(landing, "empty.csv", "")
    write_landing_file(landing, "header only.csv", to_csv_text([]))

    bronze = IngestJob(str(landing), warehouse).run()

    expected = make_df(
        spark,
        [row | {"filesource": name} for name in file_names for row in EDGE_CASE_SALES],
    )
    assert_tables_equal(
        bronze.drop("inserted_timestamp"), expected.drop("inserted_timestamp")
    )
    assert bronze.filter("inserted_timestamp IS NULL").isEmpty()


def test_empty_file_with_brackets_in_name_causes_no_duplicates(landing, warehouse):
    write_landing_file(landing, "a.csv", to_csv_text([make_sale()]))
    write_landing_file(landing, "a [1].csv", "")
    assert IngestJob(str(landing), warehouse).run().count() == 1


def test_resolves_headers_per_file_with_broadcast_disabled(
    landing, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_landing_file(landing, "a.csv", "city,state\nBoston,MA")
    write_landing_file(landing, "b.csv", "\ufeffstate,city\nTX,Austin")
    bronze = IngestJob(str(landing), warehouse).run()
    assert_rows(bronze.select("city", "state"), ("Boston", "MA"), ("Austin", "TX"))


def test_file_split_across_partitions_preserves_header_and_line_numbers(
    landing, warehouse, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    lines = [
        f"{'x' if number % 250 == 0 else number},T{number}" for number in range(2, 1001)
    ]
    write_landing_file(
        landing, "big.csv", "\n".join(["quantity,transaction_id", *lines])
    )

    bronze = IngestJob(str(landing), warehouse, keep_malformed=True).run()

    assert len(bronze.inputFiles()) > 4
    assert bronze.count() == 999
    assert bronze.filter("transaction_id = concat('T', quantity)").count() == 995
    assert_rows(
        warehouse.read(MALFORMED).select("line_number", "raw_line"),
        *((number, f"x,T{number}") for number in (250, 500, 750, 1000)),
    )


def test_file_discovery_leaves_no_scratch_tables(landing, warehouse, scratch_tables):
    write_landing_file(landing, "a.csv", to_csv_text([make_sale()]))
    assert IngestJob(str(landing), warehouse).run().count() == 1
    assert scratch_tables() == []


def test_tracks_processed_files_by_name(landing, warehouse):
    job = IngestJob(str(landing), warehouse, track_runs=True, max_files_per_batch=1)
    write_landing_file(landing, "a.csv", to_csv_text([make_sale()]))
    job.run()
    write_landing_file(landing, "a.csv", to_csv_text([make_sale(), make_sale()]))
    write_landing_file(landing, "a copy.csv", to_csv_text([make_sale()]))
    write_landing_file(landing, "backfill.json", to_json_lines([make_sale()]))
    one_year_ago = time.time() - 365 * 86_400
    os.utime(landing / "backfill.json", (one_year_ago, one_year_ago))
    job.run()

    assert_rows(
        compute_file_totals(job.run(), "ingest_run").drop("revenue"),
        ("a.csv", 1, 1),
        ("a copy.csv", 2, 1),
        ("backfill.json", 2, 1),
    )


@pytest.mark.parametrize("after_write", [False, True])
def test_ingests_exactly_once_on_failure_before_or_after_write(
    landing, warehouse, after_write
):
    job = IngestJob(str(landing), warehouse, skip_loaded_files=True)
    write_landing_file(landing, "a.csv", to_csv_text([make_sale()]))
    with stop_at("append", BRONZE, after_write):
        job.run()
    write_landing_file(landing, "b.csv", to_csv_text([make_sale()]))
    assert_rows(job.run().select("filesource"), ("a.csv",), ("b.csv",))


def test_appends_only_new_files_to_existing_table(spark, landing, warehouse):
    existing_df = make_df(
        spark, [make_sale(filesource="a.csv"), make_sale(filesource="gone.csv")]
    )
    warehouse.replace(BRONZE, existing_df)
    for name in ("a.csv", "A.csv"):
        write_landing_file(landing, name, to_csv_text([make_sale()] * 3))

    bronze = IngestJob(str(landing), warehouse, skip_loaded_files=True).run()

    assert bronze.dtypes == existing_df.dtypes
    assert_rows(
        flag_new_files(existing_df, bronze).drop("revenue"),
        ("a.csv", False, 1),
        ("gone.csv", False, 1),
        ("A.csv", True, 3),
    )


def test_schema_evolution_persists_across_sessions(spark, landing, warehouse):
    write_landing_file(landing, "a.csv", "transaction_id,never_filled\nT1,\n")
    IngestJob(str(landing), warehouse, add_new_columns=True).run()
    write_landing_file(
        landing,
        "b.csv",
        "transaction_id,gift wrap,Email,filesource,${x}.`y`\nT2,007,e,f,g\n",
    )
    write_landing_file(
        landing, "c.json", '{"transaction_id": "T3", "points": 1.50, "absent": null}'
    )
    IngestJob(str(landing), warehouse, add_new_columns=True).run()
    write_landing_file(landing, "d.csv", "points,transaction_id\n5,T4\n")

    reopened_warehouse = Warehouse(
        spark, warehouse.folder.root, f"{warehouse.database}_later"
    )
    bronze = IngestJob(str(landing), reopened_warehouse).run()

    assert_rows(
        bronze.select(
            "transaction_id", "gift wrap", "Email_2", "filesource_2", "points", "email"
        ),
        ("T1", None, None, None, None, None),
        ("T2", "007", "e", "f", None, None),
        ("T3", None, None, None, "1.50", None),
        ("T4", None, None, None, "5", None),
    )
    added_columns_df = profile_column_usage(
        bronze, reopened_warehouse.stored_schema(BRONZE)
    ).filter("is_added")
    assert_rows(
        added_columns_df.select("column_name", "filled_files"),
        *((name, 1) for name in ("gift wrap", "Email", "filesource", "${x}.`y`")),
        ("points", 2),
    )


def test_ingest_with_inferred_schema(landing, warehouse):
    write_landing_file(
        landing,
        "a.csv",
        "zip_code,quantity,points,rate\n02134,two,7,0.5\n12345,1,8,1\n",
    )
    schema = infer_folder_schema(str(landing), warehouse, overrides=SALES_SCHEMA)
    bronze = IngestJob(str(landing), warehouse, schema=schema).run()
    assert_rows(
        bronze.select("zip_code", "quantity", "points", "rate"),
        ("02134", None, 7, 0.5),
        ("12345", 1, 8, 1.0),
    )


def test_streaming_ingest_processes_files_on_arrival(landing, warehouse):
    query = IngestJob(str(landing), warehouse, track_runs=True).start(
        every="200 milliseconds"
    )
    try:
        assert warehouse.read(BRONZE).isEmpty()
        write_landing_file(landing, "a.csv", to_csv_text([make_sale()]))
        query.processAllAvailable()
        assert warehouse.read(BRONZE).count() == 1
        write_landing_file(landing, "b.json", to_json_lines([make_sale()] * 2))
    finally:
        drain(query)
    latency_df = compute_landing_latency(warehouse.read(BRONZE))
    assert_rows(
        latency_df.selectExpr(
            "filesource", "record_count", "latency_seconds BETWEEN 0 AND 900"
        ),
        ("a.csv", 1, True),
        ("b.json", 2, True),
    )


def test_rejects_invalid_options(landing, warehouse):
    with pytest.raises(ValueError, match="filesource"):
        IngestJob(str(landing), warehouse, lineage=False, skip_loaded_files=True)
    with pytest.raises(ValueError, match="formats"):
        IngestJob(str(landing), warehouse, formats=["xml"]).run()
    with pytest.raises(ValueError, match="must not lie"):
        IngestJob(str(landing.parent), warehouse)


def test_audit_trail_records_all_files_regardless_of_depth_or_name(landing, warehouse):
    run1_paths = ["hour=1/sales.csv", "_b.csv", ".c.csv", "sales 2025-01-01T10:00.csv"]
    run2_paths = [
        "hour=1/a/b/c/[1]{x,y}%41.csv",
        "hour=2/sales.csv",
        "_late/x.csv/10:00/sales.csv",
    ]
    skipped_files = {
        "_SUCCESS": "",
        "a.CSV": "x",
        "e.json": "",
        "h.csv": "city\n",
        "b/l.json": "\n\r\n",
    }
    job = IngestJob(str(landing), warehouse)
    for files in (
        dict.fromkeys(run1_paths, "city\né"),
        dict.fromkeys(run2_paths, "city\né") | skipped_files,
        {},
    ):
        for name, content in files.items():
            write_landing_file(landing, name, content)
        bronze = job.run()

    assert_rows(
        bronze.select("filesource", "city"),
        *((name, "é") for name in run1_paths + run2_paths),
    )
    assert_rows(
        job.trail().filter("processed_at IS NOT NULL").drop("processed_at"),
        *((name, 1, "loaded", 7, 1) for name in run1_paths),
        *((name, 2, "loaded", 7, 1) for name in run2_paths),
        *[("_SUCCESS", 2, "ignored", 0, 0), ("a.CSV", 2, "ignored", 1, 0)],
        ("e.json", 2, "empty", 0, 0),
        *[("h.csv", 2, "no_records", 5, 0), ("b/l.json", 2, "no_records", 3, 0)],
    )


def test_file_deleted_mid_run_does_not_block_other_files(landing, warehouse):
    job = IngestJob(str(landing), warehouse, lineage=False)
    for name in ("a.csv", "b.csv"):
        write_landing_file(landing, name, to_csv_text([make_sale()]))
    with stop_at("append", BRONZE, after_write=False):
        job.run()
    (landing / "a.csv").unlink()
    assert job.run().count() == 1
    status_df = job.trail().select("file_path", "status", "record_count")
    assert_rows(status_df, ("a.csv", "missing", 0), ("b.csv", "loaded", 1))


def test_loads_skipped_files_once_their_format_is_enabled(landing, warehouse):
    write_landing_file(landing, "a.csv", to_csv_text([make_sale()]))
    write_landing_file(landing, "b.json", to_json_lines([make_sale()]))
    for formats, expected_count in ((["csv"], 1), (["json"], 2), (["csv", "json"], 2)):
        assert (
            IngestJob(str(landing), warehouse, formats=formats).run().count()
            == expected_count
        )


def test_respects_max_bytes_per_batch(landing, warehouse):
    for number in range(6):
        write_landing_file(landing, f"{number}.csv", "city\n" + "x" * 95)
    bronze = IngestJob(str(landing), warehouse, max_bytes_per_batch=200).run()
    assert_rows(
        bronze.groupBy("inserted_timestamp").count().select("count"), (2,), (2,), (2,)
    )


def test_rescues_thousands_of_new_fields_without_data_loss(landing, warehouse):
    extra_fields = {f"key {number}": str(number) for number in range(3_000)}
    write_landing_file(
        landing, "flood.json", json.dumps({"transaction_id": "T1", **extra_fields})
    )
    write_landing_file(
        landing, "sound.csv", "transaction_id,coupon,quantity\nT2,X,two\n"
    )
    bronze = IngestJob(str(landing), warehouse, add_new_columns=True).run()

    rows = bronze.orderBy("transaction_id").select("coupon", "rescued_values").collect()
    assert rows == [(None, extra_fields), ("X", {"quantity": "two"})]
    usage_df = profile_column_usage(bronze, warehouse.stored_schema(BRONZE))
    assert_rows(
        usage_df.groupBy("is_added").sum("filled_rows"), (True, 3_001), (False, 2)
    )


def test_infers_lossless_types_and_rescues_later_type_mismatches(landing, warehouse):
    tracking_number = "12345678901234567890"
    timestamp = "2025-01-01T12:00:00"
    batches = [
        {
            "a.csv": f"n,kg,tracking\n-0,1,{tracking_number}\n",
            "b.json": f'{{"n": "7", "kg": 0.5, "at": "{timestamp}"}}',
        },
        {
            "c.csv": f"n,kg,at,channel\n5.5,0.1234567890123456,{timestamp},8\n007,,,\n",
            "d.json": '{"n": ""}',
        },
    ]
    for files in batches:
        for name, content in files.items():
            write_landing_file(landing, name, content)
        schema = infer_folder_schema(str(landing), warehouse)
        bronze = IngestJob(
            str(landing), warehouse, schema=schema, add_new_columns=True
        ).run()

    def make_text_row(name: str, data_type: str, value: str) -> tuple:
        return name, data_type, None, None, None, value, 1

    assert_rows(
        value_counts(bronze, warehouse.stored_schema(BRONZE)),
        *(("n", "bigint", value, None, None, None, 1) for value in (0, 7)),
        *(make_text_row("n", "bigint", value) for value in ("5.5", "007", "")),
        *(("kg", "double", None, value, None, None, 1) for value in (1.0, 0.5)),
        make_text_row("kg", "double", "0.1234567890123456"),
        ("at", "timestamp_ntz", None, None, datetime(2025, 1, 1, 12), None, 1),
        make_text_row("at", "timestamp_ntz", timestamp),
        make_text_row("tracking", "string", tracking_number),
        make_text_row("channel", "string", "8"),
    )
