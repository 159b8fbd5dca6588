"""Tests for the scheduled refresh jobs, using a dataset small enough to verify by hand."""

import random
from datetime import date, datetime
from importlib.resources import files

import pytest

from tests.builders import (
    SAMPLE_SALES_CSV,
    to_csv_text,
    make_df,
    to_json_lines,
    write_landing_file,
    make_edge_case_sales,
    make_sale,
)
from tests.comparison import assert_rows, assert_tables_equal, to_row_multiset, run_sql
from tests.failures import stop_at
from tillhouse.audit.reconciliation import (
    with_preservation_status,
    compute_transaction_totals,
)
from tillhouse.cli import main
from tillhouse.definitions import read_statement
from tillhouse.operators.integrity import ValidationError
from tillhouse.plans import queries
from tillhouse.plans import refresh as refresh_module
from tillhouse.plans import star as star_module
from tillhouse.plans.gold import gold_tables, fill_daily_gaps
from tillhouse.plans.partial_keys import (
    compute_partial_key_totals,
    refresh_partial_key_star,
)
from tillhouse.plans.refresh import Layer, refresh, refresh_gold, compute_table_totals
from tillhouse.plans.silver import SILVER_RULES
from tillhouse.plans.star import facts, require_sound_keys
from tillhouse.schema import (
    BRONZE,
    CUSTOMER_GOLD,
    DAILY_GOLD,
    DIM_PRODUCT,
    FACT,
    QUALITY_HISTORY,
    QUALITY_METRICS,
    QUARANTINE,
    SALES_COLUMNS,
    SILVER,
    TABLE_COMMENTS,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import drain
from tillhouse.streaming.ingest import IngestJob
from tillhouse.streaming.quality import SILVER_TOTALS
from tillhouse.streaming.refresh import start_refresh_job, refresh_incrementally


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    landing = tmp_path_factory.mktemp("landing")
    write_landing_file(landing, "shop.csv", SAMPLE_SALES_CSV)
    return str(landing), Warehouse.scratch(spark)


@pytest.fixture(scope="module")
def tables(shop):
    return refresh(*shop)


def test_revenue_reconciles_across_layers(tables):
    assert_rows(
        compute_table_totals(tables),
        ("sales_bronze", 8, 94),
        ("sales_silver", 6, 78),
        ("daily_sales_gold", 4, 78),
        ("customer_metrics_gold", 3, 78),
        ("dim_location", 4, None),
        ("dim_customer", 4, None),
        ("dim_product", 4, None),
        ("dim_date", 2, None),
        ("fact_sales", 6, 78),
    )


def test_rejected_records_and_pass_rates_are_stored(shop, tables):
    _, warehouse = shop
    rejected_df = warehouse.read(QUARANTINE)
    assert_tables_equal(
        tables[SILVER].union(rejected_df.drop("failed_rules")), tables[BRONZE]
    )
    assert_rows(
        warehouse.read(QUALITY_METRICS),
        ("transaction_id_present", 8, 7, 1, 87.5, 12.5),
        ("product_id_present", 8, 7, 1, 87.5, 12.5),
        ("valid_transaction", 8, 6, 2, 75.0, 25.0),
    )


def test_daily_metrics(tables):
    assert_rows(
        tables[DAILY_GOLD],
        (date(2024, 1, 1), "Office", 1, 1, 3, 24, 1, 7.5, 24.0),
        (date(2024, 1, 1), "Home", 1, 1, 1, 8, None, 8.0, 8.0),
        (date(2024, 1, 3), "Office", 2, 2, 5, 30, 2, 8.5, 15.0),
        (None, "Home", 1, 1, 2, 16, 0, 8.0, 16.0),
    )
    assert_rows(
        fill_daily_gaps(tables[DAILY_GOLD]).filter("is_filled"),
        (date(2024, 1, 2), "Office", 0, 0, 0, 0, 0, None, None, True),
        (date(2024, 1, 2), "Home", 0, 0, 0, 0, 0, None, None, True),
        (date(2024, 1, 3), "Home", 0, 0, 0, 0, 0, None, None, True),
    )


def test_customer_metrics(tables):
    end_of_day = datetime(2024, 1, 1, 23, 59, 59)
    noon = datetime(2024, 1, 3, 12)
    assert_rows(
        tables[CUSTOMER_GOLD],
        (
            "Ann",
            2,
            34,
            11.33333333333,
            1,
            datetime(2024, 1, 3),
            datetime(2024, 1, 1, 9),
            4,
            3,
        ),
        ("Bo", 2, 24, 12.0, 1, end_of_day, end_of_day, 3, 0),
        ("Cy", 1, 20, 20.0, 1, noon, noon, 4, 0),
    )


def test_full_keys_preserve_every_sale_and_partial_keys_do_not(spark, tables):
    silver_df = tables[SILVER]
    full_key_df = with_preservation_status(
        compute_transaction_totals(silver_df, tables[FACT])
    )
    assert_rows(full_key_df.select("status").distinct(), ("ok",))

    star = refresh_partial_key_star(Warehouse.scratch(spark), silver_df)
    partial_key_df = compute_transaction_totals(silver_df, star[FACT])
    assert_rows(
        with_preservation_status(partial_key_df),
        ("T1", 2, 12, 24, 172, "multiplied"),
        ("T2", 1, 2, 8, 16, "multiplied"),
        ("T3", 1, 4, 10, 40, "multiplied"),
        ("T4", 1, 2, 16, 32, "multiplied"),
        ("T5", 1, 0, 20, 0, "lost"),
    )
    assert to_row_multiset(compute_partial_key_totals(silver_df)) == to_row_multiset(
        partial_key_df
    )


def test_missing_and_duplicate_dimension_rows_fail_validation(tables):
    products_df = tables[DIM_PRODUCT]
    for invalid_df in (
        products_df.filter("product_id <> 'P3'"),
        products_df.union(products_df),
    ):
        with pytest.raises(ValidationError, match="product_key"):
            require_sound_keys(tables | {DIM_PRODUCT: invalid_df})


def test_refresh_fails_on_gold_revenue_mismatch(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        refresh_module, "gold_tables", lambda df: gold_tables(df.distinct())
    )
    with pytest.raises(ValidationError, match="differs"):
        refresh_gold(warehouse, make_df(spark, [make_sale(), make_sale()]))


@pytest.mark.parametrize("job", [refresh, refresh_incrementally])
def test_refresh_fails_on_missing_fact_rows(landing, warehouse, monkeypatch, job):
    for module in (star_module.__name__, "tillhouse.streaming.star"):
        monkeypatch.setattr(
            f"{module}.facts", lambda df: facts(df).filter("quantity > 0")
        )
    write_landing_file(
        landing,
        "a.csv",
        to_csv_text([make_sale(), make_sale(quantity=0, total_amount="0.00")]),
    )
    with pytest.raises(Exception, match="fact table differs"):
        job(str(landing), warehouse)


def test_rule_changes_propagate_to_all_tables_without_reingestion(landing, warehouse):
    write_landing_file(landing, "shop.csv", SAMPLE_SALES_CSV)
    refresh(
        str(landing),
        warehouse,
        rules=SILVER_RULES | {"by card": "payment_method = 'card'"},
    )
    rules = SILVER_RULES | {"no discount": "discount = 0", "several": "quantity > 1"}
    totals_df = compute_table_totals(refresh(str(landing), warehouse, rules=rules))

    assert_rows(
        totals_df.filter("revenue IS NOT NULL"),
        (BRONZE, 8, 94),
        *((name, 2, 36) for name in (SILVER, DAILY_GOLD, CUSTOMER_GOLD, FACT)),
    )
    null_discount_df = (
        warehouse.read(QUARANTINE).filter("discount IS NULL").select("failed_rules")
    )
    assert_rows(null_discount_df, ("no discount,several",))
    assert_rows(
        warehouse.read(QUALITY_HISTORY).select("refresh_run", "rule_name", "failed"),
        *[(1, "valid_transaction", 2), (1, "by card", 5)],
        *[(2, "valid_transaction", 2), (2, "no discount", 3), (2, "several", 5)],
    )


def test_quality_history_records_every_silver_refresh(spark, odd_data, empty_data):
    statement = read_statement(
        files("tillhouse.plans") / "sql" / "quality_history_figures.sql"
    )
    for data_dir in (odd_data, empty_data):
        history_df = queries.quality_history(spark, data_dir)
        assert_tables_equal(
            history_df.drop("measured_at"), run_sql(statement, data_dir)
        )
        runs = history_df.select("measured_at", "refresh_run").distinct().collect()
        assert [run for _, run in sorted(runs)] == [1, 2, 3, 4]


def test_silver_catalog_lists_table_comments_and_row_counts(spark, odd_data):
    counts_sql = "SELECT count(transaction_id || product_id) AS valid, count(*) - valid FROM sales_raw"
    ((valid_count, invalid_count),) = to_row_multiset(run_sql(counts_sql, odd_data))
    row_counts = {SILVER: valid_count, QUARANTINE: invalid_count, QUALITY_METRICS: 3}
    expected = (
        (name, TABLE_COMMENTS[name], row_count)
        for name, row_count in row_counts.items()
    )
    assert_rows(queries.silver_catalog(spark, odd_data), *expected)


def test_silver_and_fact_tables_are_partitioned_by_month(shop, tables):
    for name in (SILVER, FACT):
        partitions = shop[1].folder.entries(name, "sale_month=*")
        assert partitions == [
            "sale_month=2024-01-01",
            "sale_month=__HIVE_DEFAULT_PARTITION__",
        ]


def test_next_run_recovers_from_failure_between_layers(landing, warehouse):
    write_landing_file(landing, "a.csv", to_csv_text([make_sale()]))
    refresh(str(landing), warehouse, Layer.GOLD)
    write_landing_file(
        landing, "b.json", to_json_lines([make_sale(transaction_id="T2")])
    )
    with stop_at("_write_draft", SILVER, after_write=False):
        refresh(str(landing), warehouse, Layer.GOLD)
    assert (warehouse.read(BRONZE).count(), warehouse.read(SILVER).count()) == (2, 1)

    gold_df = refresh(str(landing), warehouse, Layer.GOLD)[CUSTOMER_GOLD]

    assert_rows(gold_df.select("total_purchases", "total_spent"), (2, 20))


def test_refresh_without_lineage_preserves_rows_and_comments(landing, warehouse):
    write_landing_file(landing, "shop.csv", SAMPLE_SALES_CSV)
    for _ in range(2):
        tables = refresh(str(landing), warehouse, Layer.SILVER, ["csv"], lineage=False)
        assert_rows(compute_table_totals(tables), (BRONZE, 8, 94), (SILVER, 6, 78))
        for name, df in tables.items():
            assert tuple(df.columns) == SALES_COLUMNS
            assert warehouse.comment(name) == TABLE_COMMENTS[name]


def test_incremental_refresh_matches_full_refresh(spark, landing, warehouse):
    records = make_edge_case_sales(random.Random(5), 120)
    write_landing_file(landing, "a.csv", to_csv_text(records[:60]))
    refresh_incrementally(str(landing), warehouse, state_partitions=2)
    write_landing_file(landing, "b.json", to_json_lines(records[60:]))
    incremental_tables = refresh_incrementally(
        str(landing), warehouse, state_partitions=2
    )

    full_warehouse = Warehouse.scratch(spark)
    full_tables = refresh(str(landing), full_warehouse)

    assert incremental_tables.keys() == full_tables.keys()
    reopened = Warehouse(spark, warehouse.folder.root, f"{warehouse.database}_later")
    for name, expected_df in full_tables.items():
        for actual_df in (incremental_tables[name], reopened.read(name)):
            assert_tables_equal(
                actual_df.drop("inserted_timestamp"),
                expected_df.drop("inserted_timestamp"),
            )
    with pytest.raises(ValueError, match="full refresh"):
        refresh_incrementally(str(landing), full_warehouse)
    with pytest.raises(ValueError, match="stream"):
        refresh(str(landing), warehouse)


def test_incremental_refresh_applies_custom_rules_and_validates_revenue(
    landing, warehouse
):
    write_landing_file(landing, "shop.csv", SAMPLE_SALES_CSV)
    with pytest.raises(ValueError, match="lineage"):
        refresh_incrementally(str(landing), warehouse, lineage=False)
    assert not warehouse.exists(BRONZE)

    tables = refresh_incrementally(
        str(landing), warehouse, 2, {"several": "quantity > 1"}
    )
    assert_rows(tables[FACT].select("transaction_id"), ("T1",), ("T4",), ("T5",))
    history_df = warehouse.read(QUALITY_HISTORY).select(
        "refresh_run", "rule_name", "passed", "failed"
    )
    assert_rows(history_df, (1, "several", 3, 5))

    warehouse.append(SILVER_TOTALS, warehouse.read(SILVER_TOTALS))
    with pytest.raises(ValidationError, match="daily revenue"):
        refresh_incrementally(str(landing), warehouse)


def test_new_column_propagates_to_running_silver_stream(landing, warehouse):
    ingest_job = IngestJob(str(landing), warehouse, add_new_columns=True)
    write_landing_file(landing, "a.csv", to_csv_text([make_sale()]))
    ingest_job.run()
    query = start_refresh_job(warehouse, "silver", every="200 milliseconds")
    try:
        query.processAllAvailable()
        write_landing_file(
            landing, "b.csv", "transaction_id,product_id,coupon\nT2,P1,X\n,P1,Y\n"
        )
        ingest_job.run()
    finally:
        drain(query)
    assert_rows(warehouse.read(SILVER).select("coupon"), (None,), ("X",))
    assert_rows(warehouse.read(QUARANTINE).select("coupon"), ("Y",))


def test_command_line(spark, landing, tmp_path, odd_data, capsys):
    write_landing_file(landing, "shop.csv", SAMPLE_SALES_CSV)
    full_dir, stream_dir, output_dir = (
        str(tmp_path / name) for name in ("full", "streamed", "result")
    )
    main(
        ["refresh", str(landing), full_dir, "--through", "silver", "--database", "shop"]
    )
    assert spark.table("shop.sales_silver").count() == 6
    main(["ingest", str(landing), stream_dir, "--infer-schema"])
    main(["follow", stream_dir, "silver", "--rule", "priced", "price > 0"])
    assert Warehouse(spark, stream_dir).read(SILVER).count() == 6
    main(["query", "quality_metrics", odd_data, "--output", output_dir])
    assert spark.read.parquet(output_dir).count() == 3
    main(["list"])
    assert "daily_sales_gold" in capsys.readouterr().out
