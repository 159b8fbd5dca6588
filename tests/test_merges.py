"""Tests for the correctness and idempotency of merges, upserts and repairs."""

import random
from pathlib import Path

import pytest

from tests.builders import make_df, make_edge_case_sales, make_sale
from tests.comparison import assert_rows, assert_tables_equal, to_row_multiset
from tests.failures import stop_at
from tillhouse.operators.integrity import profile_foreign_keys
from tillhouse.plans import merges, repairs, upserts
from tillhouse.plans.gold import DAILY_SALES
from tillhouse.plans.silver import read_valid_sales, valid_sales
from tillhouse.plans.star import FACT_COLUMNS, FOREIGN_KEYS, read_mart, read_star
from tillhouse.schema import (
    BRONZE,
    DAILY_GOLD,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_LOCATION,
    DIM_PRODUCT,
    FACT,
)
from tillhouse.sources.warehouse import Warehouse

RECORDS = make_edge_case_sales(random.Random(11), 200)


@pytest.fixture
def loads(spark):
    return [
        valid_sales(make_df(spark, batch)) for batch in (RECORDS[:170], RECORDS[170:])
    ]


@pytest.fixture
def mart(spark, odd_data):
    return read_mart(spark, odd_data)


@pytest.fixture
def inherited(warehouse, mart):
    warehouse.replace_all(mart)
    return warehouse


@pytest.fixture
def silver(spark, odd_data):
    return read_valid_sales(spark, odd_data)


def list_partition_files(warehouse: Warehouse, partition: str) -> set[Path]:
    return set(
        Path(warehouse.folder.path(partition).removeprefix("file:")).glob("*.parquet")
    )


@pytest.mark.parametrize("partitioned", [True, False])
def test_daily_sales_merge_matches_full_refresh(warehouse, loads, partitioned):
    if partitioned:
        merges.store_daily_sales(warehouse, loads[0])
    else:
        warehouse.replace(DAILY_GOLD, DAILY_SALES.compute(loads[0]))
    silver = loads[0].union(loads[1])
    for _ in range(2):
        merged_df = merges.merge_daily_sales(warehouse, silver, loads[1])
        assert_tables_equal(merged_df.drop("action"), DAILY_SALES.compute(silver))


def test_merges_do_not_rewrite_unaffected_partitions(spark, warehouse):
    march_dates = {"transaction_date": "2024-03-01", "inserted_timestamp": "2024-03-02"}
    initial_df = make_df(
        spark, [make_sale(), make_sale(transaction_id="T2", **march_dates)]
    )
    late_df = make_df(
        spark,
        [
            make_sale(
                transaction_id="T2",
                **march_dates | {"inserted_timestamp": "2024-04-01"},
            )
        ],
    )
    merges.store_daily_sales(warehouse, initial_df)
    merges.merge_order_lines(warehouse, initial_df)
    january_partitions = [
        f"{DAILY_GOLD}/sale_month=2024-01-01",
        f"{merges.CURRENT_LINES}/load_month=2024-01-01",
    ]
    files_before = [
        list_partition_files(warehouse, partition) for partition in january_partitions
    ]

    daily_sales_df = merges.merge_daily_sales(
        warehouse, initial_df.union(late_df), late_df
    )
    order_lines_df = merges.merge_order_lines(warehouse, late_df)

    assert all(files_before) and files_before == [
        list_partition_files(warehouse, partition) for partition in january_partitions
    ]
    assert_rows(
        daily_sales_df.select("total_revenue", "action"), (10, "kept"), (20, "updated")
    )
    months_df = order_lines_df.selectExpr(
        "month(inserted_timestamp)", "month(first_inserted)"
    )
    assert_rows(months_df, (1, 1), (4, 3))


def test_merge_order_lines_is_idempotent_and_independent_of_load_order(
    spark, warehouse, loads
):
    expected = merges.merge_order_lines(
        Warehouse.scratch(spark), loads[0].union(loads[1])
    )
    for batch_df in (loads[1], loads[0], loads[1]):
        merged_df = merges.merge_order_lines(warehouse, batch_df)
    assert_tables_equal(merged_df, expected)


def test_empty_initial_load_does_not_block_later_sessions(spark, warehouse):
    merges.merge_order_lines(warehouse, make_df(spark, []))
    reopened_warehouse = Warehouse(
        spark, warehouse.folder.root, f"{warehouse.database}_later"
    )
    assert (
        merges.merge_order_lines(
            reopened_warehouse, make_df(spark, [make_sale()])
        ).count()
        == 1
    )


def test_product_upsert_preserves_keys_and_latest_sale(inherited, mart, silver):
    first_result = upserts.upsert_products(inherited, silver).toArrow()
    rerun_df = upserts.upsert_products(
        inherited, silver.filter("year(transaction_date) = 2023")
    )
    assert_tables_equal(rerun_df, first_result)
    assert mart[DIM_PRODUCT].subtract(rerun_df.drop("last_sold_at")).isEmpty()


def test_all_foreign_keys_resolve_after_dimension_upserts(inherited, mart, silver):
    upserts.upsert_products(inherited, silver)
    with stop_at("append", DIM_LOCATION):
        upserts.insert_customers(inherited, silver)
    assert not upserts.insert_customers(inherited, silver).isEmpty()
    assert upserts.insert_customers(inherited, silver).isEmpty()

    star = read_star(inherited)
    for name in (DIM_LOCATION, DIM_CUSTOMER):
        added_counts = to_row_multiset(star[name])
        added_counts.subtract(to_row_multiset(mart[name]))
        assert set(added_counts.values()) == {0, 1}
    assert_rows(
        upserts.resolve_keys(silver, star).groupBy("status").count(),
        ("appended", silver.count()),
    )


def test_appends_facts_exactly_once_after_failure(inherited, mart, silver):
    with stop_at("append", DIM_DATE):
        upserts.append_facts(inherited, silver.filter("filesource < 'c'"))
    for _ in range(2):
        upserts.append_facts(inherited, silver)

    resolved_df = upserts.resolve_keys(silver, mart)
    appended_df = resolved_df.filter("status = 'appended'").select(*FACT_COLUMNS)
    assert not appended_df.isEmpty()
    assert_tables_equal(inherited.read(FACT), mart[FACT].union(appended_df))
    assert_tables_equal(
        inherited.read(upserts.HELD_SALES), resolved_df.filter("status = 'held'")
    )
    new_dates_df = (
        appended_df.select("date_key")
        .dropna()
        .subtract(mart[DIM_DATE].select("date_key"))
    )
    assert_tables_equal(
        inherited.read(DIM_DATE).exceptAll(mart[DIM_DATE]).select("date_key"),
        new_dates_df,
    )


def test_appends_held_sales_after_late_arriving_dimensions_load(
    inherited, mart, silver
):
    upserts.append_facts(inherited, silver)
    upserts.upsert_products(inherited, silver)
    upserts.insert_customers(inherited, silver)
    upserts.append_facts(inherited, silver)
    assert inherited.read(upserts.HELD_SALES).isEmpty()
    assert inherited.read(FACT).count() == mart[FACT].count() + silver.count()


def test_deduplicates_dimensions_without_creating_orphans(spark, warehouse, mart):
    assert not repairs.deduplicate_dimensions(mart, warehouse).isEmpty()
    repaired = read_star(warehouse)
    assert repairs.deduplicate_dimensions(repaired, Warehouse.scratch(spark)).isEmpty()
    before = profile_foreign_keys(mart, FOREIGN_KEYS)
    after = profile_foreign_keys(repaired, FOREIGN_KEYS)
    assert_tables_equal(
        after.drop("ambiguous_keys").limit(4), before.drop("ambiguous_keys").limit(4)
    )
    assert after.filter("ambiguous_keys > 0").isEmpty()


def test_deduplicate_file_loads_removes_only_reloads(spark, warehouse):
    original_sales = [
        make_sale(),
        make_sale(),
        make_sale(filesource="copy.csv", inserted_timestamp="2024-02-01"),
    ]
    repairs.deduplicate_file_loads(
        make_df(spark, [*original_sales, make_sale(inserted_timestamp="2024-02-01")]),
        warehouse,
    )
    assert_tables_equal(warehouse.read(BRONZE), make_df(spark, original_sales))
    rerun_df = repairs.deduplicate_file_loads(
        warehouse.read(BRONZE), Warehouse.scratch(spark)
    )
    assert_rows(rerun_df.select("kept_rows", "removed_rows"), (2, 0), (1, 0))
