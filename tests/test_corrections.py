"""Tests for file withdrawal, quarantine replay and line-item reconciliation of the fact table."""

import random

import pytest

from tests.builders import (
    to_csv_text,
    make_df,
    write_landing_file,
    make_edge_case_sales,
    make_sale,
)
from tests.comparison import assert_rows, assert_tables_equal
from tests.failures import stop_at
from tillhouse.audit.reconciliation import reconcile_line_items
from tillhouse.cli import main
from tillhouse.plans.corrections import replay_quarantine, withdraw_files
from tillhouse.plans.layout import read_table
from tillhouse.plans.refresh import refresh
from tillhouse.plans.silver import refresh_silver
from tillhouse.plans.star import facts, build_dim_product
from tillhouse.schema import BRONZE, FACT, QUARANTINE, SILVER, WITHDRAWN
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingest import IngestJob


def test_withdrawing_files_rolls_back_their_loads(spark, landing, warehouse):
    records = make_edge_case_sales(random.Random(9), 90)
    write_landing_file(landing, "sound/a.csv", to_csv_text(records[:60]))
    write_landing_file(
        landing,
        "faulty.csv",
        to_csv_text([*records[50:], make_sale(transaction_date="2020-01-01")]),
    )
    refresh(str(landing), warehouse)
    files = spark.createDataFrame(
        [("faulty.csv",), ("unknown.csv",)], "filesource string"
    )

    with stop_at("_swap_in", FACT):
        withdraw_files(warehouse, files)
    main(["withdraw", warehouse.folder.root, "faulty.csv"])

    lineage_cols = ("filesource", "inserted_timestamp")
    for name, expected_df in refresh(
        str(landing / "sound"), Warehouse.scratch(spark)
    ).items():
        assert_tables_equal(
            read_table(warehouse, name).drop(*lineage_cols),
            expected_df.drop(*lineage_cols),
        )
    assert_rows(
        warehouse.read(WITHDRAWN).groupBy("filesource").count(), ("faulty.csv", 41)
    )
    assert_rows(
        warehouse.read(QUARANTINE).select("filesource").distinct(), ("sound/a.csv",)
    )
    assert IngestJob(str(landing), warehouse).run().count() == 60

    write_landing_file(landing, "later.csv", to_csv_text([make_sale()]))
    with stop_at("append", BRONZE):
        IngestJob(str(landing), warehouse).run()
    with pytest.raises(ValueError, match="unfinished"):
        withdraw_files(warehouse, files)


def test_replay_moves_records_with_unambiguous_ids_to_silver_once(spark, warehouse):
    valid = [
        make_sale(),
        make_sale(product_id="P2", product_name="Pad"),
        make_sale(product_name="Pad"),
    ]
    rejected = [
        make_sale(transaction_id=None, product_id=None, quantity=2),
        make_sale(transaction_id=None, product_id=None, product_name="Pad", quantity=3),
        make_sale(transaction_id=None, product_id="P9", product_name="Mug", quantity=4),
        make_sale(product_id=None, product_name="Mug", quantity=5),
    ]
    refresh_silver(warehouse, make_df(spark, valid + rejected))
    columns = ("quantity", "transaction_id", "product_id")

    assert_rows(
        replay_quarantine(warehouse).select(*columns, "restored_ids", "status"),
        (2, "T1", "P1", 2, "recovered"),
        (3, "T1", None, 1, "rejected"),
        (4, "T1", "P9", 1, "recovered"),
        (5, "T1", None, 0, "rejected"),
    )
    main(["replay", warehouse.folder.root])

    recovered_df = warehouse.read(SILVER).filter("is_recovered")
    assert_rows(recovered_df.select(*columns), (2, "T1", "P1"), (4, "T1", "P9"))
    assert_rows(
        warehouse.read(QUARANTINE).select(*columns), (3, None, None), (5, "T1", None)
    )
    assert warehouse.read(FACT).count() == 5


def test_reconciliation_matches_line_items_one_to_one(spark):
    silver = make_df(
        spark,
        [make_sale(transaction_id=name) for name in ("ok", "ok", "lost", "changed")],
    )
    stored_sales = [make_sale(transaction_id=name) for name in ("ok", "ok", "extra")]
    stored_sales = make_df(
        spark, [*stored_sales, make_sale(transaction_id="changed", payment_method=None)]
    )
    assert_rows(
        reconcile_line_items(
            facts(stored_sales), build_dim_product(stored_sales), silver
        ),
        ("ok", 2, 2, 20, 20, 0, 0, "ok"),
        ("lost", 1, 0, 10, 0, 1, 0, "lost"),
        ("extra", 0, 1, 0, 10, 0, 1, "extra"),
        ("changed", 1, 1, 10, 10, 1, 1, "differs"),
    )
