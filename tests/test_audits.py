"""Test that audit checks flag corrupted tables and pass valid ones."""

from datetime import date

from pyspark.sql import functions as F

from tests.builders import make_df, make_sale
from tests.comparison import assert_rows
from tillhouse.audit.duplicates import (
    find_duplicate_files,
    summarize_duplicates_by_cause,
)
from tillhouse.audit.files import compute_load_latency
from tillhouse.audit.reconciliation import (
    CUSTOMER_CHECKS,
    count_customer_violations,
    reconcile_revenue,
)
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.plans.gold import CUSTOMER_METRICS, DAILY_SALES


def test_revenue_reconciliation_reports_differences(spark):
    def make_sales_df(**amounts):
        rows = [
            make_sale(category=name, total_amount=amount)
            for name, amount in amounts.items()
        ]
        return make_df(
            spark,
            [*rows, make_sale(category=None, transaction_date=None, total_amount=None)],
        )

    gold = cast_decimals_to_double(
        DAILY_SALES.compute(make_sales_df(same="0.30", off="1.00", extra="0.00"))
    )
    differences = reconcile_revenue(
        gold, make_sales_df(same="0.30", off="1.01", missing="2.00")
    )
    assert_rows(
        differences.selectExpr("category", "double(difference)", "status"),
        (None, 0.0, "ok"),
        ("same", 0.0, "ok"),
        ("off", -0.01, "differs"),
        ("extra", 0.0, "extra"),
        ("missing", -2.0, "missing"),
    )


def test_counts_customer_violations_per_check(spark):
    silver = make_df(
        spark, [make_sale(customer_name=name) for name in (None, "lost", "off", "late")]
    )
    gold = CUSTOMER_METRICS.compute(silver)
    assert_rows(
        count_customer_violations(gold, silver),
        *((name, 0) for name in CUSTOMER_CHECKS),
    )

    corrupted_gold = gold.replace("lost", "stranger", "customer_name").withColumns(
        {
            "total_purchases": F.expr("if(customer_name = 'off', 2, total_purchases)"),
            "total_spent": F.expr("if(customer_name IS NULL, NULL, total_spent)"),
            "first_purchase_date": F.expr(
                "first_purchase_date + make_dt_interval(int(customer_name <=> 'late'))"
            ),
        }
    )
    assert_rows(
        count_customer_violations(corrupted_gold, silver),
        *((name, 1) for name in CUSTOMER_CHECKS),
    )


def test_latency_of_exactly_fifteen_minutes_violates_limit(spark):
    load_times = {
        "a": "2024-03-10 02:14:59.999999",
        "b": "2024-03-10 02:15:00",
        "c": "2024-03-10",
    }
    bronze = make_df(
        spark,
        [
            make_sale(filesource=f, inserted_timestamp=ts)
            for f, ts in load_times.items()
        ],
    )
    arrivals = [
        {"file_path": name, "arrived_at": "2024-03-10 02:00:00"} for name in "ab"
    ]
    latency = compute_load_latency(bronze, make_df(spark, arrivals, "file_arrivals"))
    assert_rows(
        latency.select("filesource", "latency_seconds", "within_limit"),
        ("a", 899.999999, True),
        ("b", 900.0, False),
        ("c", None, None),
    )


def test_duplicates_are_classified_by_cause_and_partial_file_overlap_is_not_flagged(
    spark,
):
    def make_batch(file, day, *emails):
        lineage = {"filesource": file, "inserted_timestamp": f"2024-01-0{day}"}
        return [make_sale(email=email, **lineage) for email in emails]

    bronze = make_df(
        spark,
        make_batch("first", 1, "x", "x", None)
        + make_batch("first", 3, "x")
        + make_batch("a copy", 2, None, "x")
        + make_batch("overlap", 2, "x", ""),
    )
    assert_rows(find_duplicate_files(bronze), ("a copy", "first", 2))
    assert_rows(
        summarize_duplicates_by_cause(bronze),
        (date(2024, 1, 1), "same_load", 1, 10),
        (date(2024, 1, 1), "file_reloaded", 1, 10),
        (date(2024, 1, 1), "other_file", 3, 30),
    )
