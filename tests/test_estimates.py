"""Test sketch estimates against exact results on data large enough to force approximation."""

from bisect import bisect_left, bisect_right

import pytest

from tillhouse.analytics import estimates
from tillhouse.analytics.revenue import PERIOD_KEYS, compute_calendar_rollup
from tillhouse.plans.silver import read_valid_sales


@pytest.fixture(params=["large", "odd"])
def silver(request, spark, odd_data):
    if request.param == "odd":
        return read_valid_sales(spark, odd_data)
    return spark.range(240_000).selectExpr(
        "string(id div 2) AS transaction_id",
        "TIMESTAMP_NTZ '2024-12-20' + make_dt_interval(int(id % 23)) AS transaction_date",
        "string(pmod(hash(id), 70000)) AS customer_name",
        """CASE WHEN id % 100 = 1 THEN 'one percent' WHEN id % 127 = 0 THEN 'too rare'
            WHEN id % 5 = 0 THEN 'hot' ELSE string(id) END AS product_id""",
        "if(id % 3 = 0, NULL, 'Office') AS category",
        "CAST(pow(pmod(hash(id), 1000), 2) / 100 - 5 AS DECIMAL(18, 2)) AS total_amount",
        "1 AS quantity",
        "0 AS discount",
    )


def test_distinct_count_estimates_are_within_five_percent(silver):
    def collect_by_period(df):
        return {tuple(row[name] for name in PERIOD_KEYS): row for row in df.collect()}

    estimated = collect_by_period(
        estimates.estimate_distinct_per_period(estimates.build_daily_sketches(silver))
    )
    exact = collect_by_period(
        compute_calendar_rollup(silver).filter("grain <> 'quarter'")
    )
    assert estimated.keys() == exact.keys()
    for period, row in exact.items():
        for name in ("unique_customers", "total_transactions"):
            assert estimated[period][name] == pytest.approx(row[name], rel=0.05)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, silver):
    monthly_values = spark.sql(
        """SELECT month, sort_array(collect_list(value)) FROM (
            SELECT trunc(date(transaction_date), 'month') AS month,
                double(sum(total_amount)) AS value
            FROM {silver} GROUP BY month, transaction_id
        ) WHERE month IS NOT NULL GROUP BY month""",
        silver=silver,
    )
    exact = dict(monthly_values.collect())
    estimated = estimates.estimate_order_value_quantiles(silver).collect()
    assert {row.sale_month for row in estimated} == exact.keys()
    for row in estimated:
        values = exact[row.sale_month]
        assert row.transactions == len(values)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, value) >= (quantile - 0.005) * len(values)


def test_best_sellers_include_all_heavy_hitters_and_exclude_rare_products(silver):
    category_counts = dict(silver.groupBy("category").count().collect())
    product_counts = (
        silver.groupBy("category", "product_id").count().toArrow().to_pydict().values()
    )
    exact = {
        (category, product): count for category, product, count in zip(*product_counts)
    }
    best_sellers = estimates.estimate_best_sellers(silver).collect()
    estimated = {(row.category, row.product_id): row for row in best_sellers}
    assert {
        key for key, count in exact.items() if 100 * count >= category_counts[key[0]]
    } <= estimated.keys()
    for key, row in estimated.items():
        assert row.category_rows == category_counts[row.category]
        assert exact[key] >= 0.008 * row.category_rows
        assert abs(row.estimated_rows - exact[key]) <= 0.002 * row.category_rows
