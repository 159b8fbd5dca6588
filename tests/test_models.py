"""Tests for model quality on holdout sales and for data leakage from the holdout set."""

import random
from collections import Counter
from datetime import date
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_df, make_sale
from tests.comparison import assert_rows, assert_tables_equal
from tests.shuffles import get_shuffled_columns
from tillhouse.analytics.customers import filter_attributed_sales
from tillhouse.models import recommendations
from tillhouse.models.categories import predict_categories
from tillhouse.models.customer_value import expected_spend, repeat_probability
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import FEATURES, segment_customers
from tillhouse.plans.silver import read_valid_sales

CUTOFF = date(2024, 10, 1)


@pytest.fixture
def silver(spark, sample_data):
    return read_valid_sales(spark, sample_data)


def backtest(model, silver, cutoff, label_columns=()) -> pd.DataFrame:
    """Return the model output, asserting that predictions are the same without the holdout sales."""
    results = []
    for sales_df in (silver, silver.where(f"transaction_date < '{cutoff}'")):
        result = model(sales_df, cutoff).toPandas()
        results.append(result.sort_values(list(result.columns[:2]), ignore_index=True))
    pd.testing.assert_frame_equal(
        *(r.drop(columns=list(label_columns)) for r in results), rtol=1e-9
    )
    assert not results[0].isna().any(axis=None)
    return results[0]


def test_segments_have_low_within_cluster_variance(silver):
    customers = segment_customers(silver).toPandas()
    log_features = np.log1p(customers[list(FEATURES)].astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.32 * scaled_features.size
    )


def test_repeat_probability_meets_auc_threshold_and_is_calibrated(silver):
    result = backtest(repeat_probability, silver, CUTOFF, ["bought_again"])
    num_positives = result.bought_again.sum()
    u_statistic = (
        result.probability.rank()[result.bought_again].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / (num_positives * (len(result) - num_positives)) >= 0.72
    assert result.probability.between(0, 1).all()
    assert result.probability.mean() == pytest.approx(
        result.bought_again.mean(), abs=0.15
    )


def test_expected_spend_approximates_total_and_identifies_top_spenders(silver):
    result = backtest(expected_spend, silver, CUTOFF, ["actual_spend"])
    actual = result.actual_spend.astype(float)
    assert (result.predicted_spend >= 0).all()
    assert result.predicted_spend.sum() == pytest.approx(actual.sum(), rel=0.25)
    top_quintile = result.predicted_spend.nlargest(len(result) // 5).index
    assert actual[top_quintile].sum() >= 0.45 * actual.sum()


def test_forecast_outperforms_mean_baseline(silver):
    result = backtest(forecast_revenue, silver, date(2024, 12, 4), ["actual_revenue"])
    actual = result.actual_revenue.astype(float)
    assert set(result.groupby("category").size()) == {28}
    assert (result.forecast_revenue >= 0).all()
    errors = (
        result[["forecast_revenue", "baseline_revenue"]].sub(actual, axis=0).abs().sum()
    )
    assert errors.forecast_revenue < errors.baseline_revenue


def test_forecast_outperforms_baseline_by_five_percent_on_large_dataset(spark, samples):
    forecast_df = forecast_revenue(
        read_valid_sales(spark, f"{samples}/sf0.1"), date(2024, 12, 4)
    )
    error_exprs = (
        f"sum(abs({prefix}_revenue - actual_revenue))"
        for prefix in ("forecast", "baseline")
    )
    forecast_error, baseline_error = forecast_df.selectExpr(*error_exprs).first()
    assert forecast_error <= 0.95 * baseline_error


def test_forecast_baseline_averages_revenue_over_all_days_of_history(spark):
    sales = [("Office", "2024-09-27"), ("Home", "2024-09-30"), ("Home", "2024-10-02")]
    sales += [("New", "2024-10-01"), (None, "2024-01-01")]
    silver = make_df(
        spark,
        [make_sale(category=category, transaction_date=day) for category, day in sales],
    )
    assert_rows(
        forecast_revenue(silver, CUTOFF, days=2).drop("forecast_revenue"),
        ("Office", date(2024, 10, 1), 0, 2.5),
        ("Office", date(2024, 10, 2), 0, 2.5),
        ("Home", date(2024, 10, 1), 0, 2.5),
        ("Home", date(2024, 10, 2), 10, 2.5),
    )


def test_category_accuracy_on_holdout_products(silver):
    holdout = predict_categories(silver).where("category IS NOT NULL").toPandas()
    assert set(holdout.product_id.str[-1]) == {"0", "5"}
    assert (holdout.predicted_category == holdout.category).mean() >= 0.75


def test_category_predictions_use_only_training_labels(spark):
    products = [
        ("P1", "red pen", "Office"),
        ("P2", "blue pen", "Office"),
        ("P3", "red mug", "Home"),
    ]
    products += [("P4", "green MUG", None), ("P5", "kite", "Toys"), ("P6", "🎁", None)]
    silver = make_df(
        spark,
        [make_sale(product_id=i, product_name=n, category=c) for i, n, c in products],
    )
    assert_rows(
        predict_categories(silver).select("product_id", "predicted_category"),
        ("P4", "Home"),
        ("P5", "Office"),
        ("P6", "Office"),
    )
    untrained_df = predict_categories(silver.where("product_id = 'P5'"))
    assert_rows(untrained_df.select("predicted_category"), (None,))


def test_recommendations_outperform_popularity_baseline(silver):
    result = backtest(recommend, silver, CUTOFF)
    sales = (
        filter_attributed_sales(silver)
        .select("customer_name", "product_id", "sale_date")
        .toPandas()
    )
    train = sales[sales.sale_date < CUTOFF]
    holdout = sales[sales.sale_date >= CUTOFF]
    purchase_history = train.groupby("customer_name").product_id.agg(set)
    buyer_counts = train.groupby("product_id").customer_name.nunique()
    popular_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_pairs = {
        (name, product)
        for name, purchased in purchase_history.items()
        for product in [
            product for product in popular_products if product not in purchased
        ][:10]
    }
    recommended_pairs = set(zip(result.customer_name, result.product_id))
    actual_pairs = set(zip(holdout.customer_name, holdout.product_id))

    assert len(recommended_pairs) == len(result) == 10 * len(purchase_history)
    assert not any(
        product in purchase_history[name] for name, product in recommended_pairs
    )
    assert result.groupby("customer_name").score.is_monotonic_decreasing.all()
    assert len(recommended_pairs & actual_pairs) > len(baseline_pairs & actual_pairs)


def test_recommendations_match_brute_force_scoring(spark, monkeypatch, configure):
    monkeypatch.setattr(recommendations, "RANKS_PER_PAGE", 1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(8)
    products = [f"P{number:02}" for number in range(60)]
    weights = [1 / (1 + number) for number in range(60)]
    baskets = [
        (f"C{n % 150}", set(rng.choices(products, weights, k=4))) for n in range(400)
    ]
    sales = [
        make_sale(transaction_id=f"T{number}", customer_name=name, product_id=product)
        for number, (name, basket) in enumerate(baskets)
        for product in basket
    ]
    purchase_history = {
        name: set().union(*(b for n, b in baskets if n == name)) for name, _ in baskets
    }
    basket_counts = Counter(product for _, basket in baskets for product in basket)
    buyer_counts = Counter(
        product for purchased in purchase_history.values() for product in purchased
    )
    pair_counts = Counter(
        pair for _, basket in baskets for pair in permutations(basket, 2)
    )

    def score(purchased: set[str], product: str) -> float:
        confidences = (
            pair_counts[p, product] / (basket_counts[p] + 10)
            for p in purchased
            if pair_counts[p, product] > 1
        )
        return max(confidences, default=0) + 0.3 * (
            buyer_counts[product] / len(purchase_history)
        )

    expected = [
        (name, rank, product)
        for name, purchased in purchase_history.items()
        for rank, product in enumerate(
            sorted(set(products) - purchased, key=lambda p: (-score(purchased, p), p))[
                :10
            ],
            start=1,
        )
    ]
    assert_rows(recommend(make_df(spark, sales), CUTOFF).drop("score"), *expected)


def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "RANKS_PER_PAGE", 7)
    purchases = [("Ann", number) for number in range(40)] + [
        ("Bo", 0),
        ("Bo", 98),
        ("Bo", 99),
    ]
    silver = make_df(
        spark,
        [make_sale(customer_name=name, product_id=f"P{n:02}") for name, n in purchases],
    )
    recommendations_df = recommend(silver, CUTOFF)
    assert_rows(
        recommendations_df.where("customer_name = 'Ann'").select("product_id"),
        ("P98",),
        ("P99",),
    )
    assert recommendations_df.where("customer_name = 'Bo'").count() == 10


def test_candidates_are_shuffled_in_pages_and_salting_preserves_results(
    spark, monkeypatch
):
    rng = random.Random(3)
    sales = [
        make_sale(
            transaction_id=f"T{basket}",
            customer_name=f"C{basket % 12}",
            product_id=f"P{product}",
        )
        for basket in range(40)
        for product in rng.sample(range(30), 5)
    ]
    recommendations_df = recommend(make_df(spark, sales), CUTOFF)
    shuffles = get_shuffled_columns(recommendations_df)
    assert {"customer_name", "entries", "lane"} in shuffles
    assert not any(
        {"customer_name", "product_id", "max"} <= columns for columns in shuffles
    )
    monkeypatch.setattr(recommendations, "OWNED_PER_LANE", 4)
    assert_tables_equal(recommend(make_df(spark, sales), CUTOFF), recommendations_df)


@pytest.mark.parametrize("days", [["2024-09-30"], ["2024-01-01", "2024-08-01"]])
def test_models_return_predictions_with_sparse_history(spark, days):
    sales = [make_sale(transaction_date=day) for day in days]
    silver = make_df(
        spark, [*sales, make_sale(customer_name="Bo", transaction_date=days[0])]
    )
    assert (
        repeat_probability(silver, CUTOFF).where("probability BETWEEN 0 AND 1").count()
        == 2
    )
    assert (
        expected_spend(silver, CUTOFF).where("predicted_spend BETWEEN 0 AND 10").count()
        == 2
    )
    assert segment_customers(silver).select("segment").distinct().count() == len(days)
