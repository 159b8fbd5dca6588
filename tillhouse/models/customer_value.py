"""Predict each customer's repeat purchase probability and spend for the next quarter.

Both models are trained on the last quarter before the cutoff, using features as of its start, and
are then applied to features as of the cutoff. Actual outcomes after the cutoff are joined to the
result for evaluation only.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tillhouse.analytics.customers import filter_attributed_sales
from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.money import total
from tillhouse.session import materialize

QUARTER_DAYS = 92

# Half-lives, in days, for the exponential decay applied to past purchases.
RECENT, LONG_RUN = 45, 180

RIDGE_PENALTY = 1e-3


def repeat_probability(
    silver: DataFrame, cutoff: date, days: int = QUARTER_DAYS
) -> DataFrame:
    """Return each customer's purchase `probability` and outcome for the `days` from `cutoff`."""
    orders = _get_orders_before(silver, cutoff)
    probability_expr = _fit_glm(
        _build_training_set(orders, cutoff, days).selectExpr(
            "*", "double(bought) AS label", "1D AS weight"
        ),
        ["log1p(recent_orders)", "log1p(usual_orders)", "log1p(days_silent)"],
        "binomial",
    )
    return _with_outcome(
        _build_customer_features(orders, cutoff),
        filter_attributed_sales(silver),
        cutoff,
        days,
    ).select(
        "customer_name",
        "past_purchases",
        *named_exprs(bought_again="bought", probability=probability_expr),
    )


def expected_spend(
    silver: DataFrame, cutoff: date, days: int = QUARTER_DAYS
) -> DataFrame:
    """Return each customer's predicted and actual spend for the `days` from `cutoff`.

    The model is linear, so it extrapolates to very large customers. They are down-weighted for
    their higher variance so that they do not dominate the fit.
    """
    orders = _get_orders_before(silver, cutoff)
    spend_expr = _fit_glm(
        _build_training_set(orders, cutoff, days).selectExpr(
            "*", "double(spend) AS label", "1 / (1 + usual_orders) AS weight"
        ),
        ["recent_orders", "usual_orders", "usual_spend"],
        "gaussian",
    )
    return _with_outcome(
        _build_customer_features(orders, cutoff),
        filter_attributed_sales(silver),
        cutoff,
        days,
    ).select(
        "customer_name",
        "past_spend",
        *named_exprs(
            actual_spend="spend", predicted_spend=f"greatest({spend_expr}, 0)"
        ),
    )


def _get_orders_before(silver: DataFrame, cutoff: date) -> DataFrame:
    history = filter_attributed_sales(silver).filter(f"sale_date < DATE '{cutoff}'")
    orders = history.groupBy("customer_name", "transaction_id", "sale_date").agg(
        *named_exprs(total_amount=total("total_amount"))
    )
    return materialize(orders, "orders")


def _build_customer_features(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and spend features per customer from orders before `as_of`.

    Rates are normalised per quarter of observed time, so they compare across history lengths.
    """
    first_day = orders.selectExpr("min(sale_date)").first()[0] or as_of
    observed_days = max((as_of - first_day).days, 1)
    age_days = f"datediff(DATE '{as_of}', sale_date)"

    def decayed_rate_sql(amount: str, half_life: int) -> str:
        exposure = half_life / math.log(2) * (1 - 0.5 ** (observed_days / half_life))
        return f"sum({amount} * pow(0.5, {age_days} / {half_life})) * {QUARTER_DAYS / exposure}D"

    return (
        orders.filter(f"{age_days} > 0")
        .groupBy("customer_name")
        .agg(
            *named_exprs(
                past_purchases="count(DISTINCT transaction_id)",
                past_spend="sum(total_amount)",
                days_silent=f"min({age_days})",
                recent_orders=decayed_rate_sql("1", RECENT),
                usual_orders=decayed_rate_sql("1", LONG_RUN),
                usual_spend=decayed_rate_sql("total_amount", LONG_RUN),
            )
        )
    )


def _build_training_set(orders: DataFrame, cutoff: date, days: int) -> DataFrame:
    start = cutoff - timedelta(days)
    return _with_outcome(_build_customer_features(orders, start), orders, start, days)


def _with_outcome(
    features_df: DataFrame, sales: DataFrame, start: date, days: int
) -> DataFrame:
    outcomes = (
        sales.filter(
            f"sale_date >= DATE '{start}' AND sale_date < DATE '{start + timedelta(days)}'"
        )
        .groupBy("customer_name")
        .agg(*named_exprs(outcome=total("total_amount")))
    )
    return features_df.join(outcomes, "customer_name", "left").select(
        "*", *named_exprs(bought="outcome IS NOT NULL", spend="coalesce(outcome, 0)")
    )


def _fit_glm(labelled_df: DataFrame, features: Sequence[str], family: str) -> str:
    """Fit a GLM of `label` on the SQL `features` and return its prediction as a SQL expression."""
    features_expr = f"array({', '.join(features)}) AS features"
    training_df = materialize(
        labelled_df.selectExpr(features_expr, "label", "weight"), "examples"
    )
    min_label, max_label = training_df.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return f"{min_label or 0.0}D"
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4
    ).fit(training_df.withColumn("features", array_to_vector("features")))
    terms = (
        f"{coef}D * {feature}" for coef, feature in zip(model.coefficients, features)
    )
    linear_predictor = " + ".join([f"{model.intercept}D", *terms])
    return (
        f"1 / (1 + exp(-({linear_predictor})))"
        if family == "binomial"
        else linear_predictor
    )
