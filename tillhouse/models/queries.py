"""Queries that train the models on a data directory and backtest them on the end of its year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.models.categories import predict_categories
from tillhouse.models.customer_value import expected_spend, repeat_probability
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import segment_customers
from tillhouse.plans.silver import read_valid_sales

LAST_QUARTER = date(2024, 10, 1)
LAST_FOUR_WEEKS = date(2024, 12, 4)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchases, spend and savings."""
    return cast_decimals_to_double(segment_customers(read_valid_sales(spark, data_dir)))


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Return each customer's repurchase probability and outcome for the quarter from `cutoff`."""
    return repeat_probability(read_valid_sales(spark, data_dir), cutoff)


def lifetime_value_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Return each customer's predicted and actual spend for the quarter from `cutoff`."""
    return cast_decimals_to_double(
        expected_spend(read_valid_sales(spark, data_dir), cutoff)
    )


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_FOUR_WEEKS
) -> DataFrame:
    """Return each category's forecast and actual daily revenue for the 28 days from `cutoff`."""
    return cast_decimals_to_double(
        forecast_revenue(read_valid_sales(spark, data_dir), cutoff)
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product names for uncategorised products and a holdout set."""
    return predict_categories(read_valid_sales(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER
) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought before `cutoff`."""
    return recommend(read_valid_sales(spark, data_dir), cutoff)
