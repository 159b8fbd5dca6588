"""Product price history."""

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import named_exprs
from tillhouse.operators.history import build_validity_periods

PRICE_HISTORY = "product_price_history"


def build_price_history(silver: DataFrame) -> DataFrame:
    """Return one row per product and price validity period, using the highest price per timestamp."""
    observations = (
        silver.filter("transaction_date IS NOT NULL AND price IS NOT NULL")
        .groupBy("product_id", "transaction_date")
        .agg(*named_exprs(price="max(price)"))
    )
    return build_validity_periods(
        observations, "product_id", "transaction_date", "price"
    )
