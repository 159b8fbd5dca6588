"""Predict product categories from product names.

Each word in a name scores the categories it appeared in by its relative frequency in each. A word
such as "hose" strongly predicts one category, while a brand or "large" carries little signal.
The model is a table and is applied by a join, so the vocabulary may be as large as the catalogue.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import named_exprs
from tillhouse.functions.text import extract_words
from tillhouse.operators.joins import salted_join, match
from tillhouse.session import materialize

# Pseudocount added to each word's total, so that a word seen once gets only half the weight.
SHRINKAGE = 1

# Hold out about 20% of the products from training to evaluate the model.
HOLDOUT_CONDITION = "right(product_id, 1) IN ('0', '5')"


def predict_categories(
    silver: DataFrame, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Return a `predicted_category` for uncategorised products and those in the holdout set."""
    products = materialize(
        silver.filter("product_name IS NOT NULL")
        .select("product_id", "product_name", "category")
        .distinct(),
        "items",
    )
    is_training = f"category IS NOT NULL AND NOT ({holdout_condition})"
    to_predict = products.filter(f"NOT ({is_training})")
    predictions = classify_product_names(
        to_predict.select("product_name").distinct(), products.filter(is_training)
    )
    return match(to_predict, predictions, ["product_name"], "left")


def classify_product_names(names: DataFrame, training_df: DataFrame) -> DataFrame:
    """Predict the most likely category for each `product_name` from the labelled `training_df`.

    Names with no known words fall back to the most frequent `category`.
    """
    word_expr = (
        f"explode(array_distinct({extract_words('lower(product_name)')})) AS word"
    )
    # Cast to decimal so that scores do not depend on summation order.
    weight_expr = f"CAST(count / (sum(count) OVER (PARTITION BY word) + {SHRINKAGE}) AS DECIMAL(8, 7))"
    word_weights = materialize(
        training_df.selectExpr("category", word_expr)
        .groupBy("word", "category")
        .count()
        .select("word", "category", *named_exprs(vote=weight_expr)),
        "word-votes",
    )
    top_categories = (
        salted_join(
            names.selectExpr("product_name", word_expr),
            {("word",): word_weights},
            "inner",
        )
        .groupBy("product_name", "category")
        .agg(*named_exprs(score="sum(vote)"))
        .groupBy("product_name")
        .agg(*named_exprs(best="min(struct(-score, category)).category"))
    )
    fallback_category = (
        training_df.groupBy("category")
        .count()
        .selectExpr("min(struct(-count, category))")
    )
    return (
        names.join(top_categories, "product_name", "left")
        .withColumn("commonest", fallback_category.scalar())
        .select(
            "product_name",
            *named_exprs(predicted_category="coalesce(best, commonest.category)"),
        )
    )
