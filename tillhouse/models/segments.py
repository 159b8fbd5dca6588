"""Customer segmentation with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import named_exprs
from tillhouse.plans.gold import CUSTOMER_METRICS
from tillhouse.session import run_concurrently, materialize

FEATURES = (
    "total_purchases",
    "unique_categories_bought",
    "total_spent",
    "total_savings",
)

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3


def segment_customers(
    silver: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return the `FEATURES` and assigned `segment` of each customer with a non-null name.

    Features are log-transformed and standardised, so that neither their units nor a few very
    large customers dominate the clustering.
    """
    customers = materialize(
        CUSTOMER_METRICS.compute(silver.filter("customer_name IS NOT NULL")).select(
            "customer_name",
            *named_exprs(**{name: f"coalesce({name}, 0)" for name in FEATURES}),
        ),
        "customers",
    )
    log_exprs = [f"log1p(greatest(double({name}), 0))" for name in FEATURES]
    moments = customers.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}))" for x in log_exprs)
    ).first()
    scaled_features = ", ".join(
        f"({x} - {mean}D) / {sd}D" for x, (mean, sd) in zip(log_exprs, moments) if sd
    )
    if not scaled_features:
        return customers.selectExpr("*", "0 AS segment")

    features_df = customers.withColumn(
        "features", array_to_vector(F.expr(f"array({scaled_features})"))
    )
    estimators = (
        KMeans(
            k=num_segments,
            seed=seed + offset,
            maxIter=50,
            tol=0.01,
            predictionCol="segment",
        )
        for offset in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        silver.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
