"""Quality scores from a regularised quadratic discriminant over document statistics.

Each class is a Gaussian over the transformed statistics. Its covariance is shrunk towards the mean
of both covariances and then towards the features' variances (after Friedman, "Regularized
discriminant analysis", 1989). Fitting is one aggregation over all labelled rows. Scoring is a SQL
expression with coefficients precomputed from the Cholesky factors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.statistics import join_quality_labels

ACCEPT_THRESHOLD = 0.3

# Smooth with pseudocounts equal to ten typical words, so one unusual character cannot dominate a
# short text's score. The square root stabilizes the variance across small and large ratios.
_WORDS = "(n_words + 10)"
_CHARS = "(word_chars + 60)"
_RATIO_EXPRS = (
    f"n_symbols / {_CHARS}",
    f"n_marks / {_CHARS}",
    f"(n_stops + 2) / {_CHARS}",
    f"(n_capitals + 2) / {_CHARS}",
    f"n_repeat_words / {_WORDS}",
    f"n_stutters / {_WORDS}",
    f"n_symbol_words / {_WORDS}",
    f"(n_capital_words + 1) / {_WORDS}",
    "n_dup_lines / (n_lines + 4)",
)
FEATURES = (
    *(f"sqrt({ratio} + 0.01D)" for ratio in _RATIO_EXPRS),
    f"ln({_CHARS} / {_WORDS})",
)


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: mean, lower Cholesky factor of the covariance, and prior."""

    mean: np.ndarray
    factor: np.ndarray
    prior: float

    def log_density(self, features: list[str]) -> str:
        """Return SQL for log(prior * density), up to a constant shared by all classes."""
        whitening = np.tril(np.linalg.inv(self.factor))
        whitened_exprs = (
            " + ".join(
                f"{weight:.17e} * {name}"
                for weight, name in zip(row, features)
                if weight
            )
            + f" + {-row @ self.mean:.17e}"
            for row in whitening
        )
        mahalanobis = " + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)
        return f"({np.log(self.prior / np.diag(self.factor).prod()):.17e} - ({mahalanobis}) / 2)"


@dataclass(frozen=True)
class Discriminant:
    """Class-conditional Gaussians for documents labelled 0 (`poor`) and 1 (`good`)."""

    poor: Gaussian
    good: Gaussian


def fit_discriminant(
    doc_stats: DataFrame,
    labels: DataFrame,
    pooling: float = 0.25,
    shrinkage: float = 0.02,
) -> Discriminant:
    """Fit on all rows of `doc_stats` (see `with_statistics`) that have a `quality` in `labels`.

    `pooling` is the weight of the classes' mean covariance and `shrinkage` that of the variances.
    If either class is missing, every document's score is the smoothed fraction of good labels,
    which is 0.5 when there are no labels.
    """
    n_features = len(FEATURES)
    upper = np.triu_indices(n_features + 1)
    terms = [f"{term} AS x{i}" for i, term in enumerate((*FEATURES, "1D"))]
    products = ", ".join(f"sum(x{a} * x{b})" for a, b in zip(*upper))
    examples = join_quality_labels(doc_stats, labels).selectExpr("quality", *terms)
    moments = np.zeros((2, n_features + 1, n_features + 1))
    for quality, sums in (
        examples.groupBy("quality").agg(F.expr(f"array({products})")).collect()
    ):
        moments[quality][upper] = moments[quality].T[upper] = sums

    counts = moments[:, -1, -1]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return Discriminant(
            *(
                Gaussian(np.zeros(n_features), np.eye(n_features), prior)
                for prior in priors
            )
        )
    means, covariances = zip(*map(_compute_mean_and_covariance, moments))
    pooled = np.mean(covariances, axis=0)
    variances = np.diag(
        np.diag(_compute_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-6
    )
    classes = []
    for mean, covariance, prior in zip(means, covariances, priors):
        shrunk = (1 - shrinkage) * (
            (1 - pooling) * covariance + pooling * pooled
        ) + shrinkage * variances
        classes.append(Gaussian(mean, np.linalg.cholesky(shrunk), prior))
    return Discriminant(*classes)


def score_quality(
    doc_stats: DataFrame, model: Discriminant, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, 1 if `score` >= `threshold`.

    Scores depend only on text statistics, so identical texts score the same. Null and empty texts
    score like a few typical words; rejecting short texts is left to the quality rules.
    """
    feature_refs = [f"x[{i}]" for i in range(len(FEATURES))]
    log_odds = f"{model.good.log_density(feature_refs)} - {model.poor.log_density(feature_refs)}"
    # Bind the features to a lambda variable so each is computed once, without temporary columns.
    score = f"transform(array(array({', '.join(FEATURES)})), x -> 1 / (1 + exp(-({log_odds}))))[0]"
    scored = doc_stats.withColumn("score", F.expr(score))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _compute_mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute mean and covariance from summed feature products. The last feature must be 1."""
    averages = moments / moments[-1, -1]
    mean = averages[-1, :-1]
    return mean, averages[:-1, :-1] - np.outer(mean, mean)
