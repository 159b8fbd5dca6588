"""Quality filtering with two fixed rules and an isolation forest over document statistics.

The trees split good documents at random thresholds within each statistic's range over the corpus.
An outlier is isolated after few splits, so a short mean path length marks it as anomalous
(Liu, Ting and Zhou, "Isolation forest", 2008). Training only on good documents prevents common
kinds of low-quality text from being scored as normal.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, to_contiguous_array
from tillhouse.llm.statistics import STATISTICS, join_quality_labels, with_statistics
from tillhouse.llm.trees import Forest, Split, fit_forest
from tillhouse.session import ship_package

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_FAILURE_CONDITION = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)

# Thresholds are calibrated on a histogram of the scores with this many bins.
SCORE_STEPS = 10_000

# The features that the trees split on, as (numerator, denominator) column pairs.
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_marks", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_words", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_stutters", "n_words"),
    ("n_symbol_words", "n_words"),
)


@dataclass(frozen=True)
class RuleModel:
    """An isolation forest with normalized path lengths in its leaves, and a rejection threshold."""

    forest: Forest
    threshold: float


def fit_rules(
    doc_stats: DataFrame,
    labels: DataFrame,
    trees: int = 100,
    rows_per_tree: int = 2_048,
    sample_rows: int = 20_000,
    seed: int = 0,
) -> RuleModel:
    """Fit on `doc_stats` (see `materialize_statistics`) and the `quality` in `labels`.

    The trees are trained on a hash sample of at most `sample_rows` good documents. Feature ranges
    cover all documents with at least `MIN_WORDS` words. The threshold minimizes errors on all
    labelled documents that pass the fixed rules, with ties broken towards fewer rejections. If
    there are no good documents to train on, only the fixed rules apply.
    """
    labelled = join_quality_labels(doc_stats, labels).filter(
        f"NOT ({BASE_FAILURE_CONDITION})"
    )
    good_docs = labelled.filter("quality = 1").orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    )
    sample = _compute_ratios(
        to_contiguous_array(
            good_docs.limit(sample_rows).select(F.struct(*STATISTICS)).toArrow()[0]
        )
    )
    ratios = (
        f"{numerator} / greatest({denominator}, 1)"
        for numerator, denominator in RATIO_FEATURES
    )
    bounds = (f"array(nvl(min({ratio}), 0), nvl(max({ratio}), 0))" for ratio in ratios)
    low, high = np.array(
        doc_stats.filter(f"n_words >= {MIN_WORDS}").selectExpr(*bounds).first()
    ).T
    forest = _fit_isolation_forest(
        sample, low, high, trees, min(rows_per_tree, len(sample)), seed
    )
    if not len(sample):
        return RuleModel(forest, math.inf)

    score_bin = F.floor(
        _anomaly_score_column(doc_stats.sparkSession, forest) * SCORE_STEPS
    ).alias("step")
    histogram = np.zeros((2, SCORE_STEPS + 1), np.int64)
    bin_counts = (
        labelled.select("quality", score_bin).groupBy("quality", "step").count()
    )
    for quality, bin_index, count in bin_counts.collect():
        histogram[quality, bin_index] = count
    return RuleModel(forest, _find_best_threshold(*histogram))


def apply_rules(doc_stats: DataFrame, model: RuleModel) -> DataFrame:
    """Add `base_failed`, `anomaly` (0 to 1, higher is more anomalous) and `kept` to each row.

    A document fails the fixed rules if it has fewer than 50 words (including null or empty text) or
    more than half its words in repeated windows. Others are kept if they score below the threshold.
    """
    anomaly = _anomaly_score_column(doc_stats.sparkSession, model.forest)
    return _with_filter_flags(doc_stats.withColumn("anomaly", anomaly), model)


def classify_texts(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Equivalent to `apply_rules(with_statistics(docs), model)`, with half the Python workers."""
    scorer = _make_scorer(docs.sparkSession, model.forest)
    return _with_filter_flags(with_statistics(docs, anomaly=scorer), model)


def _with_filter_flags(scored: DataFrame, model: RuleModel) -> DataFrame:
    passes_rules = ~F.expr(BASE_FAILURE_CONDITION) & (
        F.col("anomaly") < model.threshold
    )
    return scored.withColumns(
        {"base_failed": F.expr(BASE_FAILURE_CONDITION), "kept": passes_rules}
    )


def _fit_isolation_forest(
    sample: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    trees: int,
    rows_per_tree: int,
    seed: int,
) -> Forest:
    rng = np.random.default_rng(seed)
    splittable_features = np.flatnonzero(low < high)
    # The mean depth at which a random tree isolates one of n rows, for n up to `rows_per_tree`.
    expected_depth = np.concatenate(
        ([0.0, 0.0], 2 * np.cumsum(1 / np.arange(2, rows_per_tree + 2)))
    )

    def choose_split(rows: np.ndarray) -> Split | None:
        if not len(splittable_features):
            return None
        feature = splittable_features[rng.integers(len(splittable_features))]
        return feature, rng.uniform(low[feature], high[feature])

    def normalize_path_length(rows: np.ndarray, depth: int) -> float:
        return (
            (depth + expected_depth[len(rows)]) / expected_depth[rows_per_tree]
            if rows_per_tree > 1
            else 1.0
        )

    subsamples = (rng.permutation(len(sample))[:rows_per_tree] for _ in range(trees))
    return fit_forest(
        sample,
        subsamples,
        choose_split,
        normalize_path_length,
        (rows_per_tree - 1).bit_length(),
    )


def _anomaly_score_column(spark: SparkSession, forest: Forest) -> Column:
    return F.arrow_udf(_make_scorer(spark, forest), "double")(F.struct(*STATISTICS))


def _make_scorer(spark: SparkSession, forest: Forest) -> Callable[[pa.Array], pa.Array]:
    ship_package(spark)
    broadcast_forest = spark.sparkContext.broadcast(forest)

    def compute_anomaly_scores(statistics: pa.Array) -> pa.Array:
        return pa.array(
            2.0 ** -broadcast_forest.value.mean_value(_compute_ratios(statistics))
        )

    return compute_anomaly_scores


def _find_best_threshold(poor_counts: np.ndarray, good_counts: np.ndarray) -> float:
    """Return the midpoint of the highest contiguous range of thresholds that minimize errors."""
    errors = (
        lengths_to_offsets(poor_counts)
        + good_counts.sum()
        - lengths_to_offsets(good_counts)
    )
    best_bins = np.flatnonzero(errors == errors.min())
    highest_range = np.split(best_bins, np.flatnonzero(np.diff(best_bins) > 1) + 1)[-1]
    return float(highest_range.mean()) / SCORE_STEPS


def _compute_ratios(statistics: pa.StructArray) -> np.ndarray:
    counts = dict(zip(STATISTICS, map(np.asarray, statistics.flatten())))
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in RATIO_FEATURES
        ]
    )
