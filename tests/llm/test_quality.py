"""Tests for document statistics, the quality classifier and the quality rules."""

import random
import re
from collections import Counter
from importlib.resources import files
from operator import methodcaller

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows, assert_tables_equal, run_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_and_long_texts,
    make_random_text,
    make_rows_df,
    read_sample_column,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.quality_classifier import FEATURES, fit_discriminant, score_quality
from tillhouse.llm.quality_rules import apply_rules, fit_rules, classify_texts
from tillhouse.llm.statistics import (
    join_quality_labels,
    compute_text_statistics,
    materialize_statistics,
    with_statistics,
)


def compute_expected_statistics(text: str | None) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_stutters": sum(a == b for a, b in zip(words, words[1:])),
    }


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, quality int")


@pytest.fixture(scope="module")
def corpus(spark):
    """Return statistics for 600 texts (every sixth corrupted) and labels for the first half."""
    rng = random.Random(6)
    corruptions = [
        str.upper,
        methodcaller("replace", " ", " | "),
        methodcaller("replace", "e", "#"),
    ]
    texts = [make_random_text(rng, rng.randint(60, 300)) for _ in range(600)]
    texts[::6] = [rng.choice(corruptions)(text) for text in texts[::6]]
    labels = make_labels_df(
        spark, ((doc_id, int(doc_id % 6 > 0)) for doc_id in range(300))
    )
    return materialize_statistics(make_documents_df(spark, texts)), labels


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text("ab \n\r#é\xa0\0", max_size=40), min_size=1))
@example(["a\0", "a"])
def test_statistics_match_reference_for_arbitrary_texts(texts):
    for text, actual in zip(
        texts, compute_text_statistics(pa.array(texts, pa.string())).to_pylist()
    ):
        assert compute_expected_statistics(text).items() <= actual.items()


def test_statistics_match_reference_for_edge_case_and_long_texts(spark):
    texts = make_edge_case_and_long_texts()
    rows = with_statistics(
        with_conflicting_columns(make_documents_df(spark, texts), "n_words", "row")
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = compute_expected_statistics(texts[row.doc_id]) | {"row": "mine"}
        assert expected.items() <= row.asDict().items()


def test_rules_match_sql_and_labels_on_sample_data(spark, sample_data):
    results = queries.rule_verdicts(spark, sample_data).toArrow()
    statement = files("tillhouse.llm").joinpath("sql/rule_statistics.sql").read_text()
    assert_tables_equal(
        results.drop_columns(["kept", "anomaly"]), run_sql(statement, sample_data)
    )
    labels = read_sample_column(sample_data, "labels", "doc_id", "quality")
    rows = [row for row in results.to_pylist() if row["doc_id"] in labels]
    assert not any(row["kept"] for row in rows if row["base_failed"])
    label_matches = [
        row["kept"] == labels[row["doc_id"]] for row in rows if not row["base_failed"]
    ]
    assert np.mean(label_matches) > 0.99


def test_forest_separates_corrupted_from_clean_unlabelled_documents(corpus):
    stats_df, labels = corpus
    classified_df = apply_rules(stats_df, fit_rules(stats_df, labels)).filter(
        "doc_id >= 300"
    )
    assert classified_df.filter("kept <> (doc_id % 6 > 0)").count() <= 3


def test_classifier_accuracy_on_held_out_documents(spark, sample_data):
    labels = read_sample_column(sample_data, "labels", "doc_id", "quality")
    rows = queries.quality_scores(spark, sample_data).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert {labels[row.doc_id] for row in held_out} == {0, 1}
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.97


def test_scores_match_numpy_reference_with_covariance_shrinkage(spark, corpus):
    stats_df, _ = corpus
    labels = make_labels_df(spark, ((doc_id, doc_id % 2) for doc_id in range(600)))
    scored_df = score_quality(stats_df, fit_discriminant(stats_df, labels, 0.5, 0.1))
    rows = scored_df.orderBy("doc_id").selectExpr("score", *FEATURES).collect()
    scores = np.array(rows)[:, 0]
    features = np.array(rows)[:, 1:]

    class_covs = [np.cov(features[label::2].T, bias=True) for label in (0, 1)]
    log_densities = []
    for label in (0, 1):
        shrunk_cov = 0.9 * (
            class_covs[label] / 2 + sum(class_covs) / 4
        ) + 0.1 * np.diag(features.var(axis=0) + 1e-6)
        centered = features - features[label::2].mean(axis=0)
        squared_distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(shrunk_cov), centered
        )
        log_densities.append(
            -(squared_distances + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    assert scores == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities)), abs=1e-6
    )


def test_edge_case_rows_are_classified_and_scored(spark, corpus):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    docs = with_conflicting_columns(
        make_rows_df(spark, rows), "score", "kept", "quality", "x", "step"
    )
    model = fit_rules(*corpus, trees=5)
    classified_df = apply_rules(with_statistics(docs), model)
    assert_tables_equal(classify_texts(docs, model), classified_df)
    scored_rows = score_quality(classified_df, fit_discriminant(*corpus)).collect()
    assert len(scored_rows) == len(rows)
    assert all(0 <= row.score <= 1 and row.kept is False for row in scored_rows)
    assert len({(row.text, row.score) for row in scored_rows}) == len(
        set(EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(1, 1), (1, 1), (2, 1), (3, None), (None, 0), (4, 7), (9_999, 0)], 0.75),
        ([(1, 0), (1, 1), (2, 0)], 0.25),
    ],
)
def test_score_is_constant_when_a_class_is_missing(spark, corpus, labels, score):
    stats_df = corpus[0]
    labels = make_labels_df(spark, labels)
    scored_df = score_quality(stats_df, fit_discriminant(stats_df, labels))
    assert_rows(scored_df.selectExpr("round(score, 9)").distinct(), (score,))
    classified_df = apply_rules(stats_df, fit_rules(stats_df, labels, trees=20))
    assert classified_df.filter("doc_id % 6 > 0 AND NOT kept").isEmpty()


def test_label_join_spreads_skewed_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    docs = spark.range(0, 1_600, 1, 16).selectExpr(
        "7L AS doc_id", "'the same text' AS text"
    )
    labels = spark.createDataFrame(
        [(7, 1), (7, 0), (None, 1)], "doc_id long, quality int"
    )
    labelled_df = join_quality_labels(materialize_statistics(docs), labels)

    assert_rows(labelled_df.groupBy("doc_id", "quality").count(), (7, 0, 1_600))
    assert (
        max(Counter(labelled_df.selectExpr("spark_partition_id()").collect()).values())
        <= 800
    )
