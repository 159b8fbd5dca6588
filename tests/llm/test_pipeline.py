"""Tests for the corpus pipeline and for all queries on empty tables."""

import inspect

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.test_jaccard import find_expected_pairs, make_shingles
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    encode_with_reference,
    read_sample_column,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.secret_candidates import REDACTED
from tillhouse.llm.tokens import BYTE_BPE
from tillhouse.session import materialize
from tillhouse.sources.datasets import read_dataset

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_corpus(sample_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_data}/{name}").empty_table(), data_dir / name
        )
    return str(data_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_stages_run_in_order_and_only_latest_output_is_retained(
    spark, sample_data, scratch_tables, monkeypatch
):
    scratch_snapshots = []

    def drop_first(spark, docs, sf_dir):
        scratch_snapshots.append(scratch_tables())
        return docs.filter(f"doc_id >= {len(scratch_snapshots)}")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_first) for name in "abc"]
    )
    assert corpus_pipeline.run(spark, sample_data).selectExpr(
        "min(doc_id)"
    ).first() == (3,)
    assert [*scratch_snapshots, scratch_tables()] == [[], ["a"], ["b"], ["c"]]


def test_each_stage_transforms_previous_stage_output(spark, sample_data):
    sample_df = read_dataset(spark, sample_data, "documents")
    edge_case_rows = [
        (-1 - i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = sample_df.union(spark.createDataFrame(edge_case_rows * 2, sample_df.schema))
    stage_dfs = [
        with_conflicting_columns(docs, "row", "score", "kept", "secrets", "n_words")
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_data), name))
    segments_df = stage_dfs.pop()
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, quality_filtered, rule_filtered, deduplicated, redacted = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    quality_labels = read_sample_column(sample_data, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                (doc_id in quality_filtered) == label
                for doc_id, label in quality_labels.items()
            ]
        )
        > 0.99
    )
    assert (
        raw.items()
        > quality_filtered.items()
        > rule_filtered.items()
        > deduplicated.items()
    )
    valid_length_ids = {
        doc_id
        for doc_id, text in quality_filtered.items()
        if len((text or "").split()) >= 50
    }
    assert rule_filtered.keys() <= valid_length_ids and len(rule_filtered) > 0.99 * len(
        valid_length_ids
    )

    shingle_sets = [make_shingles(text, 5) for text in deduplicated.values()]
    assert not find_expected_pairs(shingle_sets, 75)
    assert len(deduplicated) > 0.8 * len(rule_filtered)

    changed_ids = {
        doc_id for doc_id in deduplicated if redacted[doc_id] != deduplicated[doc_id]
    }
    assert (
        changed_ids
        == {doc_id for doc_id in redacted if REDACTED in redacted[doc_id]}
        != set()
    )
    assert (
        stage_dfs[-1].filter("n_chars <> length(text) OR text LIKE '%AKIA%'").isEmpty()
    )

    assert dict(segments_df.groupBy("doc_id").sum("length").collect()) == {
        doc_id: len(encode_with_reference(BYTE_BPE, text)) + 1
        for doc_id, text in redacted.items()
    }
