"""Tests for retrieval-based sequence packing and shuffling into shards."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal
from tests.llm.texts import (
    make_documents_df,
    encode_with_reference,
    make_edge_case_and_long_texts,
    make_random_text,
    make_rows_df,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import pack_by_retrieval, assemble_sequences
from tillhouse.llm.retrieval import K1, B, InvertedIndex, compute_corpus_statistics
from tillhouse.llm.sharding import permute, shuffle_into_shards, write_shards
from tillhouse.llm.tasks import with_partition_hash
from tillhouse.llm.tokens import BYTE_BPE
from tillhouse.session import materialize


def test_packing_includes_every_token_once_and_fills_sequences(spark):
    rng = random.Random(2)
    texts = make_edge_case_and_long_texts() + [
        make_random_text(rng, rng.randint(1, 80)) for _ in range(300)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "shard", "ids", "start"
    )
    segments_df = materialize(
        pack_by_retrieval(docs, window=64, shard_bytes=50_000), "pieces"
    )

    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(bytes)
    for segment in segments_df.orderBy("start").collect():
        assert (
            segment.start == len(tokens_by_doc[segment.doc_id])
            and len(segment.ids) == 4 * segment.length > 0
        )
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*encode_with_reference(BYTE_BPE, text), 0]
        for doc_id, text in enumerate(texts)
    }
    for segment in segments_df.orderBy("offset").collect():
        assert 4 * segment.offset == len(sequences[segment.sequence_id])
        assert segment.doc_tokens == len(tokens_by_doc[segment.doc_id])
        sequences[segment.sequence_id] += segment.ids
    shard_ids = {sequence_id >> 32 for sequence_id in sequences}
    assert sum(len(ids) != 4 * 64 for ids in sequences.values()) <= len(shard_ids) > 1
    assert dict(
        assemble_sequences(segments_df, 64).select("sequence_id", "ids").collect()
    ) == {
        sequence_id: ids.ljust(4 * 64, b"\0") for sequence_id, ids in sequences.items()
    }
    assert_tables_equal(
        pack_by_retrieval(docs.repartition(3), window=64, shard_bytes=50_000),
        segments_df,
    )


def test_rows_with_null_and_duplicate_ids_are_all_packed(spark):
    segments_df = pack_by_retrieval(
        make_rows_df(spark, [(None, "a"), (None, None), (1, "b"), (1, "b")])
    )
    assert Counter(segments_df.select("doc_id", "length").collect()) == {
        (None, 2): 1,
        (None, 1): 1,
        (1, 2): 2,
    }


def test_documents_on_same_topic_are_packed_together(spark):
    rng = random.Random(3)
    topics = [make_random_text(rng, 40).lower().split() for _ in range(10)]
    texts = [" ".join(rng.choices(topics[doc_id % 10], k=20)) for doc_id in range(400)]
    segments_df = pack_by_retrieval(
        make_documents_df(spark, texts), window=256, shard_bytes=30_000
    )
    topic_counts = (
        segments_df.groupBy("sequence_id")
        .agg(F.expr("count(DISTINCT doc_id % 10)"))
        .collect()
    )
    assert np.mean([count == 1 for _, count in topic_counts]) > 0.7


def test_scores_match_bm25_with_corpus_wide_statistics(spark):
    rng = random.Random(4)
    texts = [make_random_text(rng, rng.randint(1, 40), "ab") for _ in range(60)]
    tokenized_docs = [re.findall("[ab]+", text.lower()) for text in texts]
    doc_freqs = Counter(term for terms in tokenized_docs for term in set(terms))

    def compute_bm25(query: list[str], doc: list[str]) -> float:
        length_norm = K1 * (
            1 - B + B * len(doc) / np.mean([len(terms) for terms in tokenized_docs])
        )
        return sum(
            math.log(
                1
                + (len(tokenized_docs) - doc_freqs[term] + 0.5)
                / (doc_freqs[term] + 0.5)
            )
            * (doc.count(term) * (K1 + 1) / (doc.count(term) + length_norm))
            for term in set(query)
        )

    index = InvertedIndex(
        pa.array(texts[:40]), compute_corpus_statistics(make_documents_df(spark, texts))
    )
    for query_id in range(40):
        expected = [
            compute_bm25(tokenized_docs[query_id], doc) for doc in tokenized_docs[:40]
        ]
        assert index.search(query_id) == pytest.approx(expected, rel=1e-5)


def test_duplicate_texts_are_spread_across_shards(spark):
    segments_df = pack_by_retrieval(
        make_documents_df(spark, ["the same text"] * 3_000), shard_bytes=42_300
    )
    shard_sizes = [
        size
        for _, size in segments_df.groupBy(F.shiftright("sequence_id", 32))
        .count()
        .collect()
    ]
    assert len(shard_sizes) == 10 and max(shard_sizes) < 400


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_spread_across_shards(spark, doc_id):
    docs = make_rows_df(
        spark, [(doc_id, "the same text")] * 2_999 + [(8, "the same text")]
    )
    segments_df = materialize(pack_by_retrieval(docs, shard_bytes=42_300), "pieces")
    shard_sizes = [
        size
        for _, size in segments_df.groupBy(F.shiftright("sequence_id", 32))
        .count()
        .collect()
    ]
    assert len(shard_sizes) == 10 and max(shard_sizes) < 400
    assert dict(segments_df.groupBy("doc_id").count().collect()) == {
        doc_id: 2_999,
        8: 1,
    }
    assert_tables_equal(
        pack_by_retrieval(docs.repartition(3), shard_bytes=42_300), segments_df
    )


def test_duplicate_rows_get_distinct_partition_hashes(spark):
    duplicates_df = spark.range(150_000).selectExpr(
        "bigint(NULL) AS doc_id", "'' AS text"
    )
    counts_df = with_partition_hash(duplicates_df).selectExpr(
        "count(*)", "count(DISTINCT lot)"
    )
    assert counts_df.first() == (150_000, 150_000)


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1_000, 10_001])
def test_feistel_network_with_cycle_walking_is_a_permutation(spark, count):
    positions = (
        spark.range(count)
        .select(permute(F.col("id"), count, seed=5))
        .toArrow()
        .column(0)
    )
    assert sorted(positions.to_pylist()) == list(range(count))
    if count >= 1_000:
        assert abs(np.corrcoef(positions, np.arange(count))[0, 1]) < 0.1


def test_permutation_scales_to_a_trillion_rows(spark):
    count = 10**12 + 1
    positions_df = spark.range(count - 5_000, count).select(
        permute(F.col("id"), count).alias("at")
    )
    assert (
        positions_df.where(F.col("at").between(0, count - 1)).distinct().count()
        == 5_000
    )


def test_shards_are_balanced_contiguous_and_deterministic(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(i // 2, str(i)) for i in range(200)] + [(None, None)] * 3
    docs = with_conflicting_columns(
        make_rows_df(spark, rows), "Shard", "row", "part", "number", "position"
    )
    sharded_df = shuffle_into_shards(docs, shards=7)

    assert_tables_equal(sharded_df.drop("shard", "slot"), docs.drop("shard"))
    assert sorted(sharded_df.select("slot", "shard").collect()) == [
        divmod(n, 7) for n in range(203)
    ]
    assert_tables_equal(shuffle_into_shards(docs.repartition(5), shards=7), sharded_df)
    assert (
        shuffle_into_shards(docs, shards=7, seed=1).intersect(sharded_df).count() < 10
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    assert [n for file in files for n in pq.read_table(file)["slot"].to_pylist()] == [
        *range(29)
    ]


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates_df = spark.range(0, 1_600, 1, 16).selectExpr(
        "7L AS doc_id", "'the same text' AS text"
    )
    sharded_df = shuffle_into_shards(duplicates_df, shards=7)

    rows_per_file_df = (
        spark.read.parquet(*sharded_df.inputFiles())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(size for _, size in rows_per_file_df.collect()) <= 400
    assert sorted(sharded_df.select("slot", "shard").collect()) == [
        divmod(n, 7) for n in range(1_600)
    ]


def test_sharding_plan_has_no_python_operators(spark, sample_data, capsys):
    sharded_df = queries.shuffled_shards(spark, sample_data)
    sharded_df.explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)
    assert {count for _, count in sharded_df.groupBy("shard").count().collect()} == {
        62,
        63,
    }
