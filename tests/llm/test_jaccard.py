"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_and_long_texts,
    make_random_text,
    make_rows_df,
    with_conflicting_columns,
)
from tillhouse.definitions import get_sql_definition
from tillhouse.llm import jaccard, queries
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_components,
    find_similar_pairs,
)
from tillhouse.llm.set_filters import SetBlock
from tillhouse.llm.shingles import FINGERPRINT_BITS, build_ordered_sets


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_expected_pairs(sets: list[set], percent: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if set_a
        and 100 * len(set_a & set_b)
        >= percent * (len(set_a) + len(set_b) - len(set_a & set_b))
    }


def brute_force_components(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    sets = [make_shingles(text, width) for text in texts]
    component_ids = np.arange(len(sets))
    for pair in find_expected_pairs(sets, percent):
        ids_to_merge = component_ids[list(pair)]
        component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(sets)
    ]


def make_near_duplicate_texts(rng: random.Random, count: int) -> list[str]:
    """Generate texts by mutating earlier ones, so many pairs fall near the similarity threshold."""
    texts = [
        make_random_text(rng, num_words).split()
        for num_words in (6, 9, 30, 60, 60, 100)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randint(0, 2)] = make_random_text(
                rng, rng.randint(0, 2)
            ).split()
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_candidate_filters_have_no_false_negatives(percent):
    rng = random.Random(percent)
    sets = [set(rng.sample(range(24), rng.randint(1, 22))) for _ in range(200)]
    sizes = np.array([len(shingles) for shingles in sets])
    grams = np.concatenate([sorted(shingles) for shingles in sets])
    block = SetBlock(sizes, grams, lengths_to_offsets(sizes), len(sets), percent)
    actual_pairs, num_pruned = [], 0
    for row in range(len(sets)):
        candidates = block.candidates(row)
        filtered = block.by_suffix(row, candidates)
        num_pruned += len(candidates.rows) - len(filtered.rows)
        actual_pairs += [
            (matched_row, row) for matched_row in block.verify(row, filtered).rows
        ]
    assert sorted(actual_pairs) == sorted(find_expected_pairs(sets, percent))
    assert num_pruned > 0


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 90)])
def test_components_match_brute_force_across_many_blocks(spark, width, percent):
    edge_cases = make_edge_case_and_long_texts()
    texts = (
        make_near_duplicate_texts(random.Random(width), 400)
        + edge_cases
        + [edge_cases[-1].upper()[:-9_000], "TWO\twords"]
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "chunk", "node", "digest", "component_id"
    )
    components_df = find_near_duplicate_components(
        docs, width, percent, block_grams=900, chunk_bytes=100_000
    )
    assert_rows(components_df, *brute_force_components(texts, width, percent))


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = make_near_duplicate_texts(random.Random(1), 300) + [None, ""]
    sets = [make_shingles(text, 5) for text in texts]
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, texts), block_grams=900
    )
    assert_rows(members_df, *enumerate(canonical_ids))
    assert sorted(pairs_df.collect()) == sorted(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in find_expected_pairs(sets, 75)
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "s t u v w x", "s t u v w x y"]
    components_df = find_near_duplicate_components(make_documents_df(spark, texts))
    assert_rows(components_df, (0, 3, 0), (1, 4, 0), (2, 2, 2), (3, 3, 3))


def test_shingles_are_ordered_by_global_frequency(spark):
    texts = ["rare common"] * 2 + ["common"] * 14 + ["unique"]
    sets = (
        build_ordered_sets(make_documents_df(spark, texts), 1, 75, chunk_bytes=300)
        .orderBy("doc_id")
        .collect()
    )
    frequency_levels = [
        [gram >> FINGERPRINT_BITS for gram in row.grams] for row in sets
    ]
    assert frequency_levels == [[4, 16]] * 2 + [[16]] * 14 + [[]]


def test_representatives_connect_large_component_with_few_probe_rows(
    spark, monkeypatch
):
    base_text = make_random_text(random.Random(7), 50)
    texts = [f"{base_text} copy{i}" for i in range(3_000)]
    texts += [
        f"{base_text} {make_random_text(random.Random(seed), 15)}" for seed in range(5)
    ]
    probe_counts, original_fn = [], jaccard._seats

    def record_probe_count(labelled_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_fn(labelled_df, probes_df, *args)

    monkeypatch.setattr(jaccard, "_seats", record_probe_count)
    components_df = find_near_duplicate_components(
        make_documents_df(spark, texts), block_grams=10_000
    )
    singletons = ((doc_id, 1) for doc_id in range(3_000, 3_005))
    assert_rows(components_df.groupBy("component_id").count(), (0, 3_000), *singletons)
    assert 0 < sum(probe_counts) < 1_000


def test_deduplication_keeps_one_document_per_component(spark, scratch_tables):
    rows = [
        (3, "a copy"),
        (2, "A Copy"),
        (2, "A Copy"),
        (None, "a copy"),
        (5, ""),
        (6, None),
    ]
    docs = with_conflicting_columns(
        make_rows_df(spark, rows), "row", "turn", "component_id"
    )
    assert Counter(
        find_near_duplicate_components(docs).select("doc_id", "component_id").collect()
    ) == {
        (3, 2): 1,
        (2, 2): 2,
        (None, 2): 1,
        (5, 5): 1,
        (6, 6): 1,
    }
    tables_before = scratch_tables()
    deduplicated_df = drop_near_duplicates(docs)
    assert scratch_tables() == sorted([*tables_before, "duplicates"])
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id"), (2,), (None,), (5,), (6,))


def test_skewed_and_null_ids_are_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    doc_id_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    docs = spark.range(6_000, numPartitions=16).selectExpr(
        f"{doc_id_expr} AS doc_id", "'' AS text"
    )
    deduplicated_rows = (
        drop_near_duplicates(docs)
        .selectExpr("doc_id", "spark_partition_id()")
        .collect()
    )
    expected = {None: 2_000, 0: 1} | dict.fromkeys(range(1, 6_000, 3), 1)
    assert Counter(doc_id for doc_id, _ in deduplicated_rows) == expected
    assert (
        max(
            Counter(
                partition_id
                for doc_id, partition_id in deduplicated_rows
                if doc_id is None
            ).values()
        )
        < 1_500
    )


def test_near_duplicates_match_reference_sql_on_sample_data(spark, sample_data):
    query = queries.near_duplicates
    assert_matches_sql(spark, query, get_sql_definition(query), sample_data)
