"""Tests comparing the generic operators with brute-force reference implementations."""

import random
import string
import uuid
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows, assert_tables_equal
from tillhouse.functions.keys import pack_key, surrogate_key
from tillhouse.operators import itemsets, similarity
from tillhouse.operators.components import connected_components
from tillhouse.operators.expectations import (
    expect_or_drop,
    get_rejected_rows,
    compute_rule_metrics,
)
from tillhouse.operators.history import build_validity_periods
from tillhouse.operators.joins import salted_join, match
from tillhouse.operators.ranking import weight_before


def test_rule_evaluating_to_null_counts_as_failure(spark):
    df = spark.createDataFrame([(1,), (2,), (-1,), (None,)], "n int")
    rules = {"positive": "n > 0", "it's even": "n % 2 = 0 OR n > 99"}
    assert_rows(expect_or_drop(df, rules), (2,))
    both_rules = "it's even,positive"
    assert_rows(
        get_rejected_rows(df, rules),
        (1, "it's even"),
        (-1, both_rules),
        (None, both_rules),
    )
    assert_rows(
        compute_rule_metrics(df, rules),
        ("positive", 4, 2, 2, 50.0, 50.0),
        ("it's even", 4, 1, 3, 25.0, 75.0),
    )


def test_surrogate_keys_do_not_collide_for_similar_values(spark):
    values = [None, "", "null", "ÿ", "þ", "a", "aÿb", "ab", "b"]
    df = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a string, b string"
    )
    keys_df = df.select(
        *(surrogate_key(namespace, ["a", "b"]) for namespace in ("x", "y"))
    )
    keys = [key for row in keys_df.collect() for key in row]
    assert len(set(keys)) == 2 * len(values) ** 2
    assert all(
        str(uuid.UUID(key)) == key and uuid.UUID(key).version == 8 for key in keys
    )


def test_pack_key_compacts_uuids_without_collisions(spark):
    key = str(uuid.UUID(bytes=b"made-up test key"))
    other_keys = [
        key.upper(),
        key.replace("-", ""),
        f"{key}\n",
        "made-up test key",
        "",
        "\0",
    ]
    keys_df = spark.createDataFrame(
        [(text,) for text in (key, None, *other_keys)], "key string"
    )
    packed = dict(keys_df.selectExpr("key", pack_key("key")).collect())
    assert packed.pop(None) is None
    assert packed[key] == b"made-up test key"
    assert len(set(map(bytes, packed.values()))) == 1 + len(other_keys)


def test_match_uses_null_safe_equality(spark):
    left_df = spark.createDataFrame([(None, 1), ("", 2)], "k string, l int")
    right_df = spark.createDataFrame([(None, 3), ("x", 4)], "k string, r int")
    assert_rows(
        match(left_df, right_df, ["k"], "full"),
        (None, 1, 3),
        ("", 2, None),
        ("x", None, 4),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("multiplying", [False, True])
def test_salted_join_matches_unsalted_join(spark, configure, how, multiplying):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(0, 600, numPartitions=7).selectExpr(
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE id END AS k"
    )
    lookup_df = spark.createDataFrame(
        [(None, "a"), (1, "b"), (1, "c"), (3, "d")], "k int, v string"
    )
    assert_tables_equal(
        salted_join(df, {("k",): lookup_df}, how, multiplying),
        match(df, lookup_df, ["k"], how),
    )


def test_weight_before_matches_window_sum_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr(
        "nullif(id % 3, 0) AS k", "hash(id) AS v", "id % 7 AS w"
    )
    expected = df.selectExpr(
        "*",
        "sum(w) OVER (PARTITION BY k) AS group_weight",
        "sum(w) OVER (PARTITION BY k ORDER BY v) - w AS weight_before",
    )
    assert_tables_equal(weight_before(df, ["v"], "w", ["k"]), expected)


def test_validity_periods_across_and_within_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "60"})
    rng = random.Random(1)
    timestamps = [
        datetime(2024, 1, 1) + timedelta(hours=hours) for hours in range(0, 2000, 5)
    ]
    observations, expected = [], []
    for key, change_rate in enumerate([0, 0.02, 0.3, 1]):
        value, series = 0, []
        for timestamp in sorted(rng.sample(timestamps, 200)):
            value = rng.randrange(3) if rng.random() < change_rate else value
            series.append((key, timestamp, value))
        change_points = [next(run) for _, run in groupby(series, lambda row: row[2])]
        for i, (_, timestamp, value) in enumerate(change_points):
            previous_value = change_points[i - 1][2] if i else None
            valid_to = change_points[i + 1][1] if i + 1 < len(change_points) else None
            expected.append((key, i + 1, value, previous_value, timestamp, valid_to))
        observations += series
    df = spark.createDataFrame(observations, "k int, t timestamp_ntz, v int")
    assert_rows(build_validity_periods(df, "k", "t", "v"), *expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    expected: dict[int, frozenset] = {}
    for a, b in edges:
        merged_component = expected.get(a, frozenset([a])) | expected.get(
            b, frozenset([b])
        )
        expected.update(dict.fromkeys(merged_component, merged_component))

    labels_df = connected_components(
        spark.createDataFrame([*edges, (7000, 7000)], "a int, b int")
    )

    actual: dict[int, set] = {}
    for node, component in labels_df.collect():
        actual.setdefault(component, set()).add(node)
    assert set(map(frozenset, actual.values())) == {
        nodes for nodes in expected.values() if len(nodes) > 1
    }
    assert all(component in nodes for component, nodes in actual.items())


def test_similar_pairs_match_brute_force_across_group_sizes_and_text_lengths(spark):
    rng = random.Random(3)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", *"abя🎁"]) + text[pos + rng.randrange(2) :]
            )
        return text

    limit = similarity.SHORT_TEXT_LENGTH
    base_texts = [
        "".join(rng.choices("abя🎁", k=n)) for n in (0, 2, 9, limit, limit + 2, 3000)
    ]
    texts = [("crowded", add_typos(base)) for base in base_texts for _ in range(25)]
    prefix = base_texts[-1][:70]
    suffix = base_texts[-1][-40:]
    infixes = ["".join(rng.choices("abc", k=rng.randrange(16))) for _ in range(120)]
    texts += [("template", add_typos(prefix + infix + suffix)) for infix in infixes]
    texts += [
        ("both ends", add_typos(infix[:3] + prefix + infix[-2:])) for infix in infixes
    ]
    texts += [
        ("one letter", add_typos("a" * length))
        for length in range(10, 30)
        for _ in range(15)
    ]
    texts += [
        (key, add_typos(base))
        for key in ("small", None)
        for base in base_texts
        for _ in range(3)
    ]
    df = spark.createDataFrame([*texts, ("small", None)], "k string, t string")

    expected = spark.sql(
        """SELECT DISTINCT k, x.t AS a, y.t AS b, levenshtein(x.t, y.t, 5) AS distance
        FROM {rows} x JOIN {rows} y USING (k) WHERE x.t < y.t""",
        rows=df,
    ).filter("distance BETWEEN 0 AND 2")
    assert_tables_equal(similarity.find_similar_pairs(df, ["k"], "t"), expected)


@pytest.mark.parametrize(
    "layout", ["{shared}{own}", "{own}{shared}", "{shared}{own:.8}{shared}"]
)
def test_candidate_pairs_scale_linearly_with_common_prefix_or_suffix(spark, layout):
    def count_candidates(num_texts: int) -> int:
        rng = random.Random(num_texts)
        random_parts = [
            "".join(rng.choices(string.ascii_lowercase, k=41))
            for _ in range(num_texts // 2)
        ]
        texts = [
            layout.format(shared="Trade Park North, Building 12", own=part)
            for part in random_parts
        ]
        texts += [text[:32] + "!" + text[33:] for text in texts]
        df = spark.createDataFrame(
            [("one group", text) for text in texts], "k string, t string"
        )
        return similarity.generate_candidate_pairs(df, ["k"], "t").count()

    small_count = count_candidates(2_000)
    large_count = count_candidates(4_000)
    assert 1_000 <= small_count < 1_200 and 2_000 <= large_count < 2.2 * small_count


@pytest.mark.parametrize(("large_basket", "support"), [(256, 3), (4, 3), (4, 1)])
def test_frequent_sets_match_brute_force_regardless_of_large_basket_threshold(
    spark, monkeypatch, large_basket, support
):
    monkeypatch.setattr(itemsets, "LARGE_BASKET", large_basket)
    rng = random.Random(4)
    sizes = (rng.choice([1, 2, 3, 3, 6, 7]) for _ in range(25))
    baskets = [sorted(rng.sample("abcdefghijkl", size)) for size in sizes]
    subset_groups = (
        combinations(basket, size) for basket in baskets for size in range(2, 8)
    )
    counts = Counter(",".join(items) for subsets in subset_groups for items in subsets)
    basket_items_df = spark.createDataFrame(
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
        "basket int, item string",
    )
    itemsets_df = itemsets.frequent_sets(basket_items_df, support)
    actual = itemsets_df.selectExpr("array_join(items, ',')", "baskets")
    assert_rows(
        actual, *((items, count) for items, count in counts.items() if count >= support)
    )


def test_frequent_pairs_count_large_basket_without_enumerating_all_pairs(spark):
    # Enumerating every item pair in the large basket would produce five billion rows.
    items_df = spark.range(100_000).selectExpr("id AS item")
    small_baskets_df = items_df.selectExpr(
        "explode(array(item div 2, -1 - item div 2)) AS basket", "item"
    )
    basket_items_df = small_baskets_df.union(items_df.selectExpr("1000000000L", "item"))
    pairs_df = itemsets.find_frequent_pairs(basket_items_df, support=3)
    assert_rows(
        pairs_df.selectExpr("count(*)", "every(b = a + 1 AND baskets = 3)"),
        (50_000, True),
    )


def test_hot_item_in_large_basket_does_not_cause_candidate_explosion(spark):
    # Each pair of adjacent items appears in two small baskets. The hot item is in every basket.
    items_df = spark.range(30_000).selectExpr(
        "double(id) AS item", "id div 2 AS couple"
    )
    small_baskets_df = items_df.selectExpr(
        "explode(array(couple, -1 - couple)) AS basket", "item"
    )
    basket_items_df = small_baskets_df.union(items_df.selectExpr("1000000000L", "item"))
    basket_items_df = basket_items_df.union(
        basket_items_df.selectExpr("basket", "15000.5D").distinct()
    )
    itemsets_df = itemsets.frequent_sets(basket_items_df, support=3)
    assert_rows(
        itemsets_df.groupBy(F.size("items"), "baskets").count(),
        (2, 3, 45_000),
        (3, 3, 15_000),
    )
