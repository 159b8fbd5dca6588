"""Exact frequent itemset mining for baskets of any size.

The input, `basket_items`, must contain distinct rows of `basket` and `item`.

Generating all pairs in a very large basket is quadratic. However, a pair that occurs in `support`
baskets must occur in one that is not among the `support - 1` largest of either item. Those rows are
therefore deferred, and looked up afterwards only for candidate pairs found elsewhere (prefix
filtering: Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins", 2006).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import named_exprs
from tillhouse.operators.joins import salted_join, match, union_all
from tillhouse.operators.ranking import top_per_group
from tillhouse.session import materialize

# Items in baskets above this size may be deferred; the rest are paired in tiles of this size.
LARGE_BASKET = 256


def find_frequent_pairs(basket_items: DataFrame, support: int) -> DataFrame:
    """Return the item pairs `a` < `b` whose count of shared `baskets` is at least `support`."""
    return _filter_by_support(_find_pair_occurrences(basket_items, support), support)


def frequent_sets(basket_items: DataFrame, support: int) -> DataFrame:
    """Return every sorted array of two or more `items` that occurs in at least `support` `baskets`.

    Each iteration extends itemsets by one item, within each basket and using only frequent pairs.
    """
    pair_occurrences = materialize(
        _find_pair_occurrences(basket_items, support), "sightings"
    )
    pairs = materialize(_filter_by_support(pair_occurrences, support), "pairs")
    extensions = materialize(
        pair_occurrences.join(_orient_pairs_by_degree(pairs), ["a", "b"]).drop(
            "a", "b"
        ),
        "steps",
    )

    results = [pairs.selectExpr("array(a, b) AS items", "baskets")]
    itemset_occurrences = extensions.selectExpr(
        "basket", "array(last, next) AS items", "next AS last"
    )
    while True:
        candidates = salted_join(
            itemset_occurrences, {("basket", "last"): extensions}, "inner"
        ).selectExpr("basket", "array_append(items, next) AS items", "next AS last")
        itemsets = materialize(
            _filter_by_support(candidates, support, by=["items"]), "sets"
        )
        if itemsets.isEmpty():
            return union_all(results)
        results.append(itemsets.selectExpr("sort_array(items) AS items", "baskets"))
        itemset_occurrences = materialize(
            candidates.join(itemsets, "items", "left_semi"), "holdings"
        )


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Orient each pair from its lower-degree item (`last`) to its higher-degree item (`next`).

    A popular item then terminates itemsets instead of fanning out to all its neighbours: out-degree
    is bounded by the square root of twice the number of pairs.
    """
    degrees = pairs.selectExpr("explode(array(a, b)) AS item").groupBy("item").count()
    return (
        pairs.transform(match, degrees.toDF("a", "of_a"), ["a"])
        .transform(match, degrees.toDF("b", "of_b"), ["b"])
        .select(
            "a",
            "b",
            *named_exprs(last="if(of_a <= of_b, a, b)", next="if(of_a <= of_b, b, a)"),
        )
    )


def _filter_by_support(
    occurrences: DataFrame, support: int, by: Sequence[str] = ("a", "b")
) -> DataFrame:
    counts = occurrences.groupBy(*by).agg(*named_exprs(baskets="count(*)"))
    return counts.filter(f"baskets >= {support}")


def _find_pair_occurrences(basket_items: DataFrame, support: int) -> DataFrame:
    """Return distinct (`basket`, `a`, `b`) rows, complete for every pair that reaches `support`."""
    basket_sizes = basket_items.groupBy("basket").agg(*named_exprs(size="count(*)"))
    large_baskets = materialize(
        basket_sizes.filter(f"size > {LARGE_BASKET}"), "large-baskets"
    )
    if large_baskets.isEmpty():
        return _pair_small_baskets(basket_items)

    items_with_size = salted_join(basket_items, {("basket",): large_baskets})
    large_basket_items = items_with_size.filter("size IS NOT NULL")
    largest_per_item = top_per_group(
        large_basket_items, ["item"], "size DESC, basket", support - 1
    )
    deferred = materialize(largest_per_item.select("basket", "item"), "set-aside")
    small_basket_pairs = _pair_small_baskets(items_with_size.filter("size IS NULL"))
    large_basket_pairs = _pair_baskets_tiled(
        large_basket_items.join(deferred, ["basket", "item"], "left_anti")
    )
    seen = materialize(small_basket_pairs.unionByName(large_basket_pairs), "seen")
    return seen.unionByName(
        _find_deferred_occurrences(seen, deferred, basket_items, support)
    )


def _pair_small_baskets(basket_items: DataFrame) -> DataFrame:
    """Generate item pairs for baskets known to contain at most `LARGE_BASKET` items."""
    return (
        basket_items.groupBy("basket")
        .agg(*named_exprs(items="sort_array(collect_list(item))"))
        .selectExpr("*", "posexplode(items) AS (place, a)")
        .selectExpr("basket", "a", "explode(slice(items, place + 2, size(items))) AS b")
    )


def _pair_baskets_tiled(members: DataFrame) -> DataFrame:
    """Generate item pairs by a tiled self-join, with at most about `LARGE_BASKET` rows per key."""
    num_tiles = f"int(ceil(size / {LARGE_BASKET}))"
    tiled = members.selectExpr(
        "basket",
        "item",
        f"pmod(hash(item), {num_tiles}) AS own",
        f"explode(sequence(0, {num_tiles} - 1)) AS other",
    )
    return (
        tiled.toDF("basket", "a", "tile_row", "tile_column")
        .join(
            tiled.toDF("basket", "b", "tile_column", "tile_row"),
            ["basket", "tile_row", "tile_column"],
        )
        .filter("a < b")
        .select("basket", "a", "b")
    )


def _find_deferred_occurrences(
    seen: DataFrame, deferred: DataFrame, basket_items: DataFrame, support: int
) -> DataFrame:
    """Return the occurrences missing from `seen`, for pairs that could still reach `support`."""
    deferred_baskets = deferred.groupBy("item").agg(
        *named_exprs(baskets="collect_list(basket)")
    )
    candidate_baskets = (
        "array_union(coalesce(aside_a, array()), coalesce(aside_b, array()))"
    )
    pair_counts = seen.groupBy("a", "b").count()
    return (
        pair_counts.transform(
            match, deferred_baskets.toDF("a", "aside_a"), ["a"], "left"
        )
        .transform(match, deferred_baskets.toDF("b", "aside_b"), ["b"], "left")
        .filter(f"count + size({candidate_baskets}) >= {support}")
        .selectExpr(f"explode({candidate_baskets}) AS basket", "a", "b")
        .join(
            basket_items.selectExpr("basket", "item AS a"), ["basket", "a"], "left_semi"
        )
        .join(
            basket_items.selectExpr("basket", "item AS b"), ["basket", "b"], "left_semi"
        )
    )
