"""Fuzzy matching of strings within edit distance 2, avoiding all-pairs comparison in large groups.

Strings are compared only if they share a signature (blocking key), and signatures are chosen so
that no similar pair is missed. A small bucket uses its own hash as the signature. In a large one:

* The common prefix and suffix are stripped, which preserves edit distances.
* Two short strings within two edits become equal when up to two characters are deleted from each.
* Two edits leave one of a longer string's three segments intact, shifted by at most two positions.
  Strings that share such a segment form a new bucket, where the process repeats on the remainder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import named_exprs
from tillhouse.operators.joins import salted_join, match, union_all
from tillhouse.session import materialize

MAX_EDITS = 2
SMALL_BUCKET_SIZE = 32
SHORT_TEXT_LENGTH = 12


def find_similar_pairs(
    df: DataFrame, keys: Sequence[str], column: str, compared: str | None = None
) -> DataFrame:
    """Return pairs `a` < `b` of `column` values with edit `distance` at most 2, per `keys` group.

    `compared` is an optional SQL expression to compare in place of the raw value. Rows with a
    null key or value are excluded.
    """
    distance = f"levenshtein(text_a, text_b, {MAX_EDITS})"
    return (
        generate_candidate_pairs(df, keys, column, compared)
        .select(
            *keys, *named_exprs(a="least(a, b)", b="greatest(a, b)", distance=distance)
        )
        .filter("distance >= 0")
    )


def generate_candidate_pairs(
    df: DataFrame, keys: Sequence[str], column: str, compared: str | None = None
) -> DataFrame:
    """Return the distinct candidate pairs for `find_similar_pairs`, with `text_a` and `text_b`."""
    values = df.select(*keys, column).dropna().distinct()
    group_sizes = (
        values.groupBy(*keys).agg(*named_exprs(texts="count(*)")).filter("texts > 1")
    )
    text_columns = named_exprs(
        id="monotonically_increasing_id()", value=column, text=compared or column
    )
    texts = materialize(
        match(values, group_sizes, keys).select(*keys, "texts", *text_columns), "texts"
    )

    def alias_side(side_df: DataFrame, alias: str) -> DataFrame:
        return side_df.drop("texts").toDF(*keys, f"id_{alias}", alias, f"text_{alias}")

    small_groups = texts.filter(f"texts <= {SMALL_BUCKET_SIZE}")
    large_groups = texts.filter(f"texts > {SMALL_BUCKET_SIZE}")
    pairs = (
        alias_side(small_groups, "a")
        .join(alias_side(small_groups, "b"), list(keys))
        .filter("id_a < id_b")
    )
    if not large_groups.isEmpty():
        signatures = _generate_signatures(large_groups, keys)
        anchors = signatures.filter("is_anchor").selectExpr("signature", "id AS other")
        matches = (
            salted_join(
                signatures, {("signature",): anchors}, "inner", multiplying=True
            )
            .filter("id <> other")
            .selectExpr("least(id, other) AS id_a", "greatest(id, other) AS id_b")
            .distinct()
        )
        matches = matches.join(alias_side(large_groups, "a"), "id_a").join(
            alias_side(large_groups, "b"), [*keys, "id_b"]
        )
        pairs = pairs.unionByName(matches)
    return pairs.drop("id_a", "id_b")


def _generate_signatures(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate signatures so each similar pair shares one with `is_anchor` on its shorter string.

    Each string is assigned to a bucket for every length (`size`) that a shorter match could have.
    """
    lengths = f"sequence(greatest(length(text) - {MAX_EDITS}, 0), length(text))"
    entries = texts.selectExpr("*", f"explode({lengths}) AS size").selectExpr(
        f"xxhash64({', '.join(keys)}, size) AS bucket",
        "id",
        "text AS rest",
        "size",
        "size = length(text) AS is_anchor",
    )
    signature_dfs = []
    while True:
        entries = materialize(
            _strip_common_affixes(materialize(entries, "entries")), "buckets"
        )
        large_buckets = entries.filter("is_crowded")
        signature_dfs += [
            entries.filter("NOT is_crowded").selectExpr(
                "id", "is_anchor", "bucket AS signature"
            ),
            large_buckets.filter(f"size <= {SHORT_TEXT_LENGTH}").selectExpr(
                "id", "is_anchor", f"explode({_deletion_hashes_sql()}) AS signature"
            ),
        ]
        long_entries = large_buckets.filter(f"size > {SHORT_TEXT_LENGTH}")
        if long_entries.isEmpty():
            return materialize(union_all(signature_dfs), "signatures")
        entries = _expand_segment_entries(long_entries)


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Drop buckets with no candidate pair and strip the common prefix and suffix in large ones."""

    def prefix_length_sql(text: str) -> str:
        """Return SQL for the common prefix length, which the min and max strings determine."""
        char_matches = f"zip_with(split(min({text}), ''), split(max({text}), ''), (x, y) -> x <=> y)"
        return f"least(int(array_position(array_append({char_matches}, false), false)) - 1, min(size))"

    buckets = (
        entries.groupBy("bucket")
        .agg(
            *named_exprs(
                has_pair="any(is_anchor) AND min(id) < max(id)",
                is_crowded=f"count(*) > {SMALL_BUCKET_SIZE}",
                head=f"if(count(*) > {SMALL_BUCKET_SIZE}, {prefix_length_sql('rest')}, 0)",
                tail=f"if(count(*) > {SMALL_BUCKET_SIZE}, {prefix_length_sql('reverse(rest)')}, 0)",
                room="min(size)",
            )
        )
        .filter("has_pair")
        .selectExpr("bucket", "is_crowded", "head", "least(head + tail, room) AS cut")
    )
    return salted_join(entries, {("bucket",): buckets}, "inner").selectExpr(
        "bucket",
        "id",
        "substr(rest, head + 1, length(rest) - cut) AS rest",
        "size - cut AS size",
        "is_anchor",
        "is_crowded",
    )


def _deletion_hashes_sql() -> str:
    """Return SQL for hashes of `rest` with positions i and j deleted (a no-op past the end)."""
    variant_sql = (
        "concat(left(rest, i - 1), substr(rest, i + 1, j - i - 1), substr(rest, j + 1))"
    )
    return f"""array_distinct(flatten(
        transform(sequence(1, length(rest) + 1), i ->
        transform(sequence(i + 1, length(rest) + 2), j -> xxhash64(bucket, {variant_sql})))))"""


def _expand_segment_entries(entries: DataFrame) -> DataFrame:
    """Create an entry for each substring that could match one of an anchor's three segments."""
    return (
        entries.selectExpr(
            "*", "int(size div 3) AS width", "explode(sequence(0, 2)) AS third"
        )
        .selectExpr("*", f"explode(sequence(-{MAX_EDITS}, {MAX_EDITS})) AS shift")
        # A shift costs abs(shift) edits before the segment, plus the remaining length gap after it.
        .filter(f"abs(shift) + abs(length(rest) - size - shift) <= {MAX_EDITS}")
        .selectExpr("*", "third * width + shift AS start")
        .filter("start BETWEEN 0 AND length(rest) - width")
        .groupBy(
            *named_exprs(
                bucket="xxhash64(bucket, third, substr(rest, start + 1, width))",
                id="id",
                rest="concat(left(rest, start), substr(rest, start + width + 1))",
                size="size - width",
            )
        )
        .agg(*named_exprs(is_anchor="any(is_anchor AND shift = 0)"))
    )
