"""Join and union helpers: null-safe joins, skew-aware lookup joins, and unions by name."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_conf_bytes

# A key is hot if it accounts for more than 1/N of the rows.
HOT_KEY_THRESHOLD_DIVISOR = 200
SALT_BUCKETS_PER_PARTITION = 4

# The matches for one block must fit in a task's memory.
ROWS_PER_BLOCK = 500_000
# Above this average number of matches per row, shuffling the rows is cheaper than fetching matches.
FETCH_MATCH_THRESHOLD = 8


def match(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *predicates: str,
) -> DataFrame:
    """Null-safe version of `left.join(right, keys, how)` that also applies SQL `predicates`.

    Spark shuffles a null-safe join on derived keys, so it never shares a stage with an upstream
    aggregation. Adaptive query execution (AQE) can therefore always split a hot key of `left`
    across tasks, which it cannot do for a plain join directly on the output of an aggregation.
    """
    aliases = {key: f"{key}_matched" for key in keys}
    condition = " AND ".join(
        [*(f"{key} <=> {alias}" for key, alias in aliases.items()), *predicates]
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.expr(f"coalesce({key}, {alias})") for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def salted_join(
    rows: DataFrame,
    tables: Mapping[tuple[str, ...], DataFrame],
    how: str = "left",
    multiplying: bool = False,
) -> DataFrame:
    """Null-safe join `rows` to each of `tables` (keyed by join columns), salting hot keys.

    AQE measures skew in compressed bytes, so it misses skew caused by many identical rows. This
    function detects hot keys by row count in one scan. Their rows are salted by input partition
    ID, which is stable across task retries, and their matches are replicated to every salt bucket.

    Broadcastable tables skip skew detection. If there are no hot keys, no salt is added, so later
    filters can still be pushed down to the scan of `rows`.

    Set `multiplying` for joins with high fan-out: each key is then weighted by its row count times
    its match count, and rows from the same input partition are also spread across buckets.
    """
    large_tables = {
        keys: table for keys, table in tables.items() if not is_broadcastable(table)
    }
    bucket_counts = (
        _plan_salt_buckets(rows, large_tables, multiplying) if large_tables else {}
    )
    if bucket_counts:
        salt = "spark_partition_id()" + (" + bigint(hash(*))" if multiplying else "")
        rows = rows.selectExpr("*", f"{salt} AS lookup_salt")
    for keys, table in tables.items():
        if keys in bucket_counts:
            salted = rows.selectExpr(
                "*", f"int(pmod(lookup_salt, {bucket_counts[keys]})) AS lookup_lane"
            )
            all_buckets_sql = f"explode(sequence(0, {bucket_counts[keys]} - 1))"
            replicated = table.selectExpr("*", f"{all_buckets_sql} AS lookup_lane")
            rows = match(salted, replicated, [*keys, "lookup_lane"], how).drop(
                "lookup_lane"
            )
        else:
            rows = match(rows, table, keys, how)
    return rows.drop("lookup_salt")


def block_join(
    rows: DataFrame,
    tables: Mapping[tuple[str, ...], DataFrame],
    how: str = "left",
    multiplying: bool = False,
) -> DataFrame:
    """Left or inner `salted_join` that shuffles wide `rows` once for any number of large `tables`.

    Chained joins reshuffle every row for each table, including all columns joined so far. This
    function partitions the rows into blocks once, by their join key for the first large table.
    Each block then fetches the lookup rows that match its key hashes. The actual keys are compared
    within the block, so hash collisions cannot produce false matches.

    The key columns of `rows` are evaluated several times and must be deterministic.
    """
    large_tables = {
        keys: table for keys, table in tables.items() if not is_broadcastable(table)
    }
    block_plan = (
        _plan_blocks(rows, large_tables, multiplying) if len(large_tables) > 1 else None
    )
    if not block_plan:
        return salted_join(rows, tables, how, multiplying)
    num_blocks, first_block_sql, bucket_count_sql = block_plan
    block_id = F.expr(f"int(pmod({first_block_sql} + lookup_lane, {num_blocks}))")
    replicated = rows.selectExpr(
        "*", f"explode(sequence(0, {bucket_count_sql} - 1)) AS lookup_lane"
    )
    joined = (
        rows.selectExpr(
            "*", f"pmod(spark_partition_id(), {bucket_count_sql}) AS lookup_lane"
        )
        .withColumn("lookup_block", block_id)
        .drop("lookup_lane")
        .repartitionById(num_blocks, "lookup_block")
    )
    for keys, table in tables.items():
        if keys not in large_tables:
            joined = match(joined, table, keys, how)
            continue
        key_hash = F.expr(
            _key_hash(rows.select(*keys).union(table.select(*keys)), keys)
        )
        requests = replicated.select(
            block_id.alias("asking_block"), key_hash.alias("lookup_hash")
        )
        lookup = table.withColumn("lookup_hash", key_hash).join(
            requests.distinct(), "lookup_hash"
        )
        lookup = lookup.drop("lookup_hash").repartitionById(num_blocks, "asking_block")
        # The first join sorts the block and later joins preserve that order, which compresses well.
        lookup = lookup.hint(
            "merge" if keys == next(iter(large_tables)) else "shuffle_hash"
        )
        joined = match(joined, lookup, keys, how, "lookup_block = asking_block").drop(
            "asking_block"
        )
    return joined.drop("lookup_block")


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the estimated size of `table` is within the auto-broadcast join threshold."""
    estimated_size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = get_conf_bytes(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return int(str(estimated_size)) <= threshold


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all `tables` by column name."""
    return reduce(DataFrame.unionByName, tables)


def _plan_salt_buckets(
    rows: DataFrame, tables: Mapping[tuple[str, ...], DataFrame], multiplying: bool
) -> dict[tuple[str, ...], str]:
    """Map each skewed set of join columns to SQL for the number of salt buckets per key."""
    hashes = [_key_hash(rows, keys) for keys in tables]
    if multiplying:
        key_stats = [
            _find_top_join_keys(rows, table, key)
            for table, key in zip(tables.values(), hashes)
        ]
    else:
        key_stats = _find_most_frequent_keys(rows, hashes)
    num_buckets = SALT_BUCKETS_PER_PARTITION * _get_shuffle_partitions(rows)
    count_exprs = (
        _salt_bucket_count_sql(key, num_buckets, *stats)
        for key, stats in zip(hashes, key_stats)
    )
    return {
        keys: count_sql for keys, count_sql in zip(tables, count_exprs) if count_sql
    }


def _plan_blocks(
    rows: DataFrame, tables: Mapping[tuple[str, ...], DataFrame], multiplying: bool
) -> tuple[int, str, str] | None:
    """Return the block count, SQL for a row's first block, and SQL for its salt bucket count.

    Rows whose first join key is hot are distributed by their other keys. They need salting only if
    the composite key is also hot. Returns None if the fan-out is too high to fetch the matches.
    """
    first_hash, composite_hash = (
        _key_hash(rows, keys) for keys in (next(iter(tables)), chain(*tables))
    )
    first_stats, composite_stats = _find_most_frequent_keys(
        rows, [first_hash, composite_hash]
    )
    key_stats = [first_stats]
    if multiplying:
        key_stats += [
            _find_top_join_keys(rows, tables[keys], _key_hash(rows, keys))
            for keys in tables
        ]
    max_rows = max(total for total, _ in key_stats)
    if max_rows > FETCH_MATCH_THRESHOLD * first_stats[0]:
        return None
    num_blocks = max(
        _get_shuffle_partitions(rows), math.ceil(max_rows / ROWS_PER_BLOCK)
    )
    num_buckets = SALT_BUCKETS_PER_PARTITION * num_blocks
    count_exprs = (
        _salt_bucket_count_sql(first_hash, num_buckets, *stats)
        for stats in key_stats[:2]
    )
    is_hot = (
        " OR ".join(f"{count_sql} > 1" for count_sql in count_exprs if count_sql)
        or "false"
    )
    first_block_sql = (
        f"pmod(if({is_hot}, {composite_hash}, {first_hash}), {num_blocks})"
    )
    return (
        num_blocks,
        first_block_sql,
        _salt_bucket_count_sql(composite_hash, num_buckets, *composite_stats) or "1",
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(rows: DataFrame, keys: Iterable[str]) -> str:
    """Return SQL that hashes `keys` after casting them to their types in `rows`."""
    types = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'try_cast({key} AS {types[key]})' for key in keys)})"


def _salt_bucket_count_sql(
    key: str, lanes: int, total: float, leaders: list[tuple]
) -> str | None:
    """Return SQL for a key's share of `lanes` salt buckets, or None if `leaders` has no hot key."""
    hot_key_entries = ", ".join(
        f"{value}L, {math.ceil(lanes * weight / total)}"
        for value, weight in leaders
        if weight * min(lanes, HOT_KEY_THRESHOLD_DIVISOR) > total
    )
    return f"coalesce(map({hot_key_entries})[{key}], 1)" if hot_key_entries else None


def _find_most_frequent_keys(
    rows: DataFrame, keys: Sequence[str]
) -> list[tuple[float, list[tuple]]]:
    """Return the total row count and the approximate top value counts for each of `keys`."""
    sketches = (f"approx_top_k({key}, {HOT_KEY_THRESHOLD_DIVISOR})" for key in keys)
    row_count, *top_values_per_key = rows.selectExpr("count(*)", *sketches).collect()[0]
    return [(row_count, top_values) for top_values in top_values_per_key]


def _find_top_join_keys(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[float, list[tuple]]:
    """Return the join's output row count and the keys that produce the most output rows."""
    left, right = (
        side.groupBy(F.expr(key).alias("key")).count() for side in (rows, table)
    )
    joined = left.join(right.withColumnRenamed("count", "matches"), "key")
    weights = joined.selectExpr("key", "double(count) * matches AS weight")
    top_weights = weights.orderBy(F.desc("weight")).limit(HOT_KEY_THRESHOLD_DIVISOR)
    top_keys = top_weights.withColumn(
        "total", weights.selectExpr("sum(weight)").scalar()
    ).collect()
    return top_keys[0].total if top_keys else 0, [row[:2] for row in top_keys]
