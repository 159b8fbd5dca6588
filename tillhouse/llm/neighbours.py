"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

Every vector is filed under one leaf of each tree. A query walks all trees through one priority
queue, most promising branch first, and then meets the vectors of the leaves it reached, which are
scored exactly. How many leaves it visits is calibrated against brute force, so the recall holds
on any data and the cost follows from how clustered the data is.

A vector is not copied for each tree. It lies in one block, by its *home*: its leaf in the first
tree. A query travels only to the blocks whose homes share a vector with one of its leaves.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions.expressions import named
from tillhouse.llm.arrays import list_column, offsets_of, ranges
from tillhouse.llm.projection_trees import ProjectionForest, grow_projection_forest
from tillhouse.llm.reranking import FOUND, best_of, found_rows, matrix_of, nearest
from tillhouse.operators.joins import look_up
from tillhouse.session import materialize, ship_package

# A task holds about this many components of vectors at most, and as many of queries.
BLOCK_COMPONENTS = 8 << 20


class Directory(NamedTuple):
    """Where the vectors of each leaf lie. The size of the forest bounds it: 25 MB by default.

    `homes` has a row of bits for each leaf, one for every home. `offsets` lays all homes end to end
    by their number of vectors, so that small ones share a block and a crowded one fills many.
    """

    homes: np.ndarray
    offsets: np.ndarray

    def block_of_vector(self, block_rows: int) -> Column:
        """The block of a row of the index, which its `lot` picks among those of its home."""
        offsets = f"array({', '.join(f'{offset}L' for offset in self.offsets)})"
        start = f"{offsets}[leaves[0]]"
        end = f"{offsets}[leaves[0] + 1]"
        return F.expr(f"({start} + pmod(lot, {end} - {start})) div {block_rows}")

    def blocks_of_leaves(self, leaves: list[int], block_rows: int) -> np.ndarray:
        """Every block in which a vector of these leaves may lie."""
        bits = np.bitwise_or.reduce(self.homes[leaves]).view(np.uint8)
        homes = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
        first = self.offsets[homes] // block_rows
        last = (self.offsets[homes + 1] - 1) // block_rows
        return np.unique(ranges(first, last - first + 1))


@dataclass(frozen=True)
class VectorIndex:
    """The trees, and a stored table of every usable `vec_id` and `embedding` with its `leaves`."""

    forest: ProjectionForest
    rows: DataFrame
    directory: Directory


def build_index(
    vectors: DataFrame, trees: int = 12, sample_rows: int = 32_768, seed: int = 0
) -> VectorIndex:
    """Index the `embedding` of every `vec_id`. The splits are fitted on `sample_rows` at most.

    A tree has about half as many leaves as the square root of the rows, and no more than the sample
    can support. Rows take no part if their id is null, or if their vector is null or zero, holds a
    null or non-finite component, or has another length than most vectors.
    """
    ship_package(vectors.sparkSession)
    lengths = _usable(vectors).groupBy(F.size("embedding").alias("length")).count()
    length, count = lengths.orderBy(F.desc("count"), "length").first() or (1, 0)
    rows = _usable(vectors, length)
    sample = matrix_of(_hash_sample(rows, sample_rows, seed)["embedding"], length)
    depth = int(math.log2(max(min(math.sqrt(count) / 1.5, len(sample) / 8), 1)))
    forest = grow_projection_forest(sample, trees, depth, seed)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def leaves_of(embeddings: pa.Array) -> pa.Array:
        leaves = shared.value.leaves_of(matrix_of(embeddings, length))
        return list_column(
            leaves.astype(np.int32).ravel(), np.arange(len(leaves) + 1) * trees
        )

    filed = rows.withColumn("leaves", F.arrow_udf(leaves_of, "array<int>")("embedding"))
    stored = materialize(_with_lot(filed), "vectors")
    return VectorIndex(forest, stored, _directory(stored, forest))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    leaves: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """The `k` nearest found for each query, as `query_id`, `rank`, `vec_id` and `score`.

    Queries have the columns of the vectors, and unusable ones get no rows. A query never finds its
    own id. Scores are inner products in double precision, ties go to the smaller id, and a repeated
    id counts once, with its best score. Without `leaves`, `leaves_for_recall` chooses their number.
    `block_rows` changes how the work is cut up, never the result. By default, blocks grow with the
    square root of the rows until they fill a task.
    """
    length = index.forest.length
    count = int(index.directory.offsets[-1])
    queries = _usable(queries, length)
    leaves = leaves or leaves_for_recall(index, queries, k)
    block_rows = block_rows or max(
        min(32 * math.isqrt(count), BLOCK_COMPONENTS // length), 1
    )
    shared = queries.sparkSession.sparkContext.broadcast(
        (index.forest, index.directory)
    )

    def route(embeddings: pa.Array) -> pa.Array:
        forest, directory = shared.value
        visits = [
            forest.visit(each, leaves, k + 1) for each in matrix_of(embeddings, length)
        ]
        blocks = [directory.blocks_of_leaves(each, block_rows) for each in visits]
        columns = pa.array(visits, pa.list_(pa.int32())), pa.array(
            blocks, pa.list_(pa.int64())
        )
        return pa.StructArray.from_arrays(columns, ["leaves", "blocks"])

    def rerank(asking: pa.Table, filed: pa.Table) -> pa.Table:
        return pa.table(nearest(asking, filed, k, length))

    routes = F.arrow_udf(route, "leaves array<int>, blocks array<long>")("embedding")
    routed = queries.withColumn("route", routes).select(
        "vec_id", "embedding", "route.*"
    )
    asking, filed = _meetings(
        materialize(_with_lot(routed), "visits"), index, block_rows
    )
    best = _best_of_all(asking.cogroup(filed).applyInArrow(rerank, FOUND), k)
    ranked = best.select("query_id", F.posexplode(F.arrays_zip("vec_ids", "scores")))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_ids AS vec_id", "col.scores AS score"
    )


def leaves_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    trial_queries: int = 256,
) -> int:
    """How many leaves a search must visit to find the share `recall` of the true neighbours.

    Up to `trial_queries` of the queries are compared with all vectors, in one scan of the index.
    """
    forest, length = index.forest, index.forest.length
    trials = _hash_sample(_usable(queries, length), trial_queries, seed=1)

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield nearest(trials, pa.table(batch), k, length)

    truth = _best_of_all(
        index.rows.select("vec_id", "embedding").mapInArrow(brute_force, FOUND), k
    )
    # At most `trial_queries` times `k` rows.
    wanted = F.broadcast(truth.select("query_id", F.explode("vec_ids").alias("vec_id")))
    filed = (
        index.rows.join(wanted, "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("leaves"))
    )
    asking = matrix_of(trials["embedding"], length)
    visits = (forest.visit(query, forest.leaf_count) for query in asking)
    turn_of_leaf = dict(zip(trials["vec_id"].to_pylist(), map(np.argsort, visits)))
    turns = [turn_of_leaf[query][leaves].min() for query, _, leaves in filed.collect()]
    return int(np.quantile(turns or [0], recall, method="higher")) + 1


def _usable(vectors: DataFrame, length: int | None = None) -> DataFrame:
    kind = "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    rows = vectors.selectExpr("bigint(vec_id)", f"CAST(embedding AS array<{kind}>)")
    # NaN counts as larger than infinity, and a search that fails gives null if there is a null.
    largest = "greatest(array_max(embedding), -array_min(embedding))"
    return rows.toDF("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {largest} > 0 AND {largest} < double('inf') "
        f"AND array_contains(embedding, {kind}('inf')) IS NOT NULL "
        + (f"AND size(embedding) = {length}" if length else "")
    )


def _hash_sample(rows: DataFrame, size: int, seed: int) -> pa.Table:
    order = F.xxhash64(F.lit(seed), "vec_id", "embedding")
    return rows.orderBy(order).limit(size).toArrow()


def _with_lot(rows: DataFrame) -> DataFrame:
    """Add a number that scatters even identical rows. It is settled once the rows are stored."""
    return rows.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))


def _directory(filed: DataFrame, forest: ProjectionForest) -> Directory:
    width = forest.cuts.shape[1]
    marks = (
        filed.selectExpr("leaves[0] AS home", "explode(leaves) AS leaf")
        .groupBy("leaf", *named(word="int(home div 64)"))
        .agg(*named(bits="bit_or(shiftleft(1L, home % 64))", vectors="count(*)"))
    )
    leaves, words, bits, vectors = (
        column.to_numpy() for column in marks.toArrow().columns
    )
    homes = np.zeros((forest.leaf_count, math.ceil(width / 64)), "<i8")
    homes[leaves, words] = bits
    sizes = np.zeros(forest.leaf_count, np.int64)
    np.add.at(sizes, leaves, vectors)
    return Directory(homes, offsets_of(sizes[:width]))


def _meetings(
    routed: DataFrame, index: VectorIndex, block_rows: int
) -> list[GroupedData]:
    """Group queries and vectors by block. A block with many queries is copied into lanes."""
    visits = routed.withColumn("block", F.explode("blocks")).drop("blocks")
    # A leaf's number takes half the room of a component.
    load = f"sum(1 + size(leaves) / {2 * index.forest.length}) / {block_rows}"
    lanes = materialize(
        visits.groupBy("block").agg(*named(lanes=f"ceil({load})")), "lanes"
    )
    residents = index.rows.withColumn(
        "block", index.directory.block_of_vector(block_rows)
    )
    sides = {
        "query": (look_up(visits, {("block",): lanes}), "pmod(lot, lanes)"),
        "vector": (residents.join(lanes, "block"), "explode(sequence(0, lanes - 1))"),
    }
    return [
        rows.selectExpr(
            f"block AS {side}_block",
            f"{lane} AS {side}_lane",
            "vec_id",
            "embedding",
            "leaves",
        ).groupBy(f"{side}_block", f"{side}_lane")
        for side, (rows, lane) in sides.items()
    ]


def _best_of_all(found: DataFrame, k: int) -> DataFrame:
    """Merge what each query found into its best `k` in order, holding one batch at a time."""

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for part in parts:
            ids = np.append(ids, part["vec_ids"].flatten())
            ids, scores = best_of(ids, np.append(scores, part["scores"].flatten()), k)
        yield found_rows([key[0].as_py()], [(ids, scores)])

    return found.groupBy("query_id").applyInArrow(merge, FOUND)
