"""Exact ranking of the candidates that some queries have within one block of vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    binary_column,
    flat_values,
    ranges,
    rows_of,
    run_offsets,
)

FOUND = "query_id long, vec_ids array<long>, scores array<double>"

# Queries are scored this many at a time, each with a bit of its own in a 64-bit mask.
_QUERIES_AT_ONCE = 64

Ranking = tuple[np.ndarray, np.ndarray]


def nearest(
    queries: pa.Table, vectors: pa.Table, k: int, length: int
) -> pa.RecordBatch:
    """For each query, its best `k` candidates in order, as rows of `FOUND`.

    If the tables have `leaves`, a query's candidates are the vectors that share one with it, each
    scored once. Otherwise all vectors are. Those with the query's own id never count.
    """
    vectors = _without_surplus_copies(vectors, k + 1)
    ids = vectors["vec_id"].to_numpy()
    matrix = matrix_of(vectors["embedding"], length)
    depth = k + len(ids) - len(np.unique(ids))
    # A matrix product may round equal vectors differently. So it only draws up a shortlist, with
    # room for its largest possible error, and the scores that count are all summed in one order.
    error = (
        4 * length * np.finfo(float).eps * np.linalg.norm(matrix, axis=1).max(initial=0)
    )
    by_leaves = "leaves" in queries.column_names and len(vectors) > 0
    if by_leaves:
        filed = flat_values(vectors["leaves"])[0].reshape(len(vectors), -1)
        queries = queries.take(pc.sort_indices(pc.list_element(queries["leaves"], 0)))

    def ranking(query: np.ndarray, rows: np.ndarray, rough: np.ndarray) -> Ranking:
        if len(rows) > depth:
            bar = np.partition(rough, -depth)[-depth] - error * np.linalg.norm(query)
            rows = rows[~(rough < bar)]
        return best_of(ids[rows], (matrix[rows] * query).sum(axis=1), k)

    rankings = []
    everything = (np.arange(len(ids)), True)
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = queries.slice(start, _QUERIES_AT_ONCE)
        rows, shares = _sharing(batch["leaves"], filed) if by_leaves else everything
        allowed = shares & (batch["vec_id"].to_numpy()[:, None] != ids[rows])
        asking = matrix_of(batch["embedding"], length)
        for query, rough, own in zip(
            asking, asking @ matrix[rows].T, map(np.flatnonzero, allowed)
        ):
            rankings.append(ranking(query, rows[own], rough[own]))
    return found_rows(queries["vec_id"].to_numpy(), rankings)


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> Ranking:
    """The `k` distinct ids with the highest scores, and those scores. Ties go to the smaller id."""
    order = np.lexsort((ids, -scores))
    best = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[best], scores[best]


def found_rows(query_ids: Sequence[int], rankings: Sequence[Ranking]) -> pa.RecordBatch:
    """One row of `FOUND` for each query."""
    columns = {
        "query_id": pa.array(query_ids, pa.int64()),
        "vec_ids": pa.array([ids for ids, _ in rankings], pa.list_(pa.int64())),
        "scores": pa.array([scores for _, scores in rankings], pa.list_(pa.float64())),
    }
    return pa.record_batch(columns)


def matrix_of(embeddings: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """The vectors as rows of doubles."""
    return flat_values(embeddings)[0].astype(np.float64).reshape(-1, length)


def _sharing(
    visits: pa.ChunkedArray, filed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The rows of `filed` that any query visits and, for each query, which of them it does."""
    leaves, offsets = flat_values(visits)
    visitors = np.zeros(max(leaves.max(), filed.max()) + 1, "<u8")
    np.bitwise_or.at(
        visitors, leaves, np.uint64(1) << rows_of(offsets).astype(np.uint64)
    )
    masks = np.bitwise_or.reduce(visitors[filed], axis=1)
    rows = np.flatnonzero(masks)
    bits = np.unpackbits(masks[rows].view(np.uint8), bitorder="little").view(bool)
    return rows, bits.reshape(-1, _QUERIES_AT_ONCE).T[: len(visits)].copy()


def _without_surplus_copies(vectors: pa.Table, needed: int) -> pa.Table:
    """Equal vectors tie for every query, so none beyond their `needed` smallest ids can rank."""
    kinds = (
        binary_column(*flat_values(vectors["embedding"])).dictionary_encode().indices
    )
    ids = np.unique(vectors["vec_id"].to_numpy(), return_inverse=True)[1]
    pairs, rows = np.unique(
        kinds.to_numpy().astype(np.int64) << 32 | ids, return_index=True
    )
    return vectors.take(rows[ranges(0, np.diff(run_offsets(pairs >> 32))) < needed])
