"""Per-document shingle sets, each sorted rarest first by exact document frequency.

Shingles far outnumber documents, so they are never shuffled as individual rows. Documents are
hash-partitioned into equal-sized chunks. Each chunk sends packed partial counts to the buckets that
own its shingles; each bucket sums them and reports back which of the chunk's shingles occur more
than once. Even a shingle found in a third of all documents therefore costs one entry per chunk.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    make_binary_column,
    flatten_bytes,
    make_list_column,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    count_values,
    iter_text_slices,
)
from tillhouse.llm.tasks import (
    select_id_and_text,
    estimate_partition_count,
    with_partition_hash,
)
from tillhouse.llm.words import LOWERCASE_TRANSLATION, split_words, hash_ngrams

CHUNK_BYTES = 8 << 20

# A gram packs a shingle's frequency level (high bits) and fingerprint, so rare grams sort first.
FINGERPRINT_BITS, LEVEL_BITS = 56, 7
_KEY_MASK = 0xFFFFFFFF


def build_ordered_sets(
    docs_df: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, shingle set `digest`, `grams` and `route`.

    A shingle unique to one document cannot be in any intersection, so `grams` lists only shared
    shingles. It is empty if they make up less than `threshold_pct` percent of the set, which rules
    out any match. `route` is their smallest fingerprint, which similar documents tend to share.
    """
    texts_df = select_id_and_text(docs_df)
    n_chunks = estimate_partition_count(texts_df, chunk_bytes)
    n_buckets = min(n_chunks, 1 << FINGERPRINT_BITS - 32)

    def to_counter_ids(shingles: np.ndarray) -> np.ndarray:
        """Map each shingle to a packed bucket and 32-bit key. Collisions only inflate frequencies."""
        return (
            (shingles >> 32) * n_buckets >> FINGERPRINT_BITS - 32
        ) << 32 | shingles & _KEY_MASK

    def count_shingles(chunk: pa.Table) -> pa.Table:
        slice_ids = [
            to_counter_ids(compute_shingle_sets(texts, shingle_size)[0])
            for texts in iter_text_slices(chunk["text"])
        ]
        counter_ids, doc_freqs = count_values(np.concatenate(slice_ids))
        offsets = run_offsets(counter_ids >> 32)
        columns = {
            "bucket": counter_ids[offsets[:-1]] >> 32,
            "sender": pa.repeat(chunk["chunk"][0], len(offsets) - 1),
            "keys": make_binary_column(counter_ids.astype(np.uint32), offsets),
            "holders": make_binary_column(doc_freqs.astype(np.uint32), offsets),
        }
        return pa.table(columns)

    def sort_by_frequency(chunk: pa.Table, level_table: pa.Table) -> pa.Table:
        levels = np.sort(
            np.append(flatten_bytes(level_table["levels"])[0].view(np.int64), 0)
        )
        shared_counter_ids = levels >> LEVEL_BITS
        levels &= (1 << LEVEL_BITS) - 1
        set_tables = []
        for texts in iter_text_slices(chunk["text"]):
            shingles, offsets = compute_shingle_sets(texts, shingle_size)
            counter_ids = to_counter_ids(shingles)
            indices = np.searchsorted(shared_counter_ids, counter_ids, side="right") - 1
            shingle_levels = levels[indices] * (
                shared_counter_ids[indices] == counter_ids
            )
            set_tables.append(
                _build_set_table(shingles, shingle_levels, offsets, threshold_pct)
            )
        return pa.concat_tables(set_tables).add_column(0, "doc_id", chunk["doc_id"])

    docs_by_chunk = (
        with_partition_hash(texts_df)
        .withColumn("chunk", F.pmod("lot", n_chunks))
        .drop("lot")
        .groupBy("chunk")
    )
    counts_df = docs_by_chunk.applyInArrow(
        count_shingles, "bucket long, sender long, keys binary, holders binary"
    )
    levels_df = counts_df.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, "sender long, levels binary"
    )
    return docs_by_chunk.cogroup(levels_df.groupBy("sender")).applyInArrow(
        sort_by_frequency,
        "doc_id long, n_shingles long, digest binary, route long, grams array<long>",
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle fingerprints in ascending order, and their offsets."""
    words = split_words(texts, LOWERCASE_TRANSLATION)
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - shingle_size + 1, 0)
    hashes = hash_ngrams(padded, shingle_size)[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ]
    shingles = (hashes >> np.uint64(64 - FINGERPRINT_BITS)).view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_run_start = np.diff(shingles, prepend=-1, append=-1) != 0
    is_run_start[offsets] = True
    unique_indices = np.flatnonzero(is_run_start)
    return shingles[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)


def _compute_frequency_levels(bucket: pa.Table) -> pa.Table:
    """Return each chunk's frequency levels (four per doubling) for counters with a total above 1."""
    keys, offsets = flatten_bytes(bucket["keys"])
    keys = keys.view(np.uint32)
    partial_counts = flatten_bytes(bucket["holders"])[0].view(np.uint32)
    order = np.argsort(keys)
    key_offsets = run_offsets(keys[order])
    doc_freqs = np.empty(len(keys), np.int64)
    doc_freqs[order] = np.repeat(
        np.diff(lengths_to_offsets(partial_counts[order])[key_offsets]),
        np.diff(key_offsets),
    )
    shared_indices = np.flatnonzero(doc_freqs > 1)
    levels = np.minimum(
        4 * np.log2(doc_freqs[shared_indices]), (1 << LEVEL_BITS) - 1
    ).astype(np.int64)
    counter_ids = bucket["bucket"][0].as_py() << 32 | keys[shared_indices].astype(
        np.int64
    )
    offsets = np.searchsorted(shared_indices, offsets // keys.itemsize)
    columns = [
        bucket["sender"],
        make_binary_column(counter_ids << LEVEL_BITS | levels, offsets),
    ]
    return pa.table(columns, ["sender", "levels"]).filter(np.diff(offsets) > 0)


def _build_set_table(
    shingles: np.ndarray, levels: np.ndarray, offsets: np.ndarray, threshold_pct: int
) -> pa.Table:
    n_shared = np.diff(lengths_to_offsets(levels > 0)[offsets])
    n_shared[100 * n_shared < threshold_pct * np.diff(offsets)] = 0
    grams = [np.zeros(0, np.int64)]
    routing_keys = np.zeros(len(n_shared), np.int64)
    for row in np.flatnonzero(n_shared):
        shared_indices = offsets[row] + np.flatnonzero(
            levels[offsets[row] : offsets[row + 1]]
        )
        grams.append(
            np.sort(
                levels[shared_indices] << FINGERPRINT_BITS | shingles[shared_indices]
            )
        )
        routing_keys[row] = shingles[shared_indices[0]]
    columns = {
        "n_shingles": np.diff(offsets),
        "digest": [
            hashlib.sha1(shingles[start:end]).digest()
            for start, end in pairwise(offsets.tolist())
        ],
        "route": routing_keys,
        "grams": make_list_column(np.concatenate(grams), lengths_to_offsets(n_shared)),
    }
    return pa.table(columns)
