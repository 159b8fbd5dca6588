"""Packing related documents into training sequences by lexical retrieval.

Documents are routed to shards of similar texts, and each shard gets a BM25 index. The first
document in a window is its seed. Its highest-scoring unused neighbours follow until the window is
full; the one that overflows is split, and its remainder seeds the next window. As a result, only
the last window of a shard needs padding. The texts are scanned twice and shuffled once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import named_exprs
from tillhouse.llm.arrays import (
    make_binary_column,
    flatten_bytes,
    lengths_to_offsets,
    to_contiguous_array,
)
from tillhouse.llm.retrieval import InvertedIndex, compute_corpus_statistics
from tillhouse.llm.tasks import select_id_and_text, with_partition_hash
from tillhouse.llm.tokens import BYTE_BPE, encode_documents, broadcast_encoder

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer: str = BYTE_BPE,
    window: int = 1_024,
    end_id: int = 0,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and split them into pieces that fill sequences.

    A piece holds `length` token ids from position `start` of its document's `doc_tokens`, and is
    placed at `offset` in sequence `sequence_id`. `ids` holds them as little-endian unsigned 32-bit
    integers. Sequence ids are unique but not consecutive. Larger shards find closer neighbours, at
    a per-document cost proportional to `shard_bytes`.

    A null or empty text encodes to just `end_id`. Every row is packed as a separate document, even
    with a null or duplicate `doc_id`, and heavily duplicated rows are spread across shards. Ties go
    to the smaller `doc_id`, so the result does not depend on how the input is partitioned.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer)
    corpus_stats = spark.sparkContext.broadcast(compute_corpus_statistics(docs))

    def assign_shards(texts: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            corpus_stats.value.positions(texts, salts.to_numpy()) // shard_bytes
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = to_contiguous_array(shard["text"])
        ids, offsets = encode_documents(encoder.value, texts, end_id)
        order = compute_packing_order(
            InvertedIndex(texts, corpus_stats.value), np.diff(offsets), window
        )
        token_bytes, _ = flatten_bytes(make_binary_column(ids, offsets).take(order))
        offsets = lengths_to_offsets(np.diff(offsets)[order])
        boundaries = np.union1d(offsets, np.arange(0, offsets[-1], window))
        doc_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        columns = {
            "doc_id": shard["doc_id"].take(order[doc_indices]),
            "start": boundaries[:-1] - offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + boundaries[:-1] // window,
            "offset": boundaries[:-1] % window,
            "ids": make_binary_column(token_bytes.view("<u4"), boundaries),
        }
        return pa.table(columns)

    shard = F.arrow_udf(assign_shards, "long")("text", "lot")
    routed = with_partition_hash(select_id_and_text(docs)).select(
        "doc_id", "text", shard.alias("shard")
    )
    return routed.groupBy("shard").applyInArrow(pack_shard, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 1_024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `doc_ids`, `n_tokens` and padded `ids`."""
    sorted_pieces = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', int({window} - n_tokens)))"
    concatenated = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    columns = named_exprs(
        doc_ids="pieces.doc_id", n_tokens="n_tokens", ids=f"{concatenated} || {padding}"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        *named_exprs(pieces=sorted_pieces, n_tokens="sum(length)")
    )
    return sequences.select("sequence_id", *columns)


def compute_packing_order(
    index: InvertedIndex, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return the order in which a shard's documents are packed into windows."""
    order, window_offset = [], 0
    scores = np.zeros(len(lengths))
    used = np.zeros(len(lengths), bool)
    while len(order) < len(lengths):
        doc = int(np.where(used, -1, scores).argmax())
        order.append(doc)
        used[doc] = True
        is_seed = window_offset == 0 or window_offset + lengths[doc] > window
        window_offset = (window_offset + lengths[doc]) % window
        if is_seed and window_offset:
            scores = index.search(doc)
    return np.array(order)
