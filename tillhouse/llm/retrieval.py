"""BM25 retrieval over shards of related documents.

Terms are lowercased words with punctuation removed, hashed into a fixed number of buckets. Document
frequencies and mean document length are computed over the whole corpus, so a score does not depend
on the shard in which it is computed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    flatten_bytes,
    flatten_values,
    make_list_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    count_values,
    iter_text_slices,
)
from tillhouse.llm.tasks import ROW_BYTES, select_id_and_text, slice_batches
from tillhouse.llm.words import SEARCH_TERM_TRANSLATION, split_words

TERM_BITS = 20
NUM_TERMS = 1 << TERM_BITS

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

# Postings are stored densely for terms in at least 1 / DENSE_TERM_DIVISOR of a shard's documents.
DENSE_TERM_DIVISOR = 8

# Number of counters per band. Each band is aggregated by a single task.
_BAND_SIZE = 1 << 15


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics, which take 12 MB regardless of corpus size.

    A document's routing key is its smallest term hash (a MinHash), which two documents share with
    probability equal to the Jaccard similarity of their terms. `route_offsets` holds the cumulative
    byte offset of each routing key.
    """

    idf: np.ndarray
    mean_words: float
    route_offsets: np.ndarray

    def positions(self, texts: pa.Array, salts: np.ndarray) -> np.ndarray:
        """Return a salted byte position for each text within its routing key's range.

        Splitting the positions into equal ranges gives equal-sized shards: small keys share a
        shard, and a hot key covering a third of the corpus is spread over a third of the shards.
        """
        routing_keys = np.concatenate(
            [
                _compute_routing_keys(*_hash_terms(text_slice))
                for text_slice in iter_text_slices(texts)
            ]
        )
        start = self.route_offsets[routing_keys]
        end = self.route_offsets[routing_keys + 1]
        return start + mix64(salts.view(np.uint64)).view(np.int64) % np.maximum(
            end - start, 1
        )


def compute_corpus_statistics(docs_df: DataFrame) -> CorpusStatistics:
    """Compute corpus statistics in a single scan, shuffling only per-task partial sums."""
    route_base, totals_base = NUM_TERMS, 2 * NUM_TERMS

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(totals_base + 2, np.int64)
        for batch in slice_batches(batches):
            terms, offsets = _hash_terms(batch["text"])
            np.add.at(
                counters,
                count_values(offsets_to_row_indices(offsets) * NUM_TERMS + terms)[0]
                % NUM_TERMS,
                1,
            )
            row_sizes = np.diff(flatten_bytes(batch["text"])[1]) + ROW_BYTES
            np.add.at(
                counters, route_base + _compute_routing_keys(terms, offsets), row_sizes
            )
            counters[totals_base:] += len(batch), len(terms)
        yield _split_into_bands(counters, 0)

    def merge_partial_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_BAND_SIZE, np.int64)
        for batch in batches:
            np.add.at(
                counters,
                flatten_values(batch["slots"])[0] % _BAND_SIZE,
                flatten_values(batch["sums"])[0],
            )
        yield _split_into_bands(counters, key[0].as_py() * _BAND_SIZE)

    schema = "band long, slots array<int>, sums array<long>"
    partial_counts_df = (
        select_id_and_text(docs_df)
        .select("text")
        .mapInArrow(compute_partial_counts, schema)
    )
    merged_counts = (
        partial_counts_df.groupBy("band")
        .applyInArrow(merge_partial_counts, schema)
        .toArrow()
    )
    counters = np.zeros(totals_base + 2, np.int64)
    counters[flatten_values(merged_counts["slots"])[0]] = flatten_values(
        merged_counts["sums"]
    )[0]
    doc_freqs, (n_docs, n_words) = counters[:route_base], counters[totals_base:]
    idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)
    return CorpusStatistics(
        idf,
        max(n_words, 1) / max(n_docs, 1),
        lengths_to_offsets(counters[route_base:totals_base]),
    )


class InvertedIndex:
    """Inverted index for one shard, with documents identified by their position in `texts`.

    Frequent terms account for most postings. Each is stored as a dense row with one weight per
    document, because summing dense rows is much faster than summing posting lists.
    """

    def __init__(self, texts: pa.Array, corpus_stats: CorpusStatistics):
        hashed_slices = [
            _hash_terms(text_slice) for text_slice in iter_text_slices(texts)
        ]
        doc_lengths = np.concatenate([np.diff(offsets) for _, offsets in hashed_slices])
        term_hashes = np.concatenate([terms for terms, _ in hashed_slices])
        postings, term_freqs = count_values(
            term_hashes << 32 | offsets_to_row_indices(lengths_to_offsets(doc_lengths))
        )
        terms = postings >> 32
        self._docs = postings & 0xFFFFFFFF
        length_norm = K1 * (1 - B + B * doc_lengths / corpus_stats.mean_words)
        self._weights = (
            corpus_stats.idf[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[self._docs])
        )

        offsets = run_offsets(terms)
        list_ids = offsets_to_row_indices(offsets)
        self._list_starts = offsets[:-1]
        self._list_sizes = np.diff(offsets)
        self._lists_by_doc = np.sort(self._docs << 32 | list_ids) & 0xFFFFFFFF
        self._doc_offsets = lengths_to_offsets(
            np.bincount(self._docs, minlength=len(texts))
        )

        is_dense_term = self._list_sizes * DENSE_TERM_DIVISOR >= len(texts)
        self._row_of_list = np.where(is_dense_term, np.cumsum(is_dense_term) - 1, -1)
        self._rows = np.zeros((is_dense_term.sum(), len(texts)), np.float32)
        dense_mask = is_dense_term[list_ids]
        self._rows[self._row_of_list[list_ids[dense_mask]], self._docs[dense_mask]] = (
            self._weights[dense_mask]
        )
        self._list_sizes[is_dense_term] = 0

    def search(self, doc_index: int) -> np.ndarray:
        """Return every document's BM25 score, using all terms of `doc_index` as the query."""
        list_ids = self._lists_by_doc[
            self._doc_offsets[doc_index] : self._doc_offsets[doc_index + 1]
        ]
        hits = concat_ranges(self._list_starts[list_ids], self._list_sizes[list_ids])
        sparse_scores = np.bincount(
            self._docs.take(hits), self._weights.take(hits), self._rows.shape[1]
        )
        dense_rows = self._row_of_list[list_ids]
        return sparse_scores + self._rows.take(dense_rows[dense_rows >= 0], axis=0).sum(
            axis=0
        )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, SEARCH_TERM_TRANSLATION)
    return (words.hashes >> np.uint64(64 - TERM_BITS)).view(np.int64), words.offsets


def _compute_routing_keys(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    min_hashes = np.minimum.reduceat(np.append(terms, NUM_TERMS - 1), offsets[:-1])
    return np.where(np.diff(offsets) > 0, min_hashes, NUM_TERMS - 1)


def _split_into_bands(counters: np.ndarray, first_slot: int) -> pa.RecordBatch:
    nonzero_indices = np.flatnonzero(counters)
    slots = first_slot + nonzero_indices
    band_offsets = run_offsets(slots // _BAND_SIZE)
    columns = {
        "band": slots[band_offsets[:-1]] // _BAND_SIZE,
        "slots": make_list_column(slots.astype(np.int32), band_offsets),
        "sums": make_list_column(counters[nonzero_indices], band_offsets),
    }
    return pa.record_batch(columns)
