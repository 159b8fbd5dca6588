"""Vectorized word splitting and hashing for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Tables applied before splitting. Both lowercase A-Z; the second also maps ASCII punctuation to spaces.
LOWERCASE_TRANSLATION = bytes(range(256)).lower()
SEARCH_TERM_TRANSLATION = LOWERCASE_TRANSLATION.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """The 64-bit hash and starting byte position of each word in a batch, with per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_words(texts: pa.Array, translation: bytes | None = None) -> HashedWords:
    """Split on ASCII whitespace and hash each word, applying the `translation` table first if given."""
    data, offsets = flatten_bytes(texts)
    if translation:
        data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    in_word = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return HashedWords(
        hash_spans(data, starts, ends), starts, np.searchsorted(starts, offsets)
    )


def pack_prefix_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each span into a little-endian uint64."""
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    sliding_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    return sliding_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    lengths = ends - starts
    hashes = (
        mix64(pack_prefix_uint64(data, starts, lengths))
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_blocks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_blocks)
    offsets = 8 * concat_ranges(1, n_blocks)
    block_hashes = mix64(
        pack_prefix_uint64(data, starts[spans] + offsets, lengths[spans] - offsets)
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(block_hashes + offsets.view(np.uint64)), lengths_to_offsets(n_blocks)[:-1]
    )
    return hashes


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every word n-gram, indexed by the position of its first word.

    N-grams that cross text boundaries are included; callers must filter them out.
    """
    count = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:count].copy()
    for offset in range(1, ngram_size):
        ngram_hashes ^= ngram_hashes >> np.uint64(29)
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + count]
    return mix64(ngram_hashes)
