"""Encode text with a tokenizer file, caching the token ids of short words in each worker."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    make_binary_column,
    split_by_size,
    flatten_bytes,
    flatten_values,
    lengths_to_offsets,
    concat_ranges,
    to_string_list,
    iter_text_slices,
)
from tillhouse.llm.words import pack_prefix_uint64, is_space

# Maps one slice of texts to uint32 token ids and per-text offsets.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# First-step pre-tokenizers that split at whitespace and between a letter and `_SPLIT_PUNCTUATION`.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_PRE_TOKENIZERS = (
    _BYTE_LEVEL,
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_SPLIT_PUNCTUATION = "!\"#$%&'()*+,-./"
# Normalizers that never merge characters across those boundaries.
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The second-to-last byte in the UTF-8 encoding of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def broadcast_tokenizer(spark: SparkSession, tokenizer: str) -> Broadcast:
    """Broadcast a tokenizer file's JSON, whose size is proportional to the vocabulary.

    A bare file name is resolved against the TOKENIZER_DIR environment variable.
    """
    return spark.sparkContext.broadcast(_read_tokenizer(tokenizer))


def broadcast_encoder(spark: SparkSession, tokenizer: str) -> Broadcast:
    """Like `broadcast_tokenizer`, but broadcast an `Encoder` for the file.

    Python workers outlive a job. Spark evicts a broadcast value from a worker when a task does not
    use it, so tasks in a stage share the encoder and its memory is freed for later work.
    """
    return spark.sparkContext.broadcast(_LazyEncoder(_read_tokenizer(tokenizer)))


def get_tokenizer_steps(component: dict | None) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer, which may be a single step or a sequence."""
    if not component:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


def supports_word_cache(spec: dict) -> bool:
    """Return whether `CachingEncoder`'s word splitting is known to preserve this tokenizer's ids."""
    pre_tokenizers = get_tokenizer_steps(spec["pre_tokenizer"])[:1]
    added_token_chars = "".join(token["content"] for token in spec["added_tokens"])
    return (
        any(
            supported.items() <= step.items()
            for step in pre_tokenizers
            for supported in _SUPPORTED_PRE_TOKENIZERS
        )
        and all(
            step in _SUPPORTED_NORMALIZERS
            for step in get_tokenizer_steps(spec["normalizer"])
        )
        and not any(
            char.isspace() or char in _SPLIT_PUNCTUATION for char in added_token_chars
        )
        and not any(token["rstrip"] for token in spec["added_tokens"])
    )


def library_encoder(spec_text: str) -> Encoder:
    """Build an encoder from tokenizer JSON that does not add special tokens, truncate or pad."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    spec = json.loads(spec_text)
    tokenizer = Tokenizer.from_str(spec_text)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                "<u4",
            )
            for text in to_string_list(texts)
        ]
        return flatten_values(pa.array(ids, pa.large_list(pa.uint32())))

    if not supports_word_cache(spec):
        return encode
    if spec["normalizer"] or not _BYTE_LEVEL.items() <= spec["pre_tokenizer"].items():
        return CachingEncoder(encode)

    length_by_id = {
        token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
    }
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in spec["added_tokens"]
    }
    token_lengths = np.array(
        [length_by_id.get(token_id, 0) for token_id in range(max(length_by_id) + 1)]
    )

    def encode_concatenated(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words per call, recovering per-word offsets from the tokens' byte lengths."""
        data, offsets = flatten_bytes(words)
        split_mask = ~_word_start_mask(data)[offsets]
        split_mask[::128] = True
        ids, _ = encode(make_binary_column(data, offsets[split_mask]))
        return ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)

    return CachingEncoder(encode_concatenated)


def encode_documents(
    encoder: Encoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, ...]:
    """Return ids and offsets for one or more texts of any total size, appending `end_id` to each."""
    encoded_slices = [encoder(text_slice) for text_slice in iter_text_slices(texts)]
    ids = np.concatenate(
        [np.insert(ids, offsets[1:], end_id) for ids, offsets in encoded_slices]
    )
    return ids, lengths_to_offsets(
        np.concatenate([np.diff(offsets) + 1 for _, offsets in encoded_slices])
    )


class CachingEncoder:
    """An `Encoder` that splits texts into words and calls `encode` only for cache misses.

    A word includes its leading whitespace. Words of up to 15 bytes are stored verbatim as keys, so
    there are no false hits. The cache is fixed-size and direct-mapped: a new entry evicts the one in
    its slot. A slot holds both halves of the key and the packed offset and count of the word's ids.
    Each core has its own cache outside the executor heap, 36 MB by default.
    """

    def __init__(self, encode: Encoder, slot_bits: int = 20, capacity: int = 4 << 20):
        self._encode = encode
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(
            1 << slot_bits, [("head", "u8"), ("tail", "u8"), ("ids", "u4")]
        )
        self._ids = np.zeros(capacity, np.uint32)
        self._filled = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        # Process very long texts in chunks of words to bound memory usage.
        encoded_chunks = [
            self._look_up(
                data[boundaries[start] : boundaries[end]],
                boundaries[start : end + 1] - boundaries[start],
            )
            for start, end in list(split_by_size(boundaries, 2 * SLICE_BYTES))
            or [(0, 0)]
        ]
        ids, counts = map(np.concatenate, zip(*encoded_chunks))
        return ids, lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]

    def _look_up(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts for the words between `boundaries`."""
        lengths = np.diff(boundaries)
        heads = pack_prefix_uint64(data, boundaries[:-1], lengths)
        tails = pack_prefix_uint64(data, boundaries[:-1] + 8, lengths - 8) << np.uint64(
            8
        )
        tails |= np.minimum(lengths, 16).view(np.uint64)
        slots = (
            (heads * GOLDEN_GAMMA >> np.uint64(9)) + heads + tails
        ) * GOLDEN_GAMMA >> self._shift

        cached_entries = self._slots.take(slots.view(np.int64))
        packed_ranges = cached_entries["ids"].astype(np.int64)
        starts = packed_ranges >> 6
        counts = packed_ranges & 63
        misses = np.flatnonzero(
            (cached_entries["head"] != heads) | (cached_entries["tail"] != tails)
        )
        uncached_words = (
            make_binary_column(data, boundaries).take(misses).dictionary_encode()
        )
        new_ids, new_offsets = self._encode(uncached_words.dictionary)
        starts[misses] = self._filled + new_offsets[uncached_words.indices]
        counts[misses] = np.diff(new_offsets)[uncached_words.indices]

        if self._filled + len(new_ids) <= len(self._ids):
            id_buffer = self._ids
            id_buffer[self._filled : self._filled + len(new_ids)] = new_ids
            self._filled += len(new_ids)
            cacheable = misses[(lengths[misses] < 16) & (counts[misses] < 64)]
            new_entries = (
                heads[cacheable],
                tails[cacheable],
                starts[cacheable] << 6 | counts[cacheable],
            )
            self._slots[slots[cacheable]] = np.rec.fromarrays(
                new_entries, self._slots.dtype
            )
        else:
            id_buffer = np.concatenate((self._ids[: self._filled], new_ids))
            self._slots[:], self._filled = 0, 0
        return id_buffer.take(concat_ranges(starts, counts)), counts


@dataclass
class _LazyEncoder:
    """An `Encoder` that is serialized as tokenizer JSON and initialized on first use."""

    spec_text: str

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode(texts)

    @cached_property
    def _encode(self) -> Encoder:
        encode = library_encoder(self.spec_text)
        # Release freed memory that the allocators retain from earlier tasks and JSON parsing.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return encode


def _read_tokenizer(tokenizer: str) -> str:
    folder = "" if os.path.dirname(tokenizer) else os.environ.get("TOKENIZER_DIR", "")
    return Path(folder, tokenizer).read_text(encoding="utf-8")


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag ASCII whitespace after definite non-whitespace, and `_SPLIT_PUNCTUATION` after an ASCII letter."""
    is_whitespace = is_space(data)
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_punctuation = data - np.uint8(ord(_SPLIT_PUNCTUATION[0])) < len(
        _SPLIT_PUNCTUATION
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (is_whitespace[1:] > is_whitespace[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    after_multibyte = np.flatnonzero(is_start[1:] & (data >= 0x80)) + 1
    is_start[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    return is_start
