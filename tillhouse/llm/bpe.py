"""Byte-pair encoding (BPE) with forced-boundary splitting, and the matching decoder.

Two adjacent bytes can only be merged if they are also adjacent in some vocabulary token. Any other
byte pair is a forced boundary, so the fragments between boundaries are encoded independently and
their token IDs concatenated. Fragments are short and repeat often, even in text without spaces.

Results match the tokenizers library with `add_special_tokens=False` for byte-level BPE files, with
or without an end-of-word suffix. The library is only used for normalization and pre-tokenization.
"""

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillhouse.functions.expressions import quote_identifier
from tillhouse.llm.arrays import (
    SLICE_BYTES,
    split_by_size,
    flatten_values,
    make_list_column,
    lengths_to_offsets,
    to_string_list,
)
from tillhouse.llm.tasks import slice_batches, sanitize_text
from tillhouse.llm.tokens import (
    WORD_BPE,
    Encoder,
    CachingEncoder,
    supports_word_cache,
    broadcast_tokenizer,
    get_tokenizer_steps,
)
from tillhouse.session import ship_package

MAX_CACHED_FRAGMENTS = 100_000
MAX_CACHED_FRAGMENT_BYTES = 32

# Byte-level vocabularies map these bytes to themselves and the rest, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)


def encode_texts(
    docs_df: DataFrame, tokenizer: str = WORD_BPE, decode: bool = False
) -> DataFrame:
    """Replace each row's `text` with its token `ids`, without a shuffle.

    If `decode` is set, the IDs are also decoded into a `decoded` column in the same pass. Null and
    empty texts produce no IDs. Special tokens in the text map to their own IDs. Other columns pass
    through unless they share a name with an added column.
    """
    spec_broadcast = _broadcast_tokenizer(docs_df.sparkSession, tokenizer)
    added_schema = StructType.fromDDL("ids array<int>" + ", decoded string" * decode)
    passthrough_cols = docs_df.drop("text", *added_schema.names).columns
    # Python tasks do not support arbitrary column names, so alias these columns by position.
    aliased_cols = (
        F.col(quote_identifier(name)).alias(f"kept_{i}")
        for i, name in enumerate(passthrough_cols)
    )
    input_df = docs_df.select(*aliased_cols, sanitize_text())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = fragment_encoder(spec_broadcast.value)(batch["text"])
            ids = ids.view(np.int32)
            batch = batch.drop_columns("text").append_column(
                "ids", make_list_column(ids, offsets)
            )
            if decode:
                batch = batch.append_column(
                    "decoded", _get_decoder(spec_broadcast.value).decode(ids, offsets)
                )
            yield batch

    encoded_df = input_df.mapInArrow(
        encode_batches,
        StructType(input_df.drop("text").schema.fields + added_schema.fields),
    )
    return encoded_df.toDF(*passthrough_cols, *added_schema.names)


def decode_ids(df: DataFrame, tokenizer: str = WORD_BPE) -> DataFrame:
    """Decode the token `ids` into a `decoded` column, keeping special tokens.

    Null arrays decode to empty strings; null and unknown IDs are skipped.
    """
    spec_broadcast = _broadcast_tokenizer(df.sparkSession, tokenizer)

    def decode(id_arrays: pa.Array) -> pa.Array:
        row_ranges = split_by_size(flatten_values(id_arrays)[1], SLICE_BYTES // 4)
        decoder = _get_decoder(spec_broadcast.value)
        return pa.concat_arrays(
            [
                decoder.decode(*flatten_values(id_arrays[start:end]))
                for start, end in row_ranges
            ]
        )

    return df.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.array_compact("ids"))
    )


class FragmentEncoder:
    """BPE encoder that splits its input at byte pairs that occur in no vocabulary token."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = [
            chr(codepoint)
            for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        self._inner_ids = [vocab[char] for char in alphabet]
        self._final_ids = [vocab[char + word_suffix] for char in alphabet]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(merges)
        }
        vocab_byte_pairs = {
            pair
            for token in vocab
            for pair in pairwise(_token_to_bytes(token.removesuffix(word_suffix)))
        }
        self._forces_cut = np.ones((256, 256), bool)
        for pair in vocab_byte_pairs:
            self._forces_cut[pair] = False
        self._merge_cached = lru_cache(MAX_CACHED_FRAGMENTS)(self._merge)

    def cuts(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the fragment offsets: all word boundaries and forced boundaries."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._forces_cut[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(
        self, data: bytes, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the concatenated words in `data`, returning token IDs and per-word offsets."""
        fragment_offsets = self.cuts(np.frombuffer(data, np.uint8), word_offsets)
        first_fragment_indices = np.searchsorted(fragment_offsets, word_offsets)
        is_word_boundary = np.zeros(len(fragment_offsets), bool)
        is_word_boundary[first_fragment_indices] = True
        encoded = []
        for (start, end), ends_word in zip(
            pairwise(fragment_offsets.tolist()), is_word_boundary[1:].tolist()
        ):
            merge = (
                self._merge_cached
                if end - start <= MAX_CACHED_FRAGMENT_BYTES
                else self._merge
            )
            encoded.append(merge(data[start:end], ends_word))
        ids, offsets = flatten_values(pa.array(encoded, pa.large_list(pa.uint32())))
        return ids, offsets[first_fragment_indices]

    def _merge(self, fragment: bytes, ends_word: bool) -> list[int]:
        """Apply BPE merges by rank, leftmost first. A heap keeps this fast for long fragments."""
        symbols = [self._inner_ids[byte] for byte in fragment]
        if ends_word:
            symbols[-1] = self._final_ids[fragment[-1]]
        get_merge = self._merges.get
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(symbols)))
            if merge
        ]
        heapq.heapify(heap)
        # The symbols form a doubly linked list. The trailing None sentinel also covers index -1.
        symbols.append(None)
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols)))
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_merge((symbols[pos], symbols[right])) is not merge:
                continue
            symbols[pos], symbols[right] = merge[1], None
            next_pos[pos] = right = next_pos[right]
            prev_pos[right] = pos
            for left, right in ((prev_pos[pos], pos), (pos, right)):
                if merge := get_merge((symbols[left], symbols[right])):
                    heapq.heappush(heap, (merge, left))
        return [symbol for symbol in symbols if symbol is not None]


class _Decoder:
    """Concatenates token bytes, or joins token strings with spaces if the spec has no decoder."""

    def __init__(self, spec: dict):
        self._joins_bytes = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._joins_bytes else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())
        self._known = self._tokens.is_valid().to_numpy(zero_copy_only=False)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        in_vocab = (ids >= 0) & self._known.take(ids, mode="clip")
        tokens = make_list_column(
            self._tokens.take(ids[in_vocab]), lengths_to_offsets(in_vocab)[offsets]
        )
        if not self._joins_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


@lru_cache(maxsize=1)
def _get_decoder(spec_json: str) -> _Decoder:
    return _Decoder(json.loads(spec_json))


@lru_cache(maxsize=1)
def fragment_encoder(spec_json: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON spec, cached per worker."""
    spec = json.loads(spec_json)
    encoder = FragmentEncoder(spec["model"])
    spec["model"] |= {"vocab": {}, "merges": []}
    preprocessor = Tokenizer.from_str(json.dumps(spec | {"added_tokens": []}))
    normalize = (
        preprocessor.normalizer.normalize_str
        if preprocessor.normalizer is not None
        else str
    )
    pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
    special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
    longest_first = sorted(special_ids, key=len, reverse=True)
    split_on_special_tokens = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    ).split

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, cumulative_counts, special_tokens = [], [(0, 0)], []
        for text in to_string_list(texts):
            for part in split_on_special_tokens(text):
                if part in special_ids:
                    special_tokens.append((len(words), special_ids[part]))
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            cumulative_counts.append((len(words), len(special_tokens)))
        lengths = np.array([len(word) for word in words], np.int64)
        ids, offsets = encoder.encode(
            _token_to_bytes("".join(words)), lengths_to_offsets(lengths)
        )
        next_word_indices, ids_to_insert = (
            np.array(special_tokens, np.int64).reshape(-1, 2).T
        )
        word_counts, special_counts = np.array(cumulative_counts).T
        return (
            np.insert(ids, offsets[next_word_indices], ids_to_insert),
            offsets[word_counts] + special_counts,
        )

    return CachingEncoder(encode) if supports_word_cache(spec) else encode


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _broadcast_tokenizer(spark: SparkSession, tokenizer: str) -> Broadcast:
    """Broadcast a tokenizer spec, rejecting options that would produce incorrect token IDs."""
    ship_package(spark)
    spec_broadcast = broadcast_tokenizer(spark, tokenizer)
    spec = json.loads(spec_broadcast.value)
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        spec["model"]["type"] != "BPE"
        or [step["type"] for step in get_tokenizer_steps(spec["pre_tokenizer"])[-1:]]
        != ["ByteLevel"]
        or any(
            step["type"] != "ByteLevel" for step in get_tokenizer_steps(spec["decoder"])
        )
        or any(spec["model"].get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{tokenizer} is not a plain byte-level BPE tokenizer")
    return spec_broadcast
