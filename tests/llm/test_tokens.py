"""Test encoding, decoding, token files and token counts against the tokenizers library."""

import hashlib
import json
import math
import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    library,
    encode_with_reference,
    make_edge_case_and_long_texts,
    make_random_text,
    make_rows_df,
    read_sample_column,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.bpe import (
    FragmentEncoder,
    decode_ids,
    encode_texts,
    fragment_encoder,
)
from tillhouse.llm.token_counts import (
    length_histogram,
    build_length_profile,
    compute_length_quantiles,
)
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokens import BYTE_BPE, WORD_BPE, CachingEncoder, library_encoder

TRICKY_PARTS = [
    *" \n\t\r\xa0\u2003'.,!#<|1aAsté\u0301Σ中",
    "'ll",
    "the",
    "<|endoftext|>",
    "  ",
]
TRICKY_TEXT = st.lists(st.sampled_from(TRICKY_PARTS)).map("".join)


def encode_per_text(encoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@pytest.mark.parametrize("build", [library_encoder, fragment_encoder])
def test_token_ids_match_reference_for_arbitrary_texts(name, build):
    encoder = build(library(name).to_str())

    @settings(max_examples=150, deadline=None, database=None, derandomize=True)
    @given(st.lists(TRICKY_TEXT | st.text(), min_size=1))
    def assert_matches_reference(texts):
        assert encode_per_text(encoder, texts) == [
            encode_with_reference(name, text) for text in texts
        ]

    assert_matches_reference()


def test_encoding_is_correct_after_cache_overflow():
    encoder = CachingEncoder(
        library_encoder(library(BYTE_BPE).to_str()), slot_bits=4, capacity=300
    )
    rng = random.Random(1)
    for _ in range(30):
        texts = [make_random_text(rng, rng.choice([5, 200]), "et"), None]
        assert encode_per_text(encoder, texts) == [
            encode_with_reference(BYTE_BPE, text) for text in texts
        ]


def test_context_dependent_tokenizer_receives_unsplit_texts():
    spec = json.loads(library(BYTE_BPE).to_str())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    encoded = encode_per_text(library_encoder(json.dumps(spec)), ["one.\ntwo"])
    assert encoded == [encode_with_reference(BYTE_BPE, " one.\ntwo")]


def test_words_are_split_at_unmergeable_byte_pairs():
    encoder = FragmentEncoder(json.loads(library(WORD_BPE).to_str())["model"])
    word = "hello\x01world".encode()
    split_offsets = encoder.cuts(
        np.frombuffer(word, np.uint8), np.array([0, len(word)])
    )
    assert split_offsets.tolist() == [0, 5, 6, 11]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_edge_case_texts_round_trip(spark, name):
    texts = make_edge_case_and_long_texts()
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "ids", "Decoded"
    ).coalesce(1)
    encoded_df = encode_texts(docs, name, decode=True)
    assert encoded_df.columns == ["doc_id", "odd.name", "ids", "decoded"]
    rows = decode_ids(
        encoded_df.withColumnRenamed("decoded", "at_once"), name
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == encode_with_reference(name, texts[row.doc_id])
        assert row.decoded == row.at_once == library(name).decode(row.ids, False)
        assert name == WORD_BPE or row.decoded == (texts[row.doc_id] or "")


def test_decode_handles_nulls_unknown_ids_and_partial_characters(spark):
    partial_char_ids = encode_with_reference(BYTE_BPE, "🎁")[:1]
    id_arrays = [None, [], [None, 0, -1, 99_999, 1], partial_char_ids]
    df = spark.createDataFrame(
        [(ids,) for ids in id_arrays], "ids array<int>"
    ).coalesce(1)
    assert_rows(
        decode_ids(df, BYTE_BPE).select("decoded"), ("",), ("",), ('!"',), ("\ufffd",)
    )


def test_invalid_utf8_is_replaced(spark):
    docs = spark.sql("SELECT string(X'61FF') AS text")
    assert encode_texts(docs, BYTE_BPE).first().ids == encode_with_reference(
        BYTE_BPE, "a\ufffd"
    )


def test_unsupported_tokenizers_are_rejected(spark, tmp_path):
    spec = json.loads(library(BYTE_BPE).to_str())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        encode_texts(make_documents_df(spark, []), str(tmp_path / "dropout.json"))


def test_digests_match_reference_on_sample_data(spark, sample_data):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in read_sample_column(
        sample_data, "documents", "doc_id", "text"
    ).items():
        ids = encode_with_reference(WORD_BPE, text)
        decoded = library(WORD_BPE).decode(ids, False)
        expected.append(
            (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert_rows(queries.bpe_round_trip(spark, sample_data), *expected)


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_ids_in_order(
    spark, tmp_path, configure, end_id, id_type
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows_with_ids = [
        (7 * i - 20, text) for i, text in enumerate(make_edge_case_and_long_texts())
    ]
    rows = [(None, "no id"), *rows_with_ids, (2**62, "twice"), (2**62, "twice")]
    output_dir = tmp_path / "100% of the tokens"
    docs = with_conflicting_columns(
        make_rows_df(spark, rows[::-1]), "part", "start", "ids"
    )
    write_token_files(docs, str(output_dir), end_id=end_id)

    encoded = [[*encode_with_reference(BYTE_BPE, text), end_id] for _, text in rows]
    start_offsets = accumulate(map(len, encoded), initial=0)
    assert_rows(
        read_token_files(spark, str(output_dir)),
        *(
            (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
            for (doc_id, _), start, ids in zip(rows, start_offsets, encoded)
        ),
    )
    parts = [
        np.memmap(path, id_type, "r") for path in sorted(output_dir.glob("*.tokens"))
    ]
    assert len(parts) > 1
    assert np.array_equal(np.concatenate(parts), np.concatenate(encoded))


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_spread_across_write_tasks(
    spark, tmp_path, configure, doc_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_token_files(
        make_rows_df(spark, [(doc_id, "word")] * 1_600).repartition(16), str(tmp_path)
    )

    assert (
        max(
            part.n_docs for part in spark.read.parquet(f"{tmp_path}/manifest").collect()
        )
        <= 400
    )
    assert_rows(
        read_token_files(spark, str(tmp_path)).drop("ids"),
        *((doc_id, 2 * i, 2) for i in range(1_600)),
    )


def test_files_from_failed_task_attempts_are_ignored(spark, tmp_path):
    (tmp_path / "part-000000-lost.tokens").write_bytes(b"cut off")
    write_token_files(make_documents_df(spark, [""]), str(tmp_path))
    assert_rows(read_token_files(spark, str(tmp_path)), (0, 0, 1, bytes(4)))


def test_token_files_match_reference_on_sample_data(spark, sample_data):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_column(sample_data, "documents", "doc_id", "text").items()
    ):
        ids = np.array([*encode_with_reference(BYTE_BPE, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.token_file_contents(spark, sample_data), *expected)


def test_length_profile_matches_brute_force_counts_for_each_limit(spark):
    texts = make_edge_case_and_long_texts() + EDGE_CASE_TEXTS
    lengths = sorted(len(encode_with_reference(BYTE_BPE, text)) for text in texts)
    limits = [1, 5, 4_096, 10**7]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "n_tokens", "n_docs"
    )
    profile = build_length_profile(length_histogram(docs), limits)
    assert sorted(map(tuple, profile.collect())) == [
        (
            limit,
            lengths.count(limit),
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in sorted({*lengths, *limits})
    ]
    quantiles = [0.0, 0.1, 0.5, 0.99, 1.0]
    assert_rows(
        compute_length_quantiles(profile, quantiles),
        *((q, lengths[max(math.ceil(q * len(lengths)), 1) - 1]) for q in quantiles),
    )
