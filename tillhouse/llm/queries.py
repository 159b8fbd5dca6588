"""Queries that run the LLM operators on the `documents`, `labels` and `embeddings` datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    jaccard,
    neighbours,
    packing,
    sharding,
    token_counts,
    token_files,
)
from tillhouse.llm.quality_classifier import fit_discriminant, score_quality
from tillhouse.llm.quality_rules import apply_rules, fit_rules
from tillhouse.llm.secret_scan import fit_secret_model, redact_secrets
from tillhouse.llm.statistics import materialize_statistics
from tillhouse.session import scratch_folder
from tillhouse.sources.datasets import read_dataset

# Selects the 20% of documents whose labels are held out from classifier training.
HOLDOUT_CONDITION = "crc32(CAST(string(doc_id) AS binary)) % 5 = 0"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 1,024-token sequences and return each segment's position."""
    segments_df = packing.pack_by_retrieval(_read_documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically shuffle documents into 16 shards balanced by row count."""
    text_bytes_expr = "CAST(coalesce(text, '') AS binary)"
    docs_df = _read_documents(spark, data_dir).selectExpr(
        "doc_id",
        f"octet_length({text_bytes_expr}) + 1L AS size",
        f"crc32({text_bytes_expr}) AS text_crc32",
    )
    return sharding.shuffle_into_shards(docs_df, shards=16).selectExpr(
        *docs_df.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    encoded_df = bpe.encode_texts(
        _read_documents(spark, data_dir).select("doc_id", "text"), decode=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and summarise their contents."""
    path = scratch_folder(spark, "tokens")
    token_files.write_token_files(_read_documents(spark, data_dir), path)
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics with its quality rule and isolation forest results."""
    stats_df = materialize_statistics(_read_documents(spark, data_dir))
    results_df = apply_rules(
        stats_df, fit_rules(stats_df, read_dataset(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token length histogram, with quantiles and tokens retained at each limit."""
    return token_counts.build_length_profile(
        token_counts.length_histogram(_read_documents(spark, data_dir))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets and redacted text."""
    docs_df = _read_documents(spark, data_dir)
    redacted_df = redact_secrets(
        docs_df, fit_secret_model(docs_df, path="source"), path="source"
    )
    n_secrets = F.size("secrets").cast("long").alias("n_secrets")
    return redacted_df.select("doc_id", "n_candidates", n_secrets, "secrets", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without the held-out labels and predict each document's probability of high quality."""
    stats_df = materialize_statistics(_read_documents(spark, data_dir))
    train_labels_df = read_dataset(spark, data_dir, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    scored_df = score_quality(stats_df, fit_discriminant(stats_df, train_labels_df))
    return scored_df.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings_df = read_dataset(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings_df)
    return neighbours.search(index, embeddings_df.filter("vec_id % 20 = 0"), k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its smallest `doc_id`."""
    return jaccard.find_near_duplicate_components(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents")
