"""Exact token counts from a histogram of encoded lengths.

Texts are encoded once, and only pre-aggregated length counts are shuffled. Suffix sums over the
histogram then give totals, quantiles and the cost of any context limit. A corpus of T tokens has
fewer than sqrt(2 T) + 1 distinct lengths, so the histogram stays small.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import named_exprs
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.tokens import BYTE_BPE, broadcast_encoder
from tillhouse.session import materialize

CONTEXT_LIMITS = tuple(2**power for power in range(7, 18))

# Suffix sums run within buckets of this width; only the bucket totals go to a single partition.
LENGTH_BUCKET_WIDTH = 4_096


def with_token_count(docs: DataFrame, tokenizer: str = BYTE_BPE) -> DataFrame:
    """Add `n_tokens`, the token count of the full text (0 for null or empty text)."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder.value(texts)[1]))

    return docs.withColumn(
        "n_tokens", apply_text_udf(docs.sparkSession, count_tokens, "long")
    )


def length_histogram(docs: DataFrame, tokenizer: str = BYTE_BPE) -> DataFrame:
    """Materialize `n_docs` for each distinct `n_tokens`. Duplicate rows are all counted."""
    lengths = with_token_count(docs.select("text"), tokenizer)
    return materialize(
        lengths.groupBy("n_tokens").agg(*named_exprs(n_docs="count(*)")), "lengths"
    )


def build_length_profile(
    histogram: DataFrame, limits: Sequence[int] = CONTEXT_LIMITS
) -> DataFrame:
    """Compute truncation statistics for each observed length and each context limit in `limits`.

    Returns `n_tokens`, `n_docs`, `docs_longer`, `truncated_tokens` (tokens left after truncating
    every document to that length), `quantile` (the fraction of documents that fit), `total_docs`
    and `total_tokens`. Between rows, `truncated_tokens` grows by `docs_longer` per extra token in
    the limit. A union of histograms is treated as one corpus, and empty input returns no rows.
    """
    counts = histogram.select("n_tokens", "n_docs")
    limit_col = F.explode(F.lit(list(limits)).cast("array<long>"))
    counts = (
        counts.union(counts.limit(1).select(limit_col, F.lit(0)))
        .groupBy("n_tokens")
        .agg(*named_exprs(n_docs="sum(n_docs)", tokens="sum(n_docs * n_tokens)"))
        .withColumn("band", F.expr(f"n_tokens div {LENGTH_BUCKET_WIDTH}"))
    )
    bucket_totals = counts.groupBy("band").agg(
        *named_exprs(docs="sum(n_docs)", tokens="sum(tokens)")
    )
    bucket_totals = bucket_totals.select(
        "band",
        *named_exprs(
            docs_beyond="sum(docs) OVER (ORDER BY band DESC) - docs",
            tokens_beyond="sum(tokens) OVER (ORDER BY band DESC) - tokens",
            total_docs="sum(docs) OVER ()",
            total_tokens="sum(tokens) OVER ()",
        ),
    )
    suffix_window = "OVER (PARTITION BY band ORDER BY n_tokens DESC)"
    suffix_sums = named_exprs(
        docs_longer=f"docs_beyond + sum(n_docs) {suffix_window} - n_docs",
        tokens_longer=f"tokens_beyond + sum(tokens) {suffix_window} - tokens",
    )
    return (
        counts.join(bucket_totals, "band")
        .select("*", *suffix_sums)
        .selectExpr(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "total_tokens - tokens_longer + n_tokens * docs_longer AS truncated_tokens",
            "(total_docs - docs_longer) / total_docs AS quantile",
            "total_docs",
            "total_tokens",
        )
    )


def compute_length_quantiles(
    profile: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (`share`), return the smallest `n_tokens` covering that fraction of documents."""
    decimal_probs = F.array(
        *(F.lit(Decimal(str(prob))).cast("decimal(13,12)") for prob in probabilities)
    )
    target_rank = "greatest(ceil(share * total_docs), 1)"
    cumulative_docs = "total_docs - docs_longer"
    return (
        profile.withColumn("share", F.explode(decimal_probs))
        .filter(
            f"{target_rank} BETWEEN {cumulative_docs} - n_docs + 1 AND {cumulative_docs}"
        )
        .selectExpr("double(share) AS share", "n_tokens")
    )
