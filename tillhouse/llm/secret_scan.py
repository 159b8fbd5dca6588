"""Secret detection and redaction, with a random forest to filter out false positives.

Broad patterns generate candidates, most of which are harmless. The forest is trained on labelled
findings and classifies every candidate. Findings with an unambiguous format or context are labelled
heuristically, so a corpus can be scanned without prior review; manual labels override heuristic
ones. The texts are scanned three times and never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.functions.expressions import named_exprs
from tillhouse.llm.arrays import (
    make_binary_column,
    flatten_bytes,
    run_offsets,
    iter_text_slices,
)
from tillhouse.llm.secret_candidates import (
    LONGEST_WORD,
    REDACTED,
    SHORTEST_WORD,
    Dictionary,
    iter_candidates,
)
from tillhouse.llm.tasks import sanitize_text
from tillhouse.llm.trees import Forest, Split, fit_forest
from tillhouse.llm.words import SEARCH_TERM_TRANSLATION
from tillhouse.session import ship_package


@dataclass(frozen=True)
class SecretModel:
    """A forest whose leaves hold secret probabilities, and the dictionary used for its features."""

    forest: Forest
    dictionary: Dictionary


def build_dictionary(docs_df: DataFrame, size: int = 20_000) -> Dictionary:
    """Build a dictionary of the corpus's `size` most frequent words of 3 to 8 ASCII letters."""
    ship_package(docs_df.sparkSession)

    def count_slice_words(texts: pa.Array) -> pa.Table:
        data, offsets = flatten_bytes(texts)
        data = np.frombuffer(
            data.tobytes().translate(SEARCH_TERM_TRANSLATION), np.uint8
        )
        words = pc.ascii_split_whitespace(
            make_binary_column(data, offsets).view(pa.string())
        ).flatten()
        words, frequencies = words.value_counts().flatten()
        is_valid_word = pc.match_substring_regex(
            words, f"^[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}$"
        )
        return pa.table({"word": words, "uses": frequencies}).filter(is_valid_word)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_counts = pa.concat_tables(
                map(count_slice_words, iter_text_slices(batch["text"]))
            )
            batch_counts = slice_counts.group_by("word", use_threads=False).aggregate(
                [("uses", "sum")]
            )
            yield from batch_counts.rename_columns(
                slice_counts.column_names
            ).to_batches()

    counts_df = docs_df.select(sanitize_text()).mapInArrow(
        count_words, "word string, uses long"
    )
    ranked_df = (
        counts_df.groupBy("word")
        .agg(*named_exprs(uses="sum(uses)"))
        .orderBy(F.desc("uses"), "word")
    )
    return Dictionary(word for word, _ in ranked_df.take(size))


def find_candidates(
    docs_df: DataFrame, dictionary: Dictionary, path: str | None = None
) -> DataFrame:
    """Return one row per candidate: `doc_id`, `start`, `end`, `kind`, `features`, `label`, `reason`.

    `label` and `reason` are null unless a heuristic applies. `path` optionally names the column
    holding each document's source path. The matched text is never included in the output.
    """
    ship_package(docs_df.sparkSession)
    dictionary_bc = docs_df.sparkSession.sparkContext.broadcast(dictionary)
    return_type = DataType.fromDDL(
        "array<struct<start: long, end: long, kind: string, features: array<double>, "
        "label: int, reason: string>>"
    )

    def extract_findings(texts: pa.Array, paths: pa.Array) -> pa.Array:
        findings = [None] * len(texts)
        for row, _, candidates in iter_candidates(texts):
            findings[row] = [
                (
                    *candidate[:3],
                    dictionary_bc.value.features(candidate, str(paths[row])),
                    *candidate.obvious_label(),
                )
                for candidate in candidates
            ]
        return pa.array(findings, to_arrow_type(return_type))

    findings_col = F.arrow_udf(extract_findings, return_type).asNondeterministic()(
        sanitize_text(), _path_column(path)
    )
    return docs_df.select("doc_id", findings_col.alias("found")).select(
        "doc_id", F.inline("found")
    )


def fit_secret_model(
    docs_df: DataFrame,
    manual_labels_df: DataFrame | None = None,
    path: str | None = None,
    trees: int = 100,
    findings_per_reason: int = 1_000,
    seed: int = 0,
) -> SecretModel:
    """Train on heuristically labelled findings and `manual_labels_df` (`doc_id`, `start`, `label`).

    Sampling is hash-based and stratified by label reason (about twenty in total), with at most
    `findings_per_reason` findings each. Reasons are weighted equally so that rare kinds are learned
    too. If there are no labelled findings, every candidate scores 0.5.
    """
    dictionary = build_dictionary(docs_df)
    findings_df = find_candidates(docs_df, dictionary, path)
    if manual_labels_df is not None:
        overrides_df = manual_labels_df.groupBy("doc_id", "start").agg(
            *named_exprs(verdict="max(int(label))")
        )
        findings_df = findings_df.join(
            overrides_df, ["doc_id", "start"], "left"
        ).withColumns(
            {
                "label": F.coalesce("verdict", "label"),
                "reason": F.expr("nvl2(verdict, 'by hand', reason)"),
            }
        )
    # Sample one finding per hash bucket, so that no task receives all findings for a reason.
    hash_expr = f"xxhash64({seed}, doc_id, start, features)"
    sample_df = (
        findings_df.where("label IN (0, 1)")
        .groupBy(
            "label",
            "reason",
            *named_exprs(place=f"pmod({hash_expr}, {findings_per_reason})"),
        )
        .agg(*named_exprs(features=f"min_by(features, {hash_expr})"))
    )
    return SecretModel(
        _fit_random_forest(sorted(sample_df.collect()), trees, seed), dictionary
    )


def redact_secrets(
    docs_df: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret in `text` with `[REDACTED]`, and add `n_candidates` and `secrets`.

    `secrets` lists the `start`, `end`, `kind` and `score` of candidates scoring at least
    `threshold`, using code point offsets into the original text. Every row is returned, and texts
    without secrets, including null and empty ones, are left unchanged.
    """
    ship_package(docs_df.sparkSession)
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)
    return_type = DataType.fromDDL(
        "redacted string, n_candidates long, "
        "secrets array<struct<start: long, end: long, kind: string, score: double>>"
    )

    def scan_and_redact(texts: pa.Array, paths: pa.Array) -> pa.Array:
        row_spans, features = [], []
        for row, _, candidates in iter_candidates(texts):
            row_spans.append((row, [candidate[:3] for candidate in candidates]))
            source_path = str(paths[row])
            features += [
                model_bc.value.dictionary.features(candidate, source_path)
                for candidate in candidates
            ]
        scores = iter(
            model_bc.value.forest.mean_value(np.array(features)) if features else ()
        )
        results = [(None, 0, [])] * len(texts)
        for row, spans in row_spans:
            secrets = [
                (*span, score)
                for span, score in zip(spans, scores)
                if score >= threshold
            ]
            redacted = _redact(texts[row].as_py(), secrets) if secrets else None
            results[row] = redacted, len(spans), secrets
        return pa.array(results, to_arrow_type(return_type))

    scan_col = F.arrow_udf(scan_and_redact, return_type).asNondeterministic()(
        sanitize_text(), _path_column(path)
    )
    scanned_df = (
        docs_df.drop("n_candidates", "secrets")
        .select(F.struct("*"), scan_col)
        .toDF("row", "scan")
    )
    redacted_row = F.col("row").withField(
        "text", F.coalesce("scan.redacted", "row.text")
    )
    return scanned_df.withColumn("row", redacted_row).select(
        "row.*", "scan.n_candidates", "scan.secrets"
    )


def _path_column(column_name: str | None) -> Column:
    return sanitize_text(column_name) if column_name else F.lit("")


def _redact(text: str, spans: list[tuple]) -> str:
    boundaries = [0, *(offset for span in spans for offset in span[:2]), len(text)]
    return REDACTED.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _fit_random_forest(findings: list[Row], trees: int, seed: int) -> Forest:
    """Fit a random forest with Gini splits on bootstrap samples balanced across label reasons."""
    rng = np.random.default_rng(seed)
    labels = np.array([finding.label for finding in findings])
    features = np.array([finding.features for finding in findings])
    stratum_offsets = run_offsets(
        np.array([f"{finding.label} {finding.reason}" for finding in findings])
    )
    starts = stratum_offsets[:-1]
    ends = stratum_offsets[1:]

    def find_best_split(rows: np.ndarray) -> Split | None:
        node_features = features[rows]
        node_labels = labels[rows]
        nonconstant_cols = np.flatnonzero(np.ptp(node_features, axis=0))
        if not np.ptp(node_labels) or not len(nonconstant_cols):
            return None
        sampled_cols = rng.permutation(nonconstant_cols)[
            : math.isqrt(features.shape[1])
        ]
        order = np.argsort(node_features[:, sampled_cols], axis=0, kind="stable")
        sorted_values = np.take_along_axis(
            node_features[:, sampled_cols], order, axis=0
        )
        left_sizes = np.arange(1, len(rows))[:, None]
        left_positives = np.cumsum(node_labels[order], axis=0)[:-1]
        purity = (
            left_positives**2 / left_sizes
            + (node_labels.sum() - left_positives) ** 2 / left_sizes[::-1]
        )
        purity[sorted_values[1:] - sorted_values[:-1] == 0] = -1
        split_index, col_index = np.unravel_index(purity.argmax(), purity.shape)
        return (
            sampled_cols[col_index],
            sorted_values[split_index : split_index + 2, col_index].mean(),
        )

    def compute_leaf_probability(rows: np.ndarray, depth: int) -> float:
        return labels[rows].mean() if len(rows) else 0.5

    draws_per_stratum = max(len(labels) // max(len(starts), 1), 1)
    bootstrap_samples = (
        rng.integers(starts, ends, (draws_per_stratum, len(starts))).ravel()
        for _ in range(trees)
    )
    return fit_forest(
        features,
        bootstrap_samples,
        find_best_split,
        compute_leaf_probability,
        max_depth=16,
    )
