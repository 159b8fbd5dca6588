"""Document-level text statistics used as features for quality scoring."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix64,
    offsets_to_row_indices,
    run_offsets,
)
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.words import HashedWords, hash_spans, split_words, hash_ngrams
from tillhouse.operators.joins import salted_join
from tillhouse.session import materialize

REPEAT_WIDTH = 3

# ASCII characters counted by each statistic. `n_marks` covers punctuation that is rare in prose.
_SYMBOLS = "#*$%&|<>"
_COUNTED_CHARS = {
    "n_symbols": _SYMBOLS,
    "n_marks": "!?;^_`~\\{}[]",
    "n_stops": ".,",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
_OTHER = len(_COUNTED_CHARS)
_UNCOUNTED = len(_COUNTED_CHARS) + 1

STATISTICS = (
    "n_words",
    "word_chars",
    *_COUNTED_CHARS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_symbol_words",
    "n_capital_words",
)


def with_statistics(
    docs: DataFrame, **scorers: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Add a long column for each of `STATISTICS`. All are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and lines by line feeds.

    * `word_chars`: code points in words. `n_symbols`, `n_marks`, `n_stops`, `n_capitals` and
      `n_digits` count ASCII characters by class.
    * `n_lines`: non-blank lines. `n_dup_lines`: non-blank lines that duplicate an earlier line.
    * `n_repeat_words`: words in a trigram that occurs more than once in the text.
    * `n_stutters`: words identical to the previous word.
    * `n_symbol_words`, `n_capital_words`: words that start with a symbol or an uppercase letter.

    Each of `scorers` maps a struct array of these statistics to an extra double column. Scorers run
    in the same Python worker; a separate UDF would need a second worker for every task.
    """
    output_cols = (*STATISTICS, *scorers)

    def compute_stats_and_scores(texts: pa.Array) -> pa.Array:
        stats = compute_text_statistics(texts)
        scores = [scorer(stats) for scorer in scorers.values()]
        return pa.StructArray.from_arrays(stats.flatten() + scores, output_cols)

    schema = ", ".join(
        f"{name} {'double' if name in scorers else 'long'}" for name in output_cols
    )
    stats_col = apply_text_udf(docs.sparkSession, compute_stats_and_scores, schema)
    nested_df = (
        docs.drop(*output_cols).select(F.struct("*"), stats_col).toDF("row", "measured")
    )
    return nested_df.select("row.*", "measured.*")


def materialize_statistics(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id` and the statistics so that models can reread them cheaply."""
    return materialize(
        with_statistics(docs.select("doc_id", "text")).drop("text"), "statistics"
    )


def join_quality_labels(stats_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, the statistics and `quality` for the labeled documents.

    Labels other than 0 and 1 are ignored. The rest are deduplicated, and conflicts resolve to 0.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    keyed_stats = stats_df.select("doc_id", *STATISTICS).filter("doc_id IS NOT NULL")
    return salted_join(keyed_stats, {("doc_id",): deduped_labels}, "inner")


def compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the statistics for one slice of texts. Words and lines are compared by 64-bit hash."""
    data, offsets = flatten_bytes(texts)
    words = split_words(texts)
    text_indices = offsets_to_row_indices(words.offsets)

    def count_per_text(word_selector: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[word_selector], minlength=len(texts))

    byte_classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    num_classes = _UNCOUNTED + 1
    bins = np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
    bins += byte_classes
    class_counts = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    first_byte_classes = byte_classes[words.starts]

    # Salt the hashes per text so that words and lines do not match across texts.
    salts = mix64(np.arange(len(texts), dtype=np.uint64) + GOLDEN_GAMMA)[text_indices]
    salted_hashes = words.hashes + salts
    line_first_words, line_hashes = _hash_lines(data, offsets, words)
    _, first_occurrences = np.unique(
        line_hashes + salts[line_first_words], return_index=True
    )
    columns = dict(zip(_COUNTED_CHARS, class_counts.T)) | {
        "n_words": np.diff(words.offsets),
        "word_chars": class_counts[:, :_UNCOUNTED].sum(axis=1),
        "n_lines": count_per_text(line_first_words),
        "n_dup_lines": count_per_text(np.delete(line_first_words, first_occurrences)),
        "n_repeat_words": count_per_text(_repeated_ngram_mask(salted_hashes)),
        "n_stutters": count_per_text(
            np.flatnonzero(salted_hashes[1:] == salted_hashes[:-1])
        ),
        "n_symbol_words": count_per_text(
            first_byte_classes == list(_COUNTED_CHARS).index("n_symbols")
        ),
        "n_capital_words": count_per_text(
            first_byte_classes == list(_COUNTED_CHARS).index("n_capitals")
        ),
    }
    return pa.StructArray.from_arrays(
        [columns[name] for name in STATISTICS], STATISTICS
    )


def _hash_lines(
    data: np.ndarray, offsets: np.ndarray, words: HashedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-word index and the hash of each non-blank line."""
    newlines = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.concatenate((offsets[:-1], newlines + 1)))
    ends = np.sort(np.concatenate((offsets[1:], newlines)))
    first_words = np.searchsorted(words.starts, starts)
    has_words = first_words < np.searchsorted(words.starts, ends)
    return first_words[has_words], hash_spans(data, starts[has_words], ends[has_words])


def _repeated_ngram_mask(salted_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated n-grams. Salting makes cross-text n-grams unique."""
    ngram_hashes = hash_ngrams(salted_hashes, REPEAT_WIDTH)
    order = np.argsort(ngram_hashes)
    counts = np.diff(run_offsets(ngram_hashes[order]))
    repeated_starts = order[np.repeat(counts > 1, counts)]
    mask = np.zeros(len(salted_hashes), bool)
    for offset in range(REPEAT_WIDTH):
        mask[repeated_starts + offset] = True
    return mask


def _classify_byte(byte: int) -> int:
    if chr(byte) in string.whitespace or 0x80 <= byte < 0xC0:
        return _UNCOUNTED
    return next(
        (
            index
            for index, chars in enumerate(_COUNTED_CHARS.values())
            if chr(byte) in chars
        ),
        _OTHER,
    )


_CLASS_OF_BYTE = bytes(map(_classify_byte, range(256)))
