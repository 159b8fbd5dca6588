"""Set similarity join within one block, using prefix, length, positional and suffix filters.

See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

SUFFIX_PIVOTS = 8


class Candidates(NamedTuple):
    """Candidate matches for one set, with required and current overlap and each side's next offset."""

    rows: np.ndarray
    needed: np.ndarray
    found: np.ndarray
    own_next: np.ndarray
    their_next: np.ndarray

    def only(self, selection: np.ndarray | slice) -> "Candidates":
        return Candidates(*(field[selection] for field in self))


class SetBlock:
    """A block of sets with the given `sizes`, whose shared `grams` are sorted rarest first.

    The prefixes of the first `n_indexed` sets are indexed. Each set is compared only with indexed
    sets that precede it, so no pair is generated twice.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        grams: np.ndarray,
        offsets: np.ndarray,
        n_indexed: int,
        threshold_pct: int,
    ):
        self._sizes = sizes
        self._offsets = offsets
        self._percent = threshold_pct
        unique_grams, self._ranks = np.unique(grams, return_inverse=True)
        self._marked = np.zeros(len(unique_grams), bool)
        self._rows = offsets_to_row_indices(offsets)
        self._by_row = self._rows << 32 | self._ranks
        min_candidate_sizes = np.maximum(
            _ceil_div(threshold_pct * sizes, 100), sizes.min()
        )
        min_overlaps = _ceil_div(
            threshold_pct * (sizes + min_candidate_sizes), 100 + threshold_pct
        )
        self._prefix_ends = np.maximum(offsets[1:] - min_overlaps + 1, offsets[:-1])
        prefix_positions = concat_ranges(
            offsets[:n_indexed], (self._prefix_ends - offsets[:-1])[:n_indexed]
        )
        self._postings = prefix_positions[
            np.argsort(self._ranks[prefix_positions], kind="stable")
        ]
        self._by_rank = self._ranks[self._postings] << 32 | self._rows[self._postings]

    def merge_linked(
        self, labels: np.ndarray, probe_rows: np.ndarray, should_verify: Callable
    ) -> np.ndarray:
        """Merge the components connected by matches of `probe_rows`, keeping the smallest label.

        Only candidates selected by `should_verify(row, others)` are verified, best first in growing
        batches, skipping any already in the same component. A cluster of near duplicates therefore
        takes about one verification per member.
        """
        labels = labels.copy()
        for row in probe_rows:
            pending, batch_size = self.candidates(row), 1
            pending = pending.only(should_verify(row, pending.rows))
            while len(
                (pending := pending.only(labels[pending.rows] != labels[row])).rows
            ):
                matched_rows = self.verify(
                    row, self.by_suffix(row, pending.only(slice(batch_size)))
                ).rows
                if len(matched_rows):
                    labels_to_merge = np.append(labels[matched_rows], labels[row])
                    labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                        labels_to_merge.min()
                    )
                pending = pending.only(slice(batch_size, None))
                batch_size = batch_size * 8
        return labels

    def candidates(self, row: int) -> Candidates:
        """Return the preceding indexed sets that pass the prefix, length and positional filters."""
        prefix_positions = np.arange(self._offsets[row], self._prefix_ends[row])
        posting_keys = self._ranks[prefix_positions] << 32
        starts = np.searchsorted(self._by_rank, posting_keys)
        lengths = np.searchsorted(self._by_rank, posting_keys | row) - starts
        hits = self._postings[concat_ranges(starts, lengths)]
        overlaps = np.bincount(self._rows[hits])
        last_hit = np.zeros(len(overlaps), np.int64)
        np.maximum.at(last_hit, self._rows[hits], np.arange(len(hits)))
        rows = np.flatnonzero(overlaps)
        rows = rows[np.argsort(-overlaps[rows], kind="stable")]
        probe_next = np.repeat(prefix_positions, lengths)[last_hit[rows]] + 1
        candidate_next = hits[last_hit[rows]] + 1

        probe_size = self._sizes[row]
        sizes = self._sizes[rows]
        threshold_pct = self._percent
        min_overlaps = _ceil_div(
            threshold_pct * (probe_size + sizes), 100 + threshold_pct
        )
        length_mask = 100 * np.minimum(probe_size, sizes) >= threshold_pct * np.maximum(
            probe_size, sizes
        )
        remaining = np.minimum(
            self._offsets[row + 1] - probe_next,
            self._offsets[rows + 1] - candidate_next,
        )
        candidates = Candidates(
            rows, min_overlaps, overlaps[rows], probe_next, candidate_next
        )
        return candidates.only(
            length_mask & (candidates.found + remaining >= min_overlaps)
        )

    def by_suffix(self, row: int, candidates: Candidates) -> Candidates:
        """Apply the suffix filter, bounding the overlap between pivots by the shorter segment."""
        start = self._prefix_ends[row]
        end = self._offsets[row + 1]
        pivots = np.arange(start, end, (end - start) // SUFFIX_PIVOTS + 1)
        probe_bounds = np.empty((len(candidates.rows), len(pivots) + 2), np.int64)
        probe_bounds[:, 0], probe_bounds[:, 1:-1], probe_bounds[:, -1] = (
            candidates.own_next,
            pivots,
            end,
        )
        split_points = np.searchsorted(
            self._by_row, candidates.rows[:, None] << 32 | self._ranks[pivots]
        )
        candidate_bounds = np.column_stack(
            (candidates.their_next, split_points, self._offsets[candidates.rows + 1])
        )
        max_suffix_overlaps = np.minimum(
            np.diff(probe_bounds), np.diff(candidate_bounds)
        ).sum(axis=1)
        return candidates.only(
            candidates.found + max_suffix_overlaps >= candidates.needed
        )

    def verify(self, row: int, candidates: Candidates) -> Candidates:
        """Compute exact overlaps and keep the candidates that reach the required overlap."""
        probe_ranks = self._ranks[self._offsets[row] : self._offsets[row + 1]]
        lengths = self._offsets[candidates.rows + 1] - candidates.their_next
        self._marked[probe_ranks] = True
        cumulative_matches = lengths_to_offsets(
            self._marked[self._ranks[concat_ranges(candidates.their_next, lengths)]]
        )
        self._marked[probe_ranks] = False
        candidates = candidates._replace(
            found=candidates.found
            + np.diff(cumulative_matches[lengths_to_offsets(lengths)])
        )
        return candidates.only(candidates.found >= candidates.needed)


def _ceil_div(dividend: np.ndarray, divisor: int) -> np.ndarray:
    return -(-dividend // divisor)
