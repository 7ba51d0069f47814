"""Threshold retrieval from an inverted index with block-max WAND.

The method is from Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
The threshold is fixed, so every entry that meets it is returned. Cursors for many queries are stored
in flat arrays and advanced together, so each step of the algorithm is one vectorised numpy call.
"""

import numpy as np

from alicerce.llm.arrays import sizes_to_offsets, ranges, run_start_mask

# Tolerance for upper-bound comparisons, so that rounding errors never prune a true match.
_SCORE_TOLERANCE = 1e-9


class BlockMaxIndex:
    """An inverted index of ``(term, entry, impact)`` postings, scored by summing term impacts.

    A posting's address is ``term_id * stride + entry``. Each posting list ends with a zero-impact
    sentinel at entry ``stride - 1``, so a seek never runs past the end of the list.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ):
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        self._stride = int(entries.max(initial=0)) + 2
        sentinels = (np.arange(len(self._terms)) + 1) * self._stride - 1
        addresses = np.concatenate([term_ids * self._stride + entries, sentinels])
        order = np.argsort(addresses)
        self._addresses = addresses[order]
        self._impacts = np.concatenate([impacts, np.zeros(len(sentinels))])[order]

        sizes = np.bincount(term_ids) + 1
        is_block_start = ranges(0, sizes) % block_size == 0
        self._term_max = np.maximum.reduceat(
            self._impacts, sizes_to_offsets(sizes)[:-1]
        )
        self._block_max = np.maximum.reduceat(
            self._impacts, np.flatnonzero(is_block_start)
        )
        self._block_last = self._addresses[np.roll(is_block_start, -1)]
        self._occupied = np.zeros(1 << (16 * len(self._terms)).bit_length(), bool)
        self._occupied[self._terms & (len(self._occupied) - 1)] = True

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the 64-bit term hashes found in the index."""
        candidates = np.flatnonzero(self._occupied[terms & (len(self._occupied) - 1)])
        term_ids = np.searchsorted(self._terms, terms[candidates]).clip(
            max=len(self._terms) - 1
        )
        is_indexed = self._terms[term_ids] == terms[candidates]
        return candidates[is_indexed], term_ids[is_indexed]

    def retrieve(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every ``(query, entry, score)`` that meets ``threshold``, which must be positive.

        ``query_ids`` and ``term_ids`` are parallel arrays. Duplicate pairs count once.
        """
        pairs = np.sort(query_ids.astype(np.int64) << 32 | term_ids)
        query, term = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
        entry, hits = self._seek(term, 0)[0], []
        while len(query):
            order = np.argsort(query * self._stride + entry, kind="stable")
            order = order[entry[order] < self._stride - 1]
            query, term, entry = query[order], term[order], entry[order]
            pivot = self._pivots(query, term, entry, threshold)
            query, term, entry, pivot = (
                array[pivot >= 0] for array in (query, term, entry, pivot)
            )

            is_start = run_start_mask(query)
            group = np.cumsum(is_start) - 1
            starts = np.flatnonzero(is_start)
            is_leading = entry <= pivot
            blocks = np.searchsorted(
                self._block_last, (term * self._stride + pivot)[is_leading]
            )
            upper_bound = np.bincount(
                group[is_leading], self._block_max[blocks], len(starts)
            )
            is_candidate = upper_bound >= threshold - _SCORE_TOLERANCE

            score_mask = is_leading & is_candidate[group]
            next_entry, impact = self._seek(term[score_mask], pivot[score_mask])
            score = np.bincount(
                group[score_mask],
                impact * (next_entry == pivot[score_mask]),
                len(starts),
            )
            is_hit = score >= threshold
            hits += zip(
                query[starts[is_hit]].tolist(),
                pivot[starts[is_hit]].tolist(),
                score[is_hit].tolist(),
            )

            # If the block-max bound is below the threshold, no entry can match until one of the
            # blocks ends or the next cursor is reached, so skip ahead to that point.
            boundaries = entry.copy()
            boundaries[is_leading] = self._block_last[blocks] % self._stride + 1
            target = np.where(
                is_candidate, pivot[starts] + 1, np.minimum.reduceat(boundaries, starts)
            )
            entry[is_leading] = self._seek(term[is_leading], target[group[is_leading]])[
                0
            ]
        return hits

    def best_score(
        self, query_ids: np.ndarray, term_ids: np.ndarray, entries: np.ndarray
    ) -> float:
        """Return the maximum score of any query against any of ``entries``, with no threshold."""
        query, term = np.divmod(
            np.unique(query_ids.astype(np.int64) << 32 | term_ids), 1 << 32
        )
        group = np.cumsum(run_start_mask(query)) - 1
        max_score = 0.0
        for entry in entries:
            next_entry, impact = self._seek(term, entry)
            max_score = np.bincount(group, impact * (next_entry == entry)).max(
                initial=max_score
            )
        return float(max_score)

    def _seek(
        self, term: np.ndarray, target: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry and impact of each term's first posting at or after ``target``."""
        target_addresses = term * self._stride + np.minimum(target, self._stride - 1)
        positions = np.searchsorted(self._addresses, target_addresses)
        return (
            self._addresses[positions] - term * self._stride,
            self._impacts[positions],
        )

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, entry: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the pivot of each sorted cursor's query, or -1 if it has none.

        The pivot is the first entry at which the cumulative term upper bounds meet the threshold.
        """
        is_start = run_start_mask(query)
        bounds = self._term_max[term]
        group = np.cumsum(is_start) - 1
        cumulative = np.cumsum(bounds)
        candidates = np.flatnonzero(
            cumulative - (cumulative - bounds)[is_start][group]
            >= threshold - _SCORE_TOLERANCE
        )
        pivot_cursors = candidates[run_start_mask(group[candidates])]
        pivots = np.full(is_start.sum(), -1)
        pivots[group[pivot_cursors]] = entry[pivot_cursors]
        return pivots[group]
