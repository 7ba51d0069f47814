"""Compute shingle sets, MinHash LSH bands and odd sketches for batches of texts.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities Using Odd
Sketches", 2014) flips one bit for each MinHash sample. Samples shared by two documents cancel out
in the XOR of their sketches, so its popcount reflects only the differences. A 64-byte sketch
estimates high similarities about as precisely as the 1,024-byte signature it compresses.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alicerce.llm.arrays import (
    Block,
    list_array,
    splitmix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    run_start_mask,
    ngram_hashes,
)

SKETCH_FIELDS = """n_shingles BIGINT, digest_low BIGINT, digest_high BIGINT,
    bands ARRAY<BIGINT>, parity ARRAY<BIGINT>"""


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash parameters and sketching for near-duplicate detection.

    Documents match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent`` percent. The band size and sketch distance cutoff are derived so that each
    has a false negative rate of at most about ``miss_rate`` for pairs at the threshold, and a much
    lower rate for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    sketch_bits: int = 512
    miss_rate: float = 5e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "expected a percentage, a shingle length and a multiple of 64 bits"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``miss_rate``."""

        def false_negative_rate(rows: int) -> float:
            return (1 - (self.percent / 100) ** rows) ** (self.samples // rows)

        band_sizes = range(1, self.samples + 1)
        return max(
            (
                rows
                for rows in band_sizes
                if false_negative_rate(rows) <= self.miss_rate
            ),
            default=1,
        )

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance allowed between the sketches of matching documents.

        Each mismatched sample flips two random bits. This Markov chain gives the distance
        distribution at the similarity threshold, and the cutoff excludes only its tail.
        """
        decrement_probs = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def apply_bit_flip(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * decrement_probs, -1) + np.roll(
                probs * (1 - decrement_probs), 1
            )

        probs, match_prob = np.r_[1.0, np.zeros(self.sketch_bits)], self.percent / 100
        for _ in range(self.samples):
            probs = match_prob * probs + (1 - match_prob) * apply_bit_flip(
                apply_bit_flip(probs)
            )
        return int(np.searchsorted(np.cumsum(probs), 1 - self.miss_rate))

    def estimate(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        bit_correlation = np.maximum(1 - 2 * distance / self.sketch_bits, 1e-300)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(bit_correlation), 0
        )

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Block.of(pc.ascii_lower(texts)).spaced_words()
        hashes, counts = words.sequences(self.shingle_words)

        short_idx = np.flatnonzero((counts == 0) & (words.counts > 0))
        spans = zip(sizes_to_offsets(words.counts)[short_idx], words.counts[short_idx])
        short_hashes = [
            ngram_hashes(words.hashes[start : start + size], size)[0]
            for start, size in spans
        ]
        hashes = np.insert(
            hashes,
            sizes_to_offsets(counts)[short_idx],
            np.array(short_hashes, np.uint64),
        )
        counts[short_idx] = 1

        for shingles in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
            shingles.sort()
        text_idx = sizes_to_parent_indices(counts)
        distinct_mask = run_start_mask(hashes) | run_start_mask(text_idx)
        sizes = np.bincount(text_idx[distinct_mask], minlength=len(counts))
        return list_array(hashes[distinct_mask].view(np.int64), sizes)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute :data:`SKETCH_FIELDS`: shingle count, 128-bit digest, band hashes and odd sketch."""
        sets = self.shingle_sets(texts)
        hashes = sets.values.to_numpy().view(np.uint64)
        sizes = sets.value_lengths().to_numpy()
        non_empty = sizes > 0
        set_starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
        digests = np.zeros((2, len(texts)), np.uint64)
        digests[:, non_empty] = [
            np.add.reduceat(values, set_starts)
            for values in (hashes, splitmix64(hashes))
        ]

        signatures = self._sample(hashes, set_starts)
        rows_per_band = self.band_rows
        bands = np.add.reduceat(
            signatures, np.arange(0, self.samples, rows_per_band), 1
        )
        flip_counts = np.zeros((len(signatures), self.sketch_bits), np.uint8)
        np.add.at(
            flip_counts,
            (np.arange(len(signatures))[:, None], signatures % self.sketch_bits),
            1,
        )
        parity = np.packbits(flip_counts & 1, axis=1).view(np.uint64)

        list_columns = [
            list_array(matrix.ravel().view(np.int64), non_empty * matrix.shape[1])
            for matrix in (bands[:, : self.samples // rows_per_band], parity)
        ]
        return pa.StructArray.from_arrays(
            [sizes.astype(np.int64), *digests.view(np.int64), *list_columns],
            ["n_shingles", "digest_low", "digest_high", "bands", "parity"],
        )

    def _sample(self, hashes: np.ndarray, set_starts: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature, hashing each minimum with its permutation index."""
        hashes32 = hashes.astype(np.uint32)
        permutation_ids = np.arange(self.samples, dtype=np.uint64)
        permuted = np.empty_like(hashes32)
        min_hashes = np.empty((self.samples, len(set_starts)), np.uint32)
        for row, (factor, shift) in zip(
            min_hashes, splitmix64(permutation_ids).view(np.uint32).reshape(-1, 2)
        ):
            np.multiply(hashes32, factor | 1, out=permuted)
            permuted += shift
            np.minimum.reduceat(permuted, set_starts, out=row)
        return splitmix64(np.ascontiguousarray(min_hashes.T) | permutation_ids << 32)
