"""Select the suffixes that a sparse suffix array must index to find every long match.

A window is any ``match_bytes`` consecutive bytes of a text. Its anchor is the start of its
lowest-hashing substring of length ``prefix_bytes``: the minimizer of Schleimer et al.,
"Winnowing" (2003). The anchor depends only on the window's content, so identical windows have the
same prefix at the same relative offset, and dozens of adjacent windows share one anchor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from alicerce.llm.arrays import (
    Block,
    iter_block_slices,
    splitmix64,
    ranges,
    run_start_mask,
    sliding_min,
)

_BYTE_HASHES = splitmix64(np.arange(256)).astype(np.uint32)


@dataclass(frozen=True)
class Anchors:
    """Parallel arrays of each anchor's position, first window start and window count."""

    positions: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class AnchorScheme:
    """``match_bytes`` is the minimum match length; ``prefix_bytes`` only affects performance."""

    match_bytes: int = 100
    prefix_bytes: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.prefix_bytes <= self.match_bytes:
            raise ValueError("prefix_bytes must lie between 1 and match_bytes")

    def anchors(self, texts: pa.Array) -> Anchors:
        """Return the anchors of all windows as byte positions in ``Block.of(texts)``."""
        offsets = Block.of(texts).offsets
        results = [np.empty((3, 0), np.int64)]
        for rows in iter_block_slices(texts, 1 << 17):
            positions, starts, sizes = self._anchors_of(Block.of(texts[rows]))
            results.append(
                [positions + offsets[rows.start], starts + offsets[rows.start], sizes]
            )
        return Anchors(*np.concatenate(results, axis=1))

    def _anchors_of(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, width = _BYTE_HASHES.take(block.data), 1
        while width < self.prefix_bytes:
            step = min(width, self.prefix_bytes - width)
            hashes = hashes[:-step] * (_BYTE_HASHES[width % 256] | 1) + hashes[step:]
            width += step
        sort_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        anchors = (
            sliding_min(sort_keys, self.match_bytes - self.prefix_bytes + 1)
            & (1 << 31) - 1
        )

        tail_sizes = np.minimum(block.sizes, self.match_bytes - 1)
        cross_boundary = ranges(block.offsets[1:] - tail_sizes, tail_sizes)
        anchors[cross_boundary[cross_boundary < len(anchors)]] = -1
        starts = np.flatnonzero(run_start_mask(anchors))
        sizes = np.diff(starts, append=len(anchors))
        is_valid = anchors[starts] >= 0
        return anchors[starts[is_valid]], starts[is_valid], sizes[is_valid]


def extract_substrings(block: Block, starts: np.ndarray, length: int) -> pa.Array:
    """Extract ``length`` bytes from each start position as a fixed-size binary array."""
    windows = np.lib.stride_tricks.sliding_window_view(
        block.data, min(length, len(block.data))
    )
    buffers = [None, pa.py_buffer(windows[starts].ravel())]
    return pa.Array.from_buffers(pa.binary(length), len(starts), buffers)
