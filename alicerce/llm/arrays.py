"""Vectorised helpers for processing Arrow batches of text on executors."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def byte_class(characters: str, beyond_ascii: bool = False) -> np.ndarray:
    """Build a boolean lookup table for a character class, indexed by byte value."""
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    table[128:] = beyond_ascii
    return table


_NOT_SPACE = ~byte_class(string.whitespace)
_ALPHANUMERIC = byte_class(string.ascii_letters + string.digits, beyond_ascii=True)


def release_memory() -> None:
    """Release unused Arrow memory so reused Python workers do not hold their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slice a batch into blocks of whole texts so working memory is independent of batch size."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return dictionary codes, assigned in order of appearance, and a first-occurrence mask."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    codes = values.dictionary_encode().indices.to_numpy()
    return codes, run_start_mask(np.maximum.accumulate(codes))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ``[start, end)`` ranges and return them sorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and per-row ``sizes``."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each window of ``n`` consecutive hashes into one n-gram hash."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count]
    for offset in range(1, n):
        combined = combined * _GOLDEN_RATIO + hashes[offset : offset + count]
    return splitmix64(combined)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum by repeatedly doubling the window width."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges of a block, such as its words; text ``i`` has ``counts[i]`` spans."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all span n-grams within each text, and their count per text."""
        counts = np.maximum(self.counts - n + 1, 0)
        ngram_starts = ranges(sizes_to_offsets(self.counts)[:-1], counts)
        return ngram_hashes(self.hashes, n)[ngram_starts], counts


@dataclass(frozen=True)
class Block:
    """Concatenated texts: text ``i`` is the UTF-8 bytes ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Block":
        """Create a view of a string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> "Block":
        """Copy the given byte ranges into a new block, one text per range."""
        parts = [
            self.data[ranges(starts[s], sizes[s])]
            for s in iter_bounded_slices(sizes, BLOCK_BYTES)
        ]
        return Block(np.concatenate([self.data[:0], *parts]), sizes_to_offsets(sizes))

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def windows(self, dtype: np.dtype | str) -> np.ndarray:
        """Return the zero-padded ``dtype`` value at every byte offset, including the end offset."""
        padded = np.concatenate(
            [self.data, np.zeros(np.dtype(dtype).itemsize, np.uint8)]
        )
        return np.ndarray(len(self.data) + 1, dtype, padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
        lane_counts = np.maximum((ends - starts + 7) >> 3, 1)
        lane_idx = ranges(0, lane_counts)
        pos = np.repeat(starts, lane_counts) + 8 * lane_idx
        lanes = (
            self.windows("<u8")[pos]
            & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends, lane_counts) - pos, 8)]
        )
        mixed = splitmix64(lanes + lane_idx.view(np.uint64) * _GOLDEN_RATIO)
        return np.add.reduceat(mixed, sizes_to_offsets(lane_counts)[:-1]) + (
            ends - starts
        ).astype(np.uint64)

    def run_bounds(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal runs of true ``mask`` values within each text."""
        in_run = np.zeros(len(mask) + 1, bool)
        in_run[1:-1] = mask[1:] & mask[:-1]
        in_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~in_run[:-1]),
            np.flatnonzero(mask & ~in_run[1:]) + 1,
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the runs found by :meth:`run_bounds` as hashed spans."""
        starts, ends = self.run_bounds(mask)
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return Spans(starts, ends, self.hashes(starts, ends), counts)

    def spaced_words(self) -> Spans:
        """Tokenize on ASCII whitespace, keeping punctuation."""
        return self.runs(_NOT_SPACE.take(self.data))

    def plain_words(self) -> Spans:
        """Tokenize into runs of letters and digits. Requires valid UTF-8."""
        word_mask = _ALPHANUMERIC.take(self.data)
        lead_positions = np.flatnonzero(self.data >= 0xC2)
        prefixes = (
            self.data[lead_positions].astype(np.int32) << 8
            | self.data[lead_positions + 1]
        )
        # Match the UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation.
        is_symbol = prefixes >> 8 == 0xC2
        is_punct = np.isin(prefixes, (0xE280, 0xE281, 0xE380))
        word_mask[ranges(lead_positions, 2 * is_symbol + 3 * is_punct)] = False
        return self.runs(word_mask)
