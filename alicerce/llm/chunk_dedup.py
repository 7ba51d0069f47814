"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunks start at its local minima. Each boundary
depends only on a few dozen surrounding bytes, so a passage produces the same chunks regardless of
its position, and an insertion affects only adjacent chunks. Chunks are compared by digest, and
every occurrence after the first is a duplicate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alicerce.functions.expressions import aliased_columns
from alicerce.llm.arrays import (
    Block,
    iter_block_slices,
    factorize,
    splitmix64,
    run_start_mask,
    sliding_min,
)
from alicerce.llm.corpus import DOCUMENT_KEY, TEXT_BYTES, Documents
from alicerce.llm.removal import remove_ranges

_GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)
_CHUNK_SCHEMA = (
    "doc_order BIGINT, variant BIGINT, start BIGINT, chunk BINARY, seen BOOLEAN"
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit ``hash = (hash << 1) + gear[byte]`` at each byte in four array passes."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_starts(block: Block, radius: int) -> np.ndarray:
    """Return chunk boundaries: each text start and each hash minimum within ``radius`` bytes.

    Word starts take priority over other positions, and characters are never split. Text that
    repeats within ``radius`` bytes has no unique minimum, so a chunk longer than ``4 * radius`` is
    also split wherever the hash ties with the minimum before or after it.
    """
    data = block.data
    padded_ranks = np.full(len(data) + 2 * radius, 1 << 18, np.uint32)
    ranks = padded_ranks[radius:-radius]
    ranks[1:] = gear_hashes(data)[:-1] | (data[:-1] > ord(" ")) * np.uint32(1 << 16)
    ranks[data >> 6 == 0b10] = 1 << 18
    window_min = sliding_min(padded_ranks, radius)
    left_min = window_min[: len(data)]
    right_min = window_min[radius + 1 :]

    # Skip positions near the ends of a text, where the window would overlap adjacent texts.
    def find_interior(mask: np.ndarray, left: int, right: int) -> np.ndarray:
        pos = np.flatnonzero(mask)
        rows = block.texts_at(pos)
        return pos[
            (pos >= block.offsets[rows] + left + 16)
            & (pos < block.offsets[rows + 1] - right)
        ]

    boundaries = find_interior(
        (ranks < left_min) & (ranks <= right_min), radius, radius
    )
    starts = np.sort(np.concatenate([block.offsets[:-1][block.sizes > 0], boundaries]))
    ties = np.union1d(
        find_interior(ranks == left_min, radius, 0),
        find_interior(ranks == right_min, 0, radius),
    )
    sizes = np.diff(starts, append=len(data))[
        np.searchsorted(starts, ties, "right") - 1
    ]
    starts = np.sort(
        np.concatenate([starts, ties[(sizes > 4 * radius) & (ranks[ties] < 1 << 18)]])
    )
    return starts[run_start_mask(starts)]


def remove_repeated_chunks(
    docs_df: DataFrame, radius: int = 16, min_run_bytes: int = 80
) -> DataFrame:
    """Add ``removed`` (the duplicate byte ranges of each text) and ``kept_bytes`` columns.

    Chunks average about ``2 * radius`` bytes; a word or short line repeated many times in a row
    produces one chunk per repetition. A chunk is a duplicate if it also occurs under a smaller id
    or earlier in the same text. Only duplicate runs of at least ``min_run_bytes`` are removed,
    which preserves common phrases. Valid UTF-8 remains valid.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result. Empty input produces empty output.
    """
    if radius < 1:
        raise ValueError("radius must be positive")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(column, "ascending") for column in DOCUMENT_KEY])
            block = Block.of(batch["text"])
            starts = np.concatenate(
                [
                    block.offsets[part.start]
                    + find_chunk_starts(Block.of(batch["text"][part]), radius)
                    for part in iter_block_slices(batch["text"])
                ]
            )
            rows = block.texts_at(starts)
            seen = ~factorize(_split_chunks(block, starts))[1]
            # Merge adjacent duplicates, or a run of one character would shuffle one row per byte.
            is_start = ~seen | run_start_mask(seen) | run_start_mask(rows)
            starts, rows, seen = starts[is_start], rows[is_start], seen[is_start]
            location = {column: batch[column].take(rows) for column in DOCUMENT_KEY}
            location["start"] = starts - block.offsets[rows]
            chunks = pa.table(
                {**location, "chunk": _split_chunks(block, starts), "seen": seen}
            )
            yield from chunks.to_batches(1 << 16)

    # Chunks already seen in their batch are known duplicates. Salt their keys to avoid skew, so
    # even the most frequent digest receives at most one row per batch.
    digest = "if(seen, xxhash64(doc_order, variant, start), xxhash64(chunk))"
    occurrence = (
        "row_number() OVER (PARTITION BY digest ORDER BY doc_order, variant, start)"
    )
    documents = Documents.of(docs_df)
    duplicates_df = (
        documents.texts.select(*DOCUMENT_KEY, *aliased_columns(text=TEXT_BYTES))
        .mapInArrow(chunk_batches, _CHUNK_SCHEMA)
        .select(
            *DOCUMENT_KEY,
            "start",
            "seen",
            *aliased_columns(size="length(chunk)", digest=digest)
        )
        .select("*", *aliased_columns(occurrence=occurrence))
        .where("seen OR occurrence > 1")
    )
    return remove_ranges(documents, duplicates_df, min_run_bytes)


def _split_chunks(block: Block, starts: np.ndarray) -> pa.Array:
    return Block(block.data, np.append(starts, len(block.data))).to_arrow()
