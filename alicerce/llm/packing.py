"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

Each task streams its documents into a fixed number of open windows (bins). A piece goes into the
window with the tightest fit; if none has room, the fullest window is emitted and a new one opened.
Only the windows still open at the end of a task are shuffled. These are grouped a few tasks at a
time and repacked using best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from itertools import count, islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from alicerce.functions.expressions import aliased_columns
from alicerce.llm.arrays import Block, list_array, release_memory
from alicerce.llm.corpus import (
    SMALL_BATCH_SETTINGS,
    VALID_TEXT,
    make_block_udf,
    settings,
)
from alicerce.llm.tokens import TOKEN_ID, Encoder, Vocabulary
from alicerce.sources.scratch import materialize

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)
_PIECES_PER_BATCH = 256

# Sequence id layout, from high to low bits: partition id, repacked flag, counter.
_TASK_SHIFT = 33
_REPACKED_ID_OFFSET = 1 << 32


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 4096,
    open_windows: int = 256,
    merge_tasks: int = 8,
    contents: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and pack into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id`` and ``offset``, and ``ids`` as little-endian 32-bit integers.
    ``contents`` replaces ``ids`` with columns derived from it before anything is materialized.

    Only documents longer than a sequence are split. A null or empty text produces just ``end_id``.
    Every row is packed, including those with null or duplicate ids. Other columns are ignored, and
    empty input produces empty output. Each task keeps up to ``open_windows`` windows in memory, and
    each final merge holds the open windows of ``merge_tasks`` tasks. The layout depends on the
    input partitioning and is materialized once computed.
    """
    if min(capacity, open_windows, merge_tasks) < 1:
        raise ValueError("capacity, open_windows and merge_tasks must be positive")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, tuple]]:
        pending_doc_ids = deque()
        end_token = np.array([end_id], TOKEN_ID)

        def iter_texts() -> Iterator[pa.Array]:
            for batch in batches:
                pending_doc_ids.extend(batch["doc_id"].to_pylist())
                yield batch["text"]

        for token_ids in Encoder(vocabulary).encode(iter_texts()):
            doc_id = pending_doc_ids.popleft()
            token_ids = np.concatenate([token_ids, end_token])
            for start in range(0, len(token_ids), capacity):
                piece = token_ids[start : start + capacity]
                yield len(piece), (doc_id, start, len(token_ids), piece.tobytes())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _TASK_SHIFT
        placements = pack_best_fit(
            tokenize_and_split(batches), capacity, open_windows, first_id
        )
        while rows := [
            (*piece, *placement)
            for piece, *placement in islice(placements, _PIECES_PER_BATCH)
        ]:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)
        release_memory()

    def repack_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leftovers = pa.concat_batches(batches)
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        sorted_idx = pc.sort_indices(leftovers, sort_keys)
        items = zip(
            leftovers["length"].take(sorted_idx).to_pylist(), sorted_idx.to_pylist()
        )
        first_id = leftovers["_merge"][0].as_py() << _TASK_SHIFT | _REPACKED_ID_OFFSET
        placements = pack_best_fit(items, capacity, len(leftovers), first_id)
        while placement_batch := list(islice(placements, _PIECES_PER_BATCH)):
            row_idx, _, sequence_ids, offsets, _ = map(pa.array, zip(*placement_batch))
            repacked = leftovers.take(row_idx).drop_columns(
                ["sequence_id", "offset", "_merge"]
            )
            yield repacked.append_column("sequence_id", sequence_ids).append_column(
                "offset", offsets
            )
        del leftovers
        release_memory()

    texts_df = docs.select(
        *aliased_columns(doc_id="CAST(doc_id AS BIGINT)", text=VALID_TEXT)
    )
    content_cols = [
        column.alias(name) for name, column in (contents or {"ids": col("ids")}).items()
    ]
    packed_df = texts_df.mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    ).select(
        "doc_id",
        "start",
        "length",
        *content_cols,
        "doc_tokens",
        "sequence_id",
        "offset",
        "leftover",
    )
    with settings(docs.sparkSession, SMALL_BATCH_SETTINGS):
        pieces_df = materialize(packed_df)
    emitted_df = pieces_df.where("NOT leftover").drop("leftover")
    merge_key = aliased_columns(
        _merge=f"shiftright(sequence_id, {_TASK_SHIFT}) DIV {merge_tasks}"
    )
    leftovers_df = pieces_df.where("leftover").select(*emitted_df.columns, *merge_key)
    return emitted_df.unionByName(
        leftovers_df.groupBy("_merge").applyInArrow(repack_leftovers, emitted_df.schema)
    )


def pack_best_fit(
    items: Iterable[tuple[int, Any]],
    capacity: int,
    open_windows: int,
    first_id: int = 0,
) -> Iterator[tuple[Any, int, int, int, bool]]:
    """Assign each ``(length, item)`` pair to the best-fitting window, choosing the oldest on ties.

    Yields each item with its length, window id and offset, and whether the window was left open.
    """
    windows: list[tuple[int, int, list]] = []
    window_ids = count(first_id)
    for length, item in items:
        best_fit_idx = bisect_left(windows, (length,))
        if best_fit_idx < len(windows):
            free_space, window_id, placements = windows.pop(best_fit_idx)
        else:
            if len(windows) == open_windows:
                yield from ((*entry, False) for entry in windows.pop(0)[2])
            free_space, window_id, placements = capacity, next(window_ids), []
        placements.append((item, length, window_id, capacity - free_space))
        if length == free_space:
            yield from ((*entry, False) for entry in placements)
        else:
            insort(windows, (free_space - length, window_id, placements))
    for _, _, placements in windows:
        yield from ((*entry, True) for entry in placements)


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``ids`` and ``piece_lengths``.

    Sequences are padded to ``capacity``, unless their length is a power of two.
    """

    def unpack_token_ids(packed: pa.Array) -> pa.Array:
        block = Block.of(packed)
        return list_array(
            block.data.copy().view("<i4"), block.sizes // TOKEN_ID.itemsize
        )

    concat_expr = "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
    pad_length_expr = f"if(bit_count(size(ids)) = 1, 0, {capacity} - size(ids))"
    return (
        pieces_df.groupBy("sequence_id")
        .agg(
            *aliased_columns(
                pieces="sort_array(collect_list(struct(offset, length, ids)))"
            )
        )
        .withColumn(
            "ids", make_block_udf(unpack_token_ids, "ARRAY<INT>")(expr(concat_expr))
        )
        .select(
            "sequence_id",
            *aliased_columns(
                ids=f"ids || array_repeat({pad_id}, {pad_length_expr})",
                piece_lengths="pieces.length",
            ),
        )
    )
