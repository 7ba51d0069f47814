"""Remove duplicate byte ranges from documents. Shared by both substring deduplication methods."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from alicerce.functions.expressions import aliased_columns
from alicerce.llm.arrays import (
    Block,
    list_array,
    merge_ranges,
    sizes_to_offsets,
    ranges,
)
from alicerce.llm.corpus import (
    DOCUMENT_KEY,
    TEXT_BYTES,
    Documents,
    make_block_udf,
    with_struct_fields,
)
from alicerce.sources.scratch import materialize

_REMOVAL_RESULT_SCHEMA = (
    "kept_bytes BINARY, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


def collect_ranges(ranges_df: DataFrame) -> DataFrame:
    """Pack (``start``, ``size``) rows into one ``ranges`` array per document and materialize it."""
    packed = aliased_columns(ranges="collect_list(shiftleft(BIGINT(start), 32) | size)")
    return materialize(ranges_df.groupBy(*DOCUMENT_KEY).agg(*packed))


def merge_packed_ranges(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge ranges from :func:`collect_ranges` and return their row indices, starts and sizes."""
    values = packed.flatten().to_numpy()
    starts = (
        packed.value_parent_indices().to_numpy().astype(np.int64) << 32 | values >> 32
    )
    starts, ends = merge_ranges(starts, starts + (values & 0xFFFFFFFF))
    return starts >> 32, starts & 0xFFFFFFFF, ends - starts


def remove_ranges(
    documents: Documents, ranges_df: DataFrame, min_bytes: int = 1
) -> DataFrame:
    """Remove byte ranges from each text, adding ``removed`` and ``kept_bytes`` columns.

    ``ranges_df`` lists byte ranges by document. Adjacent or overlapping ranges are merged, and
    merged ranges shorter than ``min_bytes`` are not removed.
    """

    def remove_from_batch(texts: pa.Array, packed: pa.Array) -> pa.Array:
        block = Block.of(texts)
        rows, starts, sizes = merge_packed_ranges(packed)
        rows, starts, sizes = (
            column[sizes >= min_bytes] for column in (rows, starts, sizes)
        )
        keep_mask = np.ones(len(block.data), bool)
        keep_mask[ranges(block.offsets[rows] + starts, sizes)] = False
        removed_sizes = np.bincount(rows, sizes, len(texts)).astype(np.int64)
        kept_bytes = Block(
            block.data[keep_mask], sizes_to_offsets(block.sizes - removed_sizes)
        )
        spans = pa.StructArray.from_arrays([starts, starts + sizes], ["start", "end"])
        removed = list_array(spans, np.bincount(rows, minlength=len(texts)))
        return pa.StructArray.from_arrays(
            [kept_bytes.to_arrow(), removed], ["kept_bytes", "removed"]
        )

    joined_df, ranges_col = documents.attach(collect_ranges(ranges_df))
    result = make_block_udf(remove_from_batch, _REMOVAL_RESULT_SCHEMA)(
        expr(TEXT_BYTES), col(ranges_col).ranges
    )
    return with_struct_fields(joined_df, result, replacing=ranges_col)
