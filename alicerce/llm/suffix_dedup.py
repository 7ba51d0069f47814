"""Exact deduplication of long substrings using a logarithmic number of suffix arrays.

The index (see ``suffix_index``) reports the windows whose anchored prefix occurs more than once.
These candidates are grouped by prefix, each anchor with the snippet of text that its windows span,
and compared byte for byte. A window that equals an earlier one is a duplicate.
"""

from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, percentile_approx

from alicerce.functions.expressions import aliased_columns
from alicerce.llm.anchors import AnchorScheme, extract_substrings
from alicerce.llm.arrays import (
    Block,
    iter_block_slices,
    factorize,
    splitmix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
    run_start_mask,
    iter_bounded_slices,
)
from alicerce.llm.corpus import DOCUMENT_KEY, TEXT_BYTES, Documents, settings
from alicerce.llm.removal import collect_ranges, merge_packed_ranges, remove_ranges
from alicerce.llm.suffix_index import (
    LEVEL_SETTINGS,
    LOCATION_COLUMNS,
    LOCATION_FIELDS,
    SuffixIndex,
    places,
)
from alicerce.sources.scratch import materialize_with_metrics

# Maximum number of snippets with the same prefix that a task compares in memory.
MAX_SNIPPETS = 200_000

# Equal windows have the same shuffle key (``meeting``) and the same distance to their anchor, which
# is ``lead`` bytes into the snippet. A null snippet marks a confirmed duplicate.
_SNIPPET_SCHEMA = f"{LOCATION_FIELDS}, meeting BIGINT, lead INT, snippet BINARY"
_CORPUS_ORDER = [(column, "ascending") for column in (*DOCUMENT_KEY, "start")]
_COMBINE_BYTES = 8 << 20
_ROWS_PER_BATCH = 1 << 17
# Bucket shuffle keys into 2^20 slots to bound the size of the skewed-key list.
_SLOT = f"pmod(meeting, {1 << 20})"


def remove_repeated_substrings(
    docs: DataFrame,
    scheme: AnchorScheme = AnchorScheme(),
    batches: int = 4,
    max_snippets: int = MAX_SNIPPETS,
) -> DataFrame:
    """Deduplicate substrings of UTF-8 texts, adding the ``removed`` byte ranges and ``kept_bytes``.

    A byte is removed if it lies in a window of ``scheme.match_bytes`` bytes that also occurs
    earlier: in a document with a smaller id, or earlier in the same text. Windows are compared on
    the original input and may overlap, but never span two documents. A removed range may split a
    multi-byte character.

    The corpus is indexed in ``batches`` id ranges, and a prefix shared by more than
    ``max_snippets`` snippets is split into individual windows; neither affects the result. Null
    text is treated as empty, and null ids sort last. Rows with the same id and text count as one
    document and get the same result. Empty input produces empty output.
    """
    documents = Documents.of(docs)
    with closing(SuffixIndex(docs.sparkSession, scheme)) as index:
        for batch in _split_by_id_range(documents.texts, batches):
            index.add(batch)
    return remove_indexed_repeats(documents, index, max_snippets)


def remove_indexed_repeats(
    documents: Documents, index: SuffixIndex, max_snippets: int = MAX_SNIPPETS
) -> DataFrame:
    """Like :func:`remove_repeated_substrings`, for documents that are all already indexed.

    The index may be built over several runs, as long as ids are unique across them.
    """
    with settings(documents.rows.sparkSession, LEVEL_SETTINGS):
        duplicates = _find_repeated_ranges(
            documents, index.matches(), index.scheme, max_snippets
        )
        return remove_ranges(documents, duplicates)


def _find_repeated_ranges(
    documents: Documents, matches: DataFrame, scheme: AnchorScheme, max_snippets: int
) -> DataFrame:
    """Return byte ranges (``start``, ``size``) of matched windows that duplicate an earlier one."""
    snippets, metrics = materialize_with_metrics(
        documents.texts_of(collect_ranges(matches))
        .select(*DOCUMENT_KEY, "ranges", *aliased_columns(text=TEXT_BYTES))
        .mapInArrow(partial(_extract_snippets, scheme), _SNIPPET_SCHEMA),
        count="count(*)",
    )
    if slots := _find_skewed_slots(snippets, metrics["count"], max_snippets):
        # A confirmed duplicate can hash to a skewed slot by chance, but has no windows to explode.
        is_skewed = expr(
            f"snippet IS NOT NULL AND {_SLOT} IN ({', '.join(map(str, slots))})"
        )
        exploded = snippets.where(is_skewed).mapInArrow(
            partial(_explode_windows, scheme), _SNIPPET_SCHEMA
        )
        snippets = exploded.union(snippets.where(~is_skewed))
    return (
        snippets.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(partial(_find_repeats_in_groups, scheme), LOCATION_FIELDS)
        .withColumn("size", col("size") + scheme.match_bytes - 1)
    )


def _find_skewed_slots(snippets: DataFrame, total: int, max_snippets: int) -> list[int]:
    """Return the slots of keys exceeding ``max_snippets`` rows or twice the mean partition size."""
    num_partitions = int(snippets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = min(max_snippets, max(2 * total // num_partitions, 1000))
    skewed_keys = (
        snippets.groupBy("meeting").count().where(col("count") > skew_threshold)
    )
    return skewed_keys.selectExpr(f"collect_set({_SLOT})").first()[0]


def _split_by_id_range(texts: DataFrame, count: int) -> Iterator[DataFrame]:
    """Split rows into up to ``count`` id ranges, which allows pruning of files sorted by id."""
    quantiles = [i / count for i in range(1, count)]
    bounds = sorted(
        set(texts.agg(percentile_approx("doc_id", quantiles or [0.0])).first()[0] or [])
    )
    for low, high in pairwise([None, *bounds[: count - 1], None]):
        above_low = lit(True) if low is None else col("doc_id") > low
        in_last_range = above_low | col("doc_id").isNull()
        yield texts.where(
            in_last_range if high is None else above_low & (col("doc_id") <= high)
        )


def _extract_snippets(
    scheme: AnchorScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recompute anchors from the text of the matched ranges and emit one row per anchor."""
    tail_bytes = scheme.match_bytes - 1
    for batch in batches:
        for batch_slice in iter_block_slices(batch["text"], _COMBINE_BYTES):
            texts = batch[batch_slice].sort_by(_CORPUS_ORDER[:-1])
            block, (rows, starts, sizes) = Block.of(texts["text"]), merge_packed_ranges(
                texts["ranges"]
            )
            span_starts = block.offsets[rows] + starts
            spans = block.excerpts(span_starts, sizes + tail_bytes)
            anchors = scheme.anchors(spans.to_arrow())
            shift = (span_starts - spans.offsets[:-1])[spans.texts_at(anchors.starts)]
            for chunk in iter_bounded_slices(
                anchors.sizes + tail_bytes, 2 * _COMBINE_BYTES
            ):
                positions = anchors.positions[chunk] + shift[chunk]
                snippet_starts = anchors.starts[chunk] + shift[chunk]
                columns = places(texts, block, snippet_starts, anchors.sizes[chunk]) | {
                    "meeting": block.hashes(
                        positions, positions + scheme.prefix_bytes
                    ).view(np.int64),
                    "lead": (positions - snippet_starts).astype(np.int32),
                    "snippet": block.excerpts(
                        snippet_starts, anchors.sizes[chunk] + tail_bytes
                    ).to_arrow(),
                }
                is_first = factorize(columns["snippet"])[1]
                yield pa.record_batch(columns).filter(is_first)
                yield _to_resolved_rows(
                    pa.record_batch(columns).select(LOCATION_COLUMNS).filter(~is_first)
                )


def _explode_windows(
    scheme: AnchorScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve duplicates within each batch, then key each remaining window by its content hash."""
    for batch in batches:
        batch = batch.sort_by(_CORPUS_ORDER)
        block = Block.of(batch["snippet"])
        sizes = batch["size"].to_numpy()
        is_duplicate = _mark_repeated_windows(scheme, batch)
        yield _to_resolved_rows(_locate_marked_runs(batch, is_duplicate))
        rows = sizes_to_parent_indices(sizes)[~is_duplicate]
        offsets = ranges(0, sizes)[~is_duplicate]
        for chunk in iter_bounded_slices(np.ones(len(rows), int), _ROWS_PER_BATCH):
            starts = block.offsets[rows[chunk]] + offsets[chunk]
            yield pa.record_batch(
                _offset_locations(
                    batch, rows[chunk], offsets[chunk], np.ones(len(starts))
                )
                | {
                    "meeting": block.hashes(starts, starts + scheme.match_bytes).view(
                        np.int64
                    ),
                    "lead": np.zeros(len(starts), np.int32),
                    "snippet": extract_substrings(
                        block, starts, scheme.match_bytes
                    ).cast(pa.binary()),
                }
            )


def _find_repeats_in_groups(
    scheme: AnchorScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the locations of all duplicate windows in a stream of rows sorted by ``meeting``."""
    for batch in _align_batches_to_groups(batches):
        yield batch.filter(batch["snippet"].is_null()).select(LOCATION_COLUMNS)
        batch = batch.filter(batch["snippet"].is_valid())
        is_group_start = run_start_mask(batch["meeting"].to_numpy())
        batch = batch.filter(~(is_group_start & np.roll(is_group_start, -1))).sort_by(
            _CORPUS_ORDER
        )
        yield _locate_marked_runs(batch, _mark_repeated_windows(scheme, batch))


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no shuffle key is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        shuffle_keys = batch["meeting"].to_numpy()
        if last_group_start := int(np.searchsorted(shuffle_keys, shuffle_keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _mark_repeated_windows(
    scheme: AnchorScheme, snippets: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of windows that duplicate an earlier one. Snippets must be in corpus order."""
    block = Block.of(snippets["snippet"])
    sizes = snippets["size"].to_numpy()
    anchor_offsets = snippets["lead"].to_numpy()
    first_window = sizes_to_offsets(sizes)
    is_first = factorize(snippets["snippet"])[1]
    is_duplicate = np.repeat(~is_first, sizes)
    for distance in range(anchor_offsets.max(initial=-1) + 1):
        offsets = anchor_offsets - distance
        rows = np.flatnonzero(is_first & (offsets >= 0) & (offsets < sizes))
        windows = extract_substrings(
            block, block.offsets[rows] + offsets[rows], scheme.match_bytes
        )
        is_duplicate[first_window[rows] + offsets[rows]] = ~factorize(windows)[1]
    return is_duplicate


def _locate_marked_runs(snippets: pa.RecordBatch, mask: np.ndarray) -> pa.RecordBatch:
    """Return the location of each run of consecutive windows selected by ``mask``."""
    windows = Block(mask.view(np.uint8), sizes_to_offsets(snippets["size"].to_numpy()))
    starts, ends = windows.run_bounds(mask)
    rows = windows.texts_at(starts)
    return pa.record_batch(
        _offset_locations(snippets, rows, starts - windows.offsets[rows], ends - starts)
    )


def _offset_locations(
    snippets: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Build location columns for ``sizes`` windows at ``offsets`` into the selected snippets."""
    keys = {column: snippets[column].take(rows) for column in DOCUMENT_KEY}
    starts = snippets["start"].to_numpy()[rows] + offsets
    return keys | {"start": starts.astype(np.int32), "size": sizes.astype(np.int32)}


def _to_resolved_rows(duplicates: pa.RecordBatch) -> pa.RecordBatch:
    """Convert confirmed duplicates to null-snippet rows, keyed only to balance partitions."""
    shuffle_keys = splitmix64(
        splitmix64(duplicates["doc_order"].to_numpy())
        + splitmix64(duplicates["start"].to_numpy())
    )
    return (
        duplicates.append_column("meeting", pa.array(shuffle_keys.view(np.int64)))
        .append_column("lead", pa.nulls(len(duplicates), pa.int32()))
        .append_column("snippet", pa.nulls(len(duplicates), pa.binary()))
    )
