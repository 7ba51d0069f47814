"""Detect benchmark items that have leaked into training documents.

Spark builds a BM25 inverted index of the items. Each document is split into overlapping passages
that act as queries, and block-max WAND retrieves all items scoring above a threshold. Candidates
are verified by measuring how much of their question and answer the document contains. Long verbatim
excerpts are matched by hash, since they may account for only a small fraction of an item or score.
The index is broadcast, so documents are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    substr,
    when,
)

from alicerce.functions.expressions import aliased_columns, unique_column_name
from alicerce.llm.arrays import (
    BLOCK_BYTES,
    Block,
    Spans,
    factorize,
    list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
    ngram_hashes,
    iter_bounded_slices,
)
from alicerce.llm.corpus import VALID_TEXT, make_block_udf
from alicerce.llm.wand import BlockMaxIndex
from alicerce.operators.joins import broadcast_if_small
from alicerce.sources.scratch import materialize, materialize_with_metrics

_LEAK_METRICS = ("score", "overlap", "question_overlap", "answer_overlap")
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), **dict.fromkeys(_LEAK_METRICS, pa.float64())})
)
_LEAKS_SQL_TYPE = f"ARRAY<STRUCT<item_id BIGINT, {', '.join(f'{name} DOUBLE' for name in _LEAK_METRICS)}>>"


@dataclass(frozen=True)
class LeakCriteria:
    """Leak detection parameters. Words are case-insensitive runs of letters and digits.

    Index terms are n-grams of ``term_words`` words. Long items are indexed in segments of at most
    ``segment_terms`` terms; passages are twice as long and overlap by half, so any copy of a
    segment fits in one passage. A passage retrieves an item when its BM25 score is at least
    ``min_score`` times the segment's score against itself.

    A word of an item overlaps if it is part of an n-gram of ``run_words`` words that also occurs in
    the document. The item is a leak if the overlapping fraction reaches ``min_overlap`` overall or
    ``min_question_overlap`` for the question, and the overlap covers at least ``min_words`` words
    or the whole item. Items shorter than ``run_words`` are insufficient evidence and never flagged.

    An item is also a leak, regardless of length and score, if the document contains
    ``excerpt_words`` of its words consecutively. The excerpt may span the question and the answer.
    """

    term_words: int = 2
    segment_terms: int = 64
    k1: float = 1.2
    b: float = 0.75
    min_score: float = 0.25
    run_words: int = 5
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_words: int = 8
    excerpt_words: int = 50


def split_last_sentence(items_df: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``answer`` (the last sentence) and ``question`` (the rest).

    A single sentence becomes a question with a null answer.
    """
    question = regexp_extract("text", r"(?s)^(.*[.?!])\s+\S", 1)
    return items_df.select(
        "item_id",
        when(question != "", question).otherwise(col("text")).alias("question"),
        when(question != "", substr("text", F.length(question) + 2)).alias("answer"),
    )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    shard_words: int = 1_000_000,
    output: str = "leaks",
) -> DataFrame:
    """Add a column listing the items (``item_id``, ``question``, ``answer``) in each full text.

    Each leak has the ``item_id``, its best relative BM25 ``score``, and the ``overlap``,
    ``question_overlap`` and ``answer_overlap``; overlap is null for a field with no words. The
    benchmark is collected and broadcast in shards of about ``shard_words`` words, and each shard
    requires one pass over the documents.

    Null texts, questions and answers are treated as empty. Rows are evaluated independently,
    regardless of id, and items are deduplicated. With no items, all lists are empty. Empty input
    produces empty output.
    """
    tokenized_df, totals = materialize_with_metrics(
        _tokenize_items(items_df, criteria),
        words="coalesce(sum(size(question) + size(answer)), 0)",
        segments="sum(size(segments))",
        terms="sum(size(flatten(segments)))",
    )
    leaks_col = unique_column_name(docs_df, "_leaks")
    df = docs_df.withColumn(leaks_col, array().cast(_LEAKS_SQL_TYPE))
    num_shards = math.ceil(totals["words"] / shard_words)
    postings_df = (
        _build_postings(tokenized_df, criteria, totals["segments"], totals["terms"])
        if num_shards
        else None
    )
    for shard in range(num_shards):
        in_shard = f"pmod(xxhash64(item), {num_shards}) = {shard}"
        shard_leaks = _search_shard(
            tokenized_df.where(in_shard), postings_df.where(in_shard), criteria
        )
        df = (materialize(df) if shard else df).withColumn(
            leaks_col, concat(leaks_col, shard_leaks)
        )
    return df.withColumn(output, sort_array(leaks_col)).drop(leaks_col)


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, preserving the input columns."""
    leaks_col = unique_column_name(docs_df, "_found")
    return (
        find_leaks(docs_df, items_df, criteria, output=leaks_col)
        .where(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _tokenize_words(texts: pa.Array) -> Spans:
    return Block.of(pc.utf8_lower(texts)).plain_words()


def _tokenize_items(items_df: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Assign surrogate keys, hash words and split terms into evenly sized ``segments``."""

    def hash_words(texts: pa.Array) -> pa.Array:
        words = _tokenize_words(texts)
        return list_array(words.hashes.view(np.int64), words.counts)

    def hash_terms(texts: pa.Array) -> pa.Array:
        hashes, counts = _tokenize_words(texts).sequences(criteria.term_words)
        return list_array(hashes.view(np.int64), counts)

    def hash_columns(hash_func, *cols: str) -> Column:
        return make_block_udf(hash_func, "ARRAY<BIGINT>")(
            make_valid_utf8(concat_ws(" ", *cols))
        )

    def segments_expr(terms_col: str) -> str:
        num_segments = (
            f"greatest(ceil(size({terms_col}) / {criteria.segment_terms}), 1)"
        )
        length = f"ceil(size({terms_col}) / {num_segments})"
        segment = f"slice({terms_col}, 1 + i * {length}, {length})"
        return f"transform(sequence(0, {num_segments} - 1), i -> {segment})"

    # A question shorter than its answer is also indexed alone, so it can be retrieved without it.
    question_segments = (
        f"if(size(question) < size(answer), {segments_expr('question_terms')}, array())"
    )
    min_terms = max(criteria.run_words - criteria.term_words + 1, 1)
    return (
        items_df.select(
            *aliased_columns(item_id="CAST(item_id AS BIGINT)"), "question", "answer"
        )
        .distinct()
        .select(
            "item_id",
            hash_columns(hash_words, "question").alias("question"),
            hash_columns(hash_words, "answer").alias("answer"),
            hash_columns(hash_terms, "question").alias("question_terms"),
            hash_columns(hash_terms, "question", "answer").alias("terms"),
        )
        .select(
            *aliased_columns(item="monotonically_increasing_id()"),
            "item_id",
            "question",
            "answer",
            *aliased_columns(
                segments=f"filter({segments_expr('terms')} || {question_segments}, s -> size(s) >= {min_terms})"
            ),
        )
    )


def _build_postings(
    items_df: DataFrame, criteria: LeakCriteria, num_segments: int, num_terms: int
) -> DataFrame:
    """Compute each term's ``impact``: its BM25 weight as a fraction of its segment's total."""
    tf_df = (
        items_df.select("item", posexplode("segments").alias("segment", "terms"))
        .select(
            "item",
            "segment",
            *aliased_columns(length="size(terms)", term="explode(terms)"),
        )
        .groupBy("item", "segment", "length", "term")
        .agg(*aliased_columns(tf="count(*)"))
    )
    idf_df = tf_df.groupBy("term").agg(
        *aliased_columns(
            idf=f"ln(1 + ({num_segments} - count(*) + 0.5D) / (count(*) + 0.5D))"
        )
    )
    k1, b = f"{criteria.k1}D", f"{criteria.b}D"
    relative_length = f"length / {num_terms} * {num_segments}"
    weight = (
        f"idf * tf * ({k1} + 1) / (tf + {k1} * (1 - {b} + {b} * {relative_length}))"
    )
    impact = f"{weight} / sum({weight}) OVER (PARTITION BY item, segment)"
    tf_idf_df = tf_df.join(broadcast_if_small(idf_df), "term")
    return materialize(
        tf_idf_df.select("item", "segment", "term", *aliased_columns(impact=impact))
    )


def _search_shard(
    items_df: DataFrame, postings_df: DataFrame, criteria: LeakCriteria
) -> Column:
    """Broadcast one index shard and return a column of the leaks it finds in ``text``."""
    shard = _IndexShard(
        items_df.drop("segments").toArrow().sort_by("item"),
        postings_df.toArrow(),
        criteria,
    )
    broadcast_shard = items_df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(shard)
    )
    shard_cache: list[_IndexShard] = []

    def search(texts: pa.Array) -> pa.Array:
        if not shard_cache:
            shard_cache.append(cloudpickle.loads(broadcast_shard.value))
        return shard_cache[0].search(texts)

    return make_block_udf(search, _LEAKS_SQL_TYPE, block_bytes=2 << 20)(
        expr(VALID_TEXT)
    )


class _IndexShard:
    """A shard of benchmark items and their inverted index, held in task memory."""

    def __init__(self, items: pa.Table, postings: pa.Table, criteria: LeakCriteria):
        self._items = items.combine_chunks()
        self._criteria = criteria
        rows = np.searchsorted(items["item"].to_numpy(), postings["item"].to_numpy())
        segment_keys, entries = np.unique(
            rows << 32 | postings["segment"], return_inverse=True
        )
        self._row_of_entry = segment_keys >> 32
        self._index = BlockMaxIndex(
            postings["term"].to_numpy(), entries, postings["impact"].to_numpy()
        )
        self._excerpts, self._row_of_excerpt = _excerpts(
            self._items, criteria.excerpt_words
        )

    def search(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_words(texts)
        offsets = sizes_to_offsets(words.counts)
        leaks: list[list[dict]] = [[] for _ in range(len(texts))]
        excerpt_matches = self._quoted(words)
        for (doc_idx, item_idx), score in self._retrieve(
            words, excerpt_matches
        ).items():
            doc_hashes = words.hashes[offsets[doc_idx] : offsets[doc_idx + 1]]
            if leak := self._verify(
                doc_hashes, item_idx, (doc_idx, item_idx) in excerpt_matches
            ):
                leaks[doc_idx].append({"score": score, **leak})
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _quoted(self, words: Spans) -> set[tuple[int, int]]:
        """Return the (document, item) index pairs that share a verbatim excerpt."""
        hashes, counts = words.sequences(self._criteria.excerpt_words)
        starts = np.searchsorted(self._excerpts, hashes)
        sizes = np.searchsorted(self._excerpts, hashes, "right") - starts
        doc_indices, starts, sizes = (
            arr[sizes > 0] for arr in (sizes_to_parent_indices(counts), starts, sizes)
        )
        is_first = factorize(doc_indices << 32 | starts)[1]
        doc_indices, starts, sizes = (
            doc_indices[is_first],
            starts[is_first],
            sizes[is_first],
        )
        matches: set[tuple[int, int]] = set()
        for batch in iter_bounded_slices(sizes, BLOCK_BYTES):
            item_indices = self._row_of_excerpt[ranges(starts[batch], sizes[batch])]
            pairs = np.unique(
                np.repeat(doc_indices[batch], sizes[batch]) << 32 | item_indices
            )
            matches.update(divmod(pair, 1 << 32) for pair in pairs.tolist())
        return matches

    def _retrieve(
        self, words: Spans, excerpt_matches: set[tuple[int, int]]
    ) -> dict[tuple[int, int], float]:
        """Return the best score per (document, item) pair found by BM25 or an excerpt match."""
        terms, counts = words.sequences(self._criteria.term_words)
        pos, term_ids = self._index.look_up(terms.view(np.int64))
        offsets = sizes_to_offsets(counts)
        stride = self._criteria.segment_terms
        doc_indices = np.searchsorted(offsets, pos, "right") - 1
        passage_offsets = sizes_to_offsets(counts // stride + 1)
        passage_idx = (pos - offsets[doc_indices]) // stride
        passages = passage_offsets[doc_indices] + np.stack(
            [passage_idx, np.maximum(passage_idx - 1, 0)]
        )
        hits = self._index.retrieve(
            passages.ravel(), np.tile(term_ids, 2), self._criteria.min_score
        )
        passage_to_doc = sizes_to_parent_indices(np.diff(passage_offsets))
        scores = {
            (passage_to_doc[passage], self._row_of_entry[entry]): score
            for passage, entry, score in sorted(hits, key=lambda hit: hit[2])
        }
        for doc_idx, item_idx in excerpt_matches - scores.keys():
            doc_slice = slice(*np.searchsorted(doc_indices, [doc_idx, doc_idx + 1]))
            entries = np.arange(
                *np.searchsorted(self._row_of_entry, [item_idx, item_idx + 1])
            )
            queries = passages[:, doc_slice].ravel(), np.tile(term_ids[doc_slice], 2)
            scores[doc_idx, item_idx] = self._index.best_score(*queries, entries)
        return scores

    def _verify(
        self, doc_hashes: np.ndarray, item_idx: int, has_excerpt: bool
    ) -> dict | None:
        criteria = self._criteria
        question_mask, answer_mask = (
            _ngram_overlap_mask(
                self._items[field][item_idx].values.to_numpy(),
                doc_hashes,
                criteria.run_words,
            )
            for field in ("question", "answer")
        )
        item_mask = np.concatenate([question_mask, answer_mask])
        overlaps = [
            float(mask.mean()) if len(mask) else None
            for mask in (item_mask, question_mask, answer_mask)
        ]
        meets_threshold = overlaps[0] >= criteria.min_overlap or (
            (overlaps[1] or 0) >= criteria.min_question_overlap
        )
        if has_excerpt or (
            meets_threshold
            and item_mask.sum() >= min(criteria.min_words, len(item_mask))
        ):
            item_id = self._items["item_id"][item_idx].as_py()
            return {"item_id": item_id, **dict(zip(_LEAK_METRICS[1:], overlaps))}
        return None


def _excerpts(items: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all word n-grams in the items, and the row index of each."""
    columns = [items[field].combine_chunks() for field in ("question", "answer")]
    rows = np.concatenate(
        [column.value_parent_indices().to_numpy() for column in columns]
    )
    words = np.concatenate([column.flatten().to_numpy() for column in columns])
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    hashes = ngram_hashes(words[order].view(np.uint64), n)
    valid_starts = np.flatnonzero(rows[: len(hashes)] == rows[n - 1 :])
    valid_starts = valid_starts[np.argsort(hashes[valid_starts])]
    return hashes[valid_starts], rows[valid_starts]


def _ngram_overlap_mask(
    words: np.ndarray, doc_hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Mark words in an n-gram shared with the document; shorter inputs must match in full."""
    mask = np.zeros(len(words), bool)
    if n := min(ngram_size, len(words)):
        ngrams = ngram_hashes(words.view(np.uint64), n)
        match_starts = np.flatnonzero(np.isin(ngrams, ngram_hashes(doc_hashes, n)))
        mask[ranges(match_starts, np.full(len(match_starts), n))] = True
    return mask
