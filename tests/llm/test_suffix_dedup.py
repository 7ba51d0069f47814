import hashlib
import random
from contextlib import closing

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from alicerce.llm import queries, suffix_dedup
from alicerce.llm.anchors import AnchorScheme
from alicerce.llm.corpus import Documents, settings
from alicerce.llm.suffix_dedup import remove_indexed_repeats, remove_repeated_substrings
from alicerce.llm.suffix_index import LEVEL_SETTINGS, SuffixIndex
from tests.llm import samples
from tests.llm.samples import documents, prose


def brute_force_suffix_dedup(
    texts: list[str | None], length: int
) -> list[tuple[bytes, list[tuple]]]:
    """Return each text's retained bytes and removed spans by tracking every window seen."""
    seen, results = set(), []
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
            seen.add(window)
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        results.append(
            (
                b"".join(data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])),
                spans,
            )
        )
    return results


def outcome(cleaned_df) -> list[tuple[bytes, list[tuple]]]:
    rows = sorted(
        cleaned_df.collect(), key=lambda row: (row.doc_id is None, row.doc_id)
    )
    return [
        (bytes(row.kept_bytes), [tuple(span) for span in row.removed]) for row in rows
    ]


@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(1, 12),
    st.integers(0, 11),
)
def test_each_window_has_one_content_defined_anchor(texts, length, length_delta):
    scheme = AnchorScheme(length, max(length - length_delta, 1))
    anchors = scheme.anchors(pa.array(texts, pa.string()))
    data = "".join(texts)
    anchor_offsets: dict[str, int] = {}
    for position, first_start, window_count in zip(
        anchors.positions, anchors.starts, anchors.sizes
    ):
        for start in range(first_start, first_start + window_count):
            assert 0 <= position - start <= length - scheme.prefix_bytes
            window = data[start : start + length]
            assert (
                anchor_offsets.setdefault(window, position - start) == position - start
            )
    assert anchors.sizes.sum() == sum(max(len(text) - length + 1, 0) for text in texts)


@pytest.mark.parametrize("batches, max_snippets", [(1, 1000), (5, 3)])
def test_dense_repeats_match_brute_force_regardless_of_batching(
    cluster_like, batches, max_snippets
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab\0", [5, 5, 1], k=rng.randint(0, 150)))
        for _ in range(120)
    ]
    docs_df = documents(cluster_like, rng.sample(list(enumerate(texts)), len(texts)))
    cleaned_df = remove_repeated_substrings(
        docs_df, AnchorScheme(12, 5), batches, max_snippets
    )
    assert outcome(cleaned_df) == brute_force_suffix_dedup(texts, 12)


def test_handles_slot_collision_between_known_repeats_and_skewed_prefix(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "_SLOT", "pmod(meeting, 2)")
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab", k=80)) for _ in range(20)] * 2
    docs_df = documents(spark, enumerate(texts), partitions=1)
    cleaned_df = remove_repeated_substrings(
        docs_df, AnchorScheme(12, 5), batches=1, max_snippets=3
    )
    assert outcome(cleaned_df) == brute_force_suffix_dedup(texts, 12)


def test_handles_boundaries_long_texts_and_edge_case_rows(spark):
    passage = "".join(random.Random(2).choices("abcdefgh", k=100))
    texts = [
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage})",
        passage[:50],
        passage[50:],
        None,
        "",
        "é" * 400_000,
        prose(3, 100_000) + prose(3, 30),
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[0])]
    cleaned_df = remove_repeated_substrings(
        samples.with_clashing_columns(documents(spark, rows))
    )
    expected = brute_force_suffix_dedup([*texts, texts[0]], 100)
    assert outcome(cleaned_df) == [*expected[:3], *expected[2:]]
    assert [spans for _, spans in expected[:5]] == [[], [], [(1, 101)], [], []]
    samples.assert_clashing_columns_survive(cleaned_df)


def test_empty_input_returns_no_rows_and_leaves_no_level_tables(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
    assert not spark.catalog.listTables(pattern="suffix_level_*")


def test_levels_merge_like_a_binary_counter_and_scan_without_a_shuffle(spark):
    with closing(SuffixIndex(spark, buckets=2)) as index:
        level_counts, matched_docs = [], []
        for batch in range(6):
            docs_df = documents(spark, [(batch, prose(batch % 5, 2000))], partitions=1)
            matched_docs.append(
                {
                    row.doc_order
                    for row in index.add(Documents.of(docs_df).texts).collect()
                }
            )
            level_counts.append(len(index.levels))
        assert level_counts == [1, 2, 2, 3, 2, 3]
        assert matched_docs == [set()] * 5 + [{0, 5}]
        with settings(spark, LEVEL_SETTINGS):
            joined_df = index.levels[-1].scan_with(index.levels[0], "inner")
            plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert (
            "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
        )


def test_persisted_index_accepts_out_of_order_batches_across_runs(spark, tmp_path):
    texts = [f"{prose(n, 100)} {prose(10 + n % 2, 40)}" for n in range(4)]
    for n in (2, 0, 3, 1):
        with closing(SuffixIndex(spark, buckets=2 + n, folder=str(tmp_path))) as index:
            index.add(
                Documents.of(documents(spark, [(n, texts[n])], partitions=1)).texts
            )
    cleaned_df = remove_indexed_repeats(
        Documents.of(documents(spark, enumerate(texts))), index
    )
    assert outcome(cleaned_df) == brute_force_suffix_dedup(texts, 100)
    assert [len(spans) for _, spans in outcome(cleaned_df)] == [0, 0, 1, 1]


def test_query_matches_brute_force(spark, small_dir):
    docs = (
        queries.read_corpus_table(spark, small_dir, "documents")
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (
            doc.doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (kept_bytes, spans) in zip(
            docs, brute_force_suffix_dedup([doc.text for doc in docs], 100)
        )
        for size in [len(doc.text.encode())]
    ]
    assert (
        sorted(queries.repeated_substring_removals(spark, small_dir).collect())
        == expected
    )
