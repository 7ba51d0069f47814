import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from alicerce.llm.arrays import Block, merge_ranges, iter_bounded_slices, sliding_min

TEXTS = st.lists(
    st.none() | st.text("abé語 \n\0.—«", max_size=40), min_size=2, max_size=6
)


def extract_span_bytes(block: Block, spans) -> list[bytes]:
    return [
        block.data[start:end].tobytes() for start, end in zip(spans.starts, spans.ends)
    ]


@given(TEXTS)
def test_tokenization_matches_regex_and_hashes_are_unique_per_word(texts):
    block, texts = Block.of(pa.array(texts, pa.string())[1:]), [
        text or "" for text in texts[1:]
    ]
    for spans, pattern in [
        (block.spaced_words(), r"[^ \n]+"),
        (block.plain_words(), r"\w+"),
    ]:
        expected = [re.findall(pattern, text) for text in texts]
        words = extract_span_bytes(block, spans)
        assert words == [word.encode() for tokens in expected for word in tokens]
        assert spans.counts.tolist() == list(map(len, expected))
        assert (
            len(set(zip(words, spans.hashes)))
            == len(set(words))
            == len(set(spans.hashes))
        )


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_min_matches_brute_force(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_min(np.array(values), width).tolist() == expected


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6)), max_size=12))
def test_merge_ranges_preserves_coverage_without_overlap_or_adjacency(pairs):
    starts, sizes = np.array(pairs, int).reshape(-1, 2).T
    merged = merge_ranges(starts, starts + sizes)
    covered = [point for start, end in zip(*merged) for point in range(start, end)]
    assert covered == sorted(
        {start + offset for start, size in pairs for offset in range(size)}
    )
    assert (merged[0][1:] > merged[1][:-1]).all()


@given(st.lists(st.integers(0, 15), max_size=20))
def test_slices_cover_input_and_only_single_item_slices_exceed_limit(sizes):
    batches = [
        sizes[batch_slice]
        for batch_slice in iter_bounded_slices(np.array(sizes, int), 10)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch) <= 10 or len(batch) == 1 for batch in batches)
