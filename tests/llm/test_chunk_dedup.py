import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from alicerce.llm import queries
from alicerce.llm.arrays import Block
from alicerce.llm.chunk_dedup import (
    find_chunk_starts,
    gear_hashes,
    remove_repeated_chunks,
)
from tests.llm import samples
from tests.llm.samples import documents, prose


def chunks(*texts: str, radius: int = 16) -> list[bytes]:
    block = Block.of(pa.array(texts, pa.string()))
    return [
        chunk.tobytes()
        for chunk in np.split(block.data, find_chunk_starts(block, radius))[1:]
    ]


def brute_force_chunk_dedup(texts: list[str]) -> list[str]:
    """Return the expected deduplicated texts by tracking every seen chunk in a single process."""
    seen, results = set(), []
    for text in texts:
        output, duplicate_run = b"", b""
        for chunk in [*chunks(text), None]:
            if chunk in seen:
                duplicate_run += chunk
            else:
                output = (
                    output
                    + (duplicate_run if len(duplicate_run) < 80 else b"")
                    + (chunk or b"")
                )
                duplicate_run = b""
                seen |= {chunk} - {None}
        results.append(output.decode())
    return results


@given(st.binary(max_size=80))
def test_gear_hash_matches_bytewise_reference(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(np.array([byte], np.uint8))[0])
        ) % (1 << 16)
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(
    st.lists(st.text("ab é語", max_size=200), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_chunks_respect_utf8_boundaries_and_are_independent_of_batching(texts, radius):
    batch_chunks = chunks(*texts, radius=radius)
    assert "".join(chunk.decode() for chunk in batch_chunks) == "".join(texts)
    assert batch_chunks == [
        chunk for text in texts for chunk in chunks(text, radius=radius)
    ]


def test_insertion_changes_only_adjacent_chunks():
    text = prose(1, 2000)
    before = chunks(text)
    after = chunks(f"{text[:5000]} inserted {text[5000:]}")
    assert 25 < len(text.encode()) / len(before) < 45
    assert len(set(before) - set(after)) <= 3


def test_removes_duplicate_passages_at_any_offset_and_keeps_first_occurrence(
    cluster_like,
):
    passages = [prose(seed, 51) for seed in range(40)]
    texts = [
        f"{prose(100 + n, n)} {passages[n % 40]} {prose(300 + n, 30)}"
        for n in range(120)
    ]
    docs = documents(cluster_like, reversed(list(enumerate(texts))))
    rows = remove_repeated_chunks(docs).orderBy("doc_id").collect()
    assert [len(row.removed) for row in rows] == [0] * 40 + [1] * 80
    assert [row.kept_bytes.decode() for row in rows] == brute_force_chunk_dedup(texts)


@pytest.mark.parametrize("unit", ["=", "a ", "語", "again ", "one short line.\n"])
def test_short_repeating_pattern_produces_small_chunks(unit):
    assert max(map(len, chunks(unit * 500))) <= 64


def test_removes_repeated_word_runs_regardless_of_context(spark):
    runs = [
        " ".join([word] * 60)
        for word in ("a", "so", "again", "größer", "extraordinarily")
    ]
    contexts = [(prose(n, 20 + n), prose(100 + n, 30)) for n in range(15)]
    texts = [
        f"{prefix} {runs[n % 5]} {suffix}"
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    rows = (
        remove_repeated_chunks(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    deduplicated = [row.kept_bytes.decode() for row in rows]
    for text, (prefix, suffix) in zip(deduplicated, contexts):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(text) - len(prefix) - len(suffix) <= 64
    assert deduplicated == brute_force_chunk_dedup(texts)


def test_handles_edge_case_rows(spark):
    text = prose(1, 200)
    other_text = prose(2, 200)
    long_text = prose(3, 100_000) * 2
    rows = [
        (1, text),
        (1, text),
        (1, other_text),
        (2, None),
        (3, ""),
        (4, long_text),
        (None, text),
    ]
    deduplicated = remove_repeated_chunks(
        samples.with_clashing_columns(documents(spark, rows))
    )
    actual = sorted(
        (row.doc_id or 9, row.kept_bytes.decode()) for row in deduplicated.collect()
    )
    expected_long = brute_force_chunk_dedup([long_text])[0]
    assert actual == sorted(
        [
            (1, text),
            (1, text),
            (1, other_text),
            (2, ""),
            (3, ""),
            (4, expected_long),
            (9, ""),
        ]
    )
    assert len(expected_long) < 0.51 * len(long_text)
    samples.assert_clashing_columns_survive(deduplicated)
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    docs = (
        queries.read_corpus_table(spark, small_dir, "documents")
        .orderBy("doc_id")
        .collect()
    )
    rows = (
        queries.chunk_deduplicated_texts(spark, small_dir).orderBy("doc_id").collect()
    )
    assert [row.text for row in rows] == brute_force_chunk_dedup(
        [doc.text for doc in docs]
    )
    assert all(row.n_bytes - row.n_removed == len(row.text.encode()) for row in rows)
