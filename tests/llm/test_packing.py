import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from alicerce.llm import queries
from alicerce.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from alicerce.llm.tokens import Encoder, Vocabulary
from tests.llm import samples
from tests.llm.samples import documents, prose

EDGE_CASE_FRAGMENTS = [
    "a",
    "B",
    "It",
    "'s",
    "'",
    ".",
    ",",
    "!?",
    "7",
    " ",
    "\n",
    "\x01",
    "\x1c",
    "İ",
    "Σ",
    "語",
]
EDGE_CASE_FRAGMENTS += [
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING DOT ABOVE}",
    "\N{COMBINING CARON}",
    "I",
    "J",
]
EDGE_CASE_FRAGMENTS += [
    "\N{NO-BREAK SPACE}",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "\0",
    "🙂",
    "É",
    "ß",
    "×",
]


def load_vocabulary(
    name: str = queries.TOKENIZER_FILE, by_word: bool = True
) -> Vocabulary:
    return Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], name), by_word)


def encode_reference_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return each sequence's length, asserting its pieces are contiguous and fit the capacity."""
    lengths: dict[int, int] = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@pytest.fixture(scope="module")
def both_tokenizers() -> tuple[Encoder, Tokenizer]:
    return Encoder(load_vocabulary()), Tokenizer.from_str(load_vocabulary().definition)


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(both_tokenizers, texts):
    encoder, tokenizer = both_tokenizers
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode([pa.array(texts)] * 2)
    ] == expected * 2


def test_best_fit_selects_tightest_window_and_emits_fullest():
    placements = list(
        pack_best_fit(zip([5, 7, 2, 6, 4, 3], "abcdef"), capacity=10, open_windows=2)
    )
    assert placements == [
        *[("b", 7, 1, 0, False), ("c", 2, 1, 7, False), ("d", 6, 2, 0, False)],
        *[("e", 4, 2, 6, False), ("a", 5, 0, 0, True), ("f", 3, 0, 5, True)],
    ]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(cluster_like, name, by_word):
    texts = [
        None,
        "",
        "twice",
        "twice",
        prose(0, 20_000),
        *(prose(n, n % 40) for n in range(150)),
    ]
    vocabulary = load_vocabulary(name, by_word)
    docs_df = samples.with_clashing_columns(
        documents(cluster_like, enumerate(texts), partitions=5)
    )
    pieces_df = pack_documents(
        docs_df, vocabulary, 2, capacity=100, open_windows=4, merge_tasks=2
    )
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(pieces_df, 100, -1).collect()
    }

    restored_ids: list[list[int]] = [[] for _ in texts]
    for piece in pieces_df.orderBy("start").collect():
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert restored_ids == encode_reference_ids(vocabulary, texts)
    lengths = sequence_lengths(pieces_df.collect(), 100)
    padded_lengths = [length if length.bit_count() == 1 else 100 for length in lengths]
    assert sorted(map(len, sequences.values())) == sorted(padded_lengths)


def test_merges_partial_sequences_across_tasks_and_packs_edge_case_rows(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (None, "a"), (2, None)], partitions=4
    )
    pieces = pack_documents(docs_df, load_vocabulary(), 2).collect()
    assert sorted(piece.doc_id or 0 for piece in pieces) == [0, 1, 1, 2]
    assert sequence_lengths(pieces, 4096) == [7]
    assert pack_documents(documents(spark, []), load_vocabulary(), 2).collect() == []


def test_query_packs_all_tokens_with_little_padding(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir, "documents").collect()
    ids_by_doc = dict(
        zip(
            (doc.doc_id for doc in docs),
            encode_reference_ids(load_vocabulary(), [doc.text for doc in docs]),
        )
    )
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        piece_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            token_counts[piece.doc_id],
            zlib.crc32(piece_ids),
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert np.mean(sequence_lengths(pieces, 4096)) > 0.99 * 4096
