import re

import numpy as np
import pytest

from alicerce.llm import queries
from alicerce.llm.decontamination import (
    LeakCriteria,
    drop_contaminated,
    find_leaks,
    split_last_sentence,
)
from alicerce.llm.wand import BlockMaxIndex
from tests.llm import samples
from tests.llm.samples import documents, replace_random_words, prose

ITEMS_SCHEMA = "item_id BIGINT, question STRING, answer STRING"


def collect_leaked_item_ids(df) -> dict[int, list[int]]:
    return {row.doc_id: [leak.item_id for leak in row.leaks] for row in df.collect()}


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.05, 1.0, 2.5])
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    density = 1 / np.arange(1, 61)[:, None]
    impacts = rng.random((60, 400)) ** 3 * (rng.random((60, 400)) < density)
    query_term_mask = rng.random((80, 60)) < 0.3
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0], block_size)
    query_ids, terms = np.nonzero(query_term_mask)
    positions, term_ids = index.look_up(terms)
    hits = sorted(index.retrieve(query_ids[positions], term_ids, threshold))
    scores = query_term_mask @ impacts
    assert [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold)))
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


@pytest.mark.parametrize("term_words, shard_words", [(2, 1_000_000), (1, 1500)])
def test_detects_exact_edited_and_partial_items_at_any_offset(
    cluster_like, term_words, shard_words
):
    items = [(n, prose(n, 30), prose(100 + n, 10)) for n in range(40)]
    items += [(40, prose(40, 12), prose(140, 300)), (41, prose(41, 700), "forty-two")]
    injected_texts = {
        0: f"{items[0][1]} {items[0][2]}",
        1: f"Q: «{items[1][1].upper().replace(' ', ' — ')}»\nA: {items[1][2]}",
        2: replace_random_words(f"{items[2][1]} {items[2][2]}", 1, 2),
        3: items[3][1],
        4: f"{items[4][1]} {prose(999, 500)} {items[5][1]} {items[5][2]}",
        5: items[40][1],
        6: items[41][1],
        7: items[7][2],
        8: " ".join(reversed(items[8][1].split())),
        9: "",
    }
    rows = [
        (n, f"{prose(200 + n, 57 * n)} {text} {prose(300, 9)}")
        for n, text in injected_texts.items()
    ]
    result = find_leaks(
        documents(cluster_like, rows),
        samples.table(cluster_like, items, ITEMS_SCHEMA),
        LeakCriteria(term_words=term_words),
        shard_words,
    )
    expected = {
        0: [0],
        1: [1],
        2: [2],
        3: [3],
        4: [4, 5],
        5: [40],
        6: [41],
        7: [],
        8: [],
        9: [],
    }
    assert collect_leaked_item_ids(result) == expected
    leaks = {
        row.doc_id: tuple(row.leaks[0])
        for row in result.where("doc_id IN (0, 3)").collect()
    }
    assert leaks[0] == pytest.approx((0, 1, 1, 1, 1))
    assert leaks[3][2:] == (0.75, 1, 0)


def test_detects_long_excerpt_regardless_of_item_length(spark):
    words = [f"w{n}" for n in range(400)]
    items = samples.table(
        spark, [(7, " ".join(words[:300]), " ".join(words[300:]))], ITEMS_SCHEMA
    )
    excerpts = [words[90:220], words[33:83], words[298:348], words[33:82]]
    excerpts.append([*words[:30], "and", *words[30:60]])
    texts = [
        f"{prose(1, 70)} {' '.join(excerpt)} {prose(2, 70)}" for excerpt in excerpts
    ]
    docs = documents(spark, enumerate(texts))
    assert collect_leaked_item_ids(find_leaks(docs, items)) == {
        0: [7],
        1: [7],
        2: [7],
        3: [],
        4: [],
    }


def test_detects_excerpt_shared_by_many_items_despite_low_score(spark):
    shared_excerpt = prose(1, 50)
    items = samples.table(
        spark,
        [(n, shared_excerpt, prose(100 + n, 15)) for n in range(30)],
        ITEMS_SCHEMA,
    )
    docs = documents(
        spark,
        [(1, prose(2, 90)), (2, f"{prose(3, 90)} {shared_excerpt}")],
        partitions=1,
    )
    clean, contaminated = find_leaks(docs, items).orderBy("doc_id").collect()
    assert (clean.leaks, [leak.item_id for leak in contaminated.leaks]) == (
        [],
        list(range(30)),
    )
    assert all(0 < leak.score < LeakCriteria().min_score for leak in contaminated.leaks)


def test_handles_edge_case_documents_and_items(spark):
    question = prose(1, 20)
    items = [(1, question, None), (1, question, None), (2, None, None), (3, "", "yes")]
    items = samples.table(spark, [*items, (None, None, prose(2, 20))], ITEMS_SCHEMA)
    rows = [(1, None), (2, ""), (3, "yes"), (4, f"{prose(3, 100_000)} {question}")]
    docs = documents(spark, [*rows, (None, question), (5, prose(2, 20)), (3, "yes")])
    docs = samples.with_clashing_columns(docs)
    assert collect_leaked_item_ids(find_leaks(docs, items)) == {
        1: [],
        2: [],
        3: [],
        4: [1],
        None: [1],
        5: [None],
    }
    clean_docs = drop_contaminated(docs, samples.with_clashing_columns(items))
    assert sorted(row.doc_id for row in clean_docs.collect()) == [1, 2, 3, 3]
    assert clean_docs.columns == docs.columns
    assert find_leaks(documents(spark, []), items).collect() == []
    for item_filter in ("false", "item_id = 3"):
        assert drop_contaminated(docs, items.where(item_filter)).count() == 7


def test_extracts_last_sentence_as_answer(spark):
    texts = [(1, "One. Two?\nThree."), (2, "Only one."), (3, None)]
    items = split_last_sentence(samples.table(spark, texts, "item_id INT, text STRING"))
    assert items.collect() == [
        (1, "One. Two?", "Three."),
        (2, "Only one.", None),
        (3, None, None),
    ]


def test_query_matches_substring_search(spark, medium_dir):
    def load_normalized_texts(table: str) -> dict[int, str]:
        rows = queries.read_corpus_table(spark, medium_dir, table).collect()
        return {
            row[0]: " ".join(re.findall(r"[^\W_]+", row.text.lower())) for row in rows
        }

    items = load_normalized_texts("benchmark")
    expected = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in load_normalized_texts("documents").items()
    }
    assert (
        collect_leaked_item_ids(queries.benchmark_leaks(spark, medium_dir)) == expected
    )
    assert any(expected.values())
