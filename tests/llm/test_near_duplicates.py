import itertools

import numpy as np
import pyarrow as pa
import pytest

from alicerce.llm import queries, statements
from alicerce.llm.minhash import MinHashScheme
from alicerce.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from alicerce.llm.tiles import find_edges_in_tiles
from alicerce.operators.components import connected_components
from tests.compare import assert_same_table, run_duckdb
from tests.llm import samples
from tests.llm.samples import documents, replace_random_words, prose


def shingles(text: str, length: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    } - {()}


def brute_force_near_dedup(texts: list[str], scheme: MinHashScheme) -> list[tuple]:
    shingle_sets = [shingles(text, scheme.shingle_words) for text in texts]
    components = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= scheme.percent * len(a | b):
            min_id, max_id = sorted([components[i], components[j]])
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (i, len(shingle_sets[i]), min_id, i == min_id)
        for i, min_id in enumerate(components)
    ]


def groups(marked_df) -> list[tuple]:
    rows = marked_df.select("doc_id", "n_shingles", "component_id", "kept").collect()
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row))


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    scheme = MinHashScheme(3, 85)
    base = prose(1, 1000)
    texts = [
        base,
        *(replace_random_words(base, seed, 1 + seed % 27) for seed in range(200)),
    ]
    parity = np.array(scheme.sketch(pa.array(texts)).field("parity").to_pylist())
    distances = np.bitwise_count((parity ^ parity[0]).view(np.uint64)).sum(axis=1)
    shingle_sets = [shingles(text, 3) for text in texts]
    jaccard = np.array(
        [len(s & shingle_sets[0]) / len(s | shingle_sets[0]) for s in shingle_sets]
    )
    assert np.abs(scheme.estimate(distances) - jaccard).mean() < 0.02
    assert (
        distances[jaccard >= 0.85].max() <= scheme.max_distance < scheme.sketch_bits / 4
    )


@pytest.mark.parametrize(
    "scheme, block_shingles",
    [(MinHashScheme(3, 85), 1 << 19), (MinHashScheme(), 20_000)],
)
def test_skewed_group_near_threshold_matches_brute_force(
    cluster_like, scheme, block_shingles
):
    base, passage = prose(1, 150), prose(2, 120)
    texts = [replace_random_words(base, seed, 1 + seed % 4) for seed in range(120)]
    texts += [
        replace_random_words(text, 500 + seed, 1)
        for seed, text in enumerate(texts[3:40:4])
    ]
    texts += [text.split(" ", 1 + seed)[-1] for seed, text in enumerate(texts[2:80:3])]
    texts += [f"{passage} {prose(100 + seed, 5 + seed)}" for seed in range(50)]
    texts += itertools.accumulate(
        [prose(3, 150), *range(900, 930)],
        lambda text, seed: replace_random_words(text, seed, 2),
    )
    texts += [
        texts[7].upper(),
        texts[7],
        *(prose(seed, 40) for seed in range(200, 220)),
    ]
    expected = brute_force_near_dedup(texts, scheme)
    marked_df = mark_near_duplicates(
        documents(cluster_like, enumerate(texts)), scheme, block_shingles
    )
    assert groups(marked_df) == expected
    assert 10 < sum(is_kept for *_, is_kept in expected[:120]) < 110


def test_tiled_comparison_finds_all_components_across_set_sizes(cluster_like):
    scheme, base = MinHashScheme(3, 85), prose(1, 90)
    texts = [
        replace_random_words(base, seed % 40, seed % 4).split(" ", seed % 23)[-1]
        for seed in range(160)
    ]
    members = [
        (0, node, node, len(shingles(text, 3))) for node, text in enumerate(texts)
    ]
    profiles = {
        "node": range(len(texts)),
        "parity": scheme.sketch(pa.array(texts)).field("parity"),
        "shingles": scheme.shingle_sets(pa.array(texts)),
    }
    edges_df = find_edges_in_tiles(
        samples.table(
            cluster_like, members, "leader LONG, node LONG, component LONG, size LONG"
        ),
        cluster_like.createDataFrame(pa.table(profiles)),
        scheme,
        block_weight=3000,
    )
    expected = [
        (node, component_id)
        for node, _, component_id, is_kept in brute_force_near_dedup(texts, scheme)
        if not is_kept
    ]
    assert sorted(connected_components(edges_df).collect()) == expected


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    def make_numbered_words(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(count))

    long_text = make_numbered_words("c", 100_002)
    rows = [
        *[
            (1, make_numbered_words("a", 22)),
            (2, make_numbered_words("a", 19)),
            (3, make_numbered_words("b", 22)),
        ],
        *[
            (4, make_numbered_words("b", 18)),
            (5, None),
            (6, ""),
            (7, " \n"),
            (8, "Two Words"),
        ],
        *[(9, "two\twords"), (9, "two\twords"), (10, "É"), (11, "é"), (12, long_text)],
        *[
            (13, long_text + " more"),
            (13, "another text here too"),
            (None, "TWO words"),
        ],
    ]
    docs_df = samples.with_clashing_columns(documents(spark, rows))
    marked_df = mark_near_duplicates(docs_df, MinHashScheme(3, 85))
    assert groups(marked_df) == [
        *[(1, 20, 1, True), (2, 17, 1, False), (3, 20, 3, True), (4, 16, 4, True)],
        *[
            (5, 0, 5, True),
            (6, 0, 6, True),
            (7, 0, 7, True),
            (8, 1, 8, True),
            (9, 1, 8, False),
        ],
        *[
            (9, 1, 8, False),
            (10, 1, 10, True),
            (11, 1, 11, True),
            (12, 100_000, 12, True),
        ],
        *[(13, 2, 13, True), (13, 100_001, 12, False), (None, 1, 8, False)],
    ]
    samples.assert_clashing_columns_survive(marked_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb(medium_dir, statements.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_table(queries.near_duplicate_groups(spark, medium_dir), expected)
