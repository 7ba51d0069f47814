import pytest
from pyspark.sql.functions import lit, raise_error, sha2, when

from alicerce.llm import exact_duplicates, queries, statements
from alicerce.llm.exact_duplicates import drop_exact_duplicates, mark_exact_duplicates
from tests.compare import assert_same_rows, assert_same_table, run_duckdb
from tests.llm import samples
from tests.llm.samples import documents, prose

VERDICT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(cluster_like):
    long_text = prose(1, 200_000)
    rows = [
        *[
            (1, "a b"),
            (2, "a \t\n\v\f\rb"),
            (3, "ab"),
            (4, "a\N{NO-BREAK SPACE}b"),
            (5, "A b"),
        ],
        *[(7, "é x"), (6, "éx "), (8, None), (9, ""), (10, " ")],
        *[
            (11, f"{long_text}1"),
            (12, f"{long_text}2"),
            (13, f"{long_text}1"),
            (-14, "alone"),
        ],
    ]
    marked = mark_exact_duplicates(documents(cluster_like, rows)).select(
        *VERDICT_COLUMNS
    )
    assert_same_rows(
        marked,
        [
            *[(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False)],
            *[(4, 4, 1, True), (5, 5, 1, True)],
            *[(6, 6, 2, True), (7, 6, 2, False), (8, 10, 3, False), (9, 10, 3, False)],
            *[
                (10, 10, 3, True),
                (11, 11, 2, True),
                (12, 12, 1, True),
                (13, 11, 2, False),
            ],
            (-14, -14, 1, True),
        ],
    )


def test_deduplicates_identical_rows_and_preserves_other_columns(spark):
    rows = [(1, "x"), (1, "x"), (1, "longer"), (None, "x"), (None, "y"), (None, "y")]
    docs = samples.with_clashing_columns(documents(spark, rows)).withColumn(
        "kept", lit("mine")
    )
    assert_same_rows(
        mark_exact_duplicates(docs).select(*VERDICT_COLUMNS),
        [(1, 1, 3, True), (1, 1, 3, False), (1, 1, 1, True), (None, 1, 3, False)]
        + [(None, None, 2, True), (None, None, 2, False)],
    )
    assert_same_rows(
        drop_exact_duplicates(docs), docs.distinct().where("doc_id = 1 OR text = 'y'")
    )
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_computes_full_hash_only_when_length_and_prefix_match(spark, monkeypatch):
    original_sha2 = sha2

    def guarded_sha2(content, num_bits):
        allowed = when(content.startswith("same"), content)
        return original_sha2(allowed.otherwise(raise_error("hashed in full")), num_bits)

    monkeypatch.setattr(exact_duplicates.F, "sha2", guarded_sha2)
    texts = ["same1", "same2", "same2", "othr1", "another length"]
    assert (
        drop_exact_duplicates(
            documents(spark, enumerate(texts)), prefix_bytes=4
        ).count()
        == 4
    )
    with pytest.raises(Exception, match="hashed in full"):
        drop_exact_duplicates(
            documents(spark, enumerate([*texts, "othr2"])), prefix_bytes=4
        )


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, medium_dir, capsys):
    result = queries.exact_duplicate_groups(spark, medium_dir)
    assert_same_table(
        result, run_duckdb(medium_dir, statements.EXACT_DUPLICATE_GROUPS_SQL)
    )
    result.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
