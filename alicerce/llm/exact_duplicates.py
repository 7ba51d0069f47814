"""Exact deduplication by progressive candidate filtering, using only built-in Spark functions.

Texts are grouped by length, then by prefix hash, and only the remaining duplicate candidates are
hashed in full. The first two steps run on a narrow table of three numeric columns. A text found to
be unique in those steps is never fully hashed or shuffled.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, replace, sha2, struct, unhex

from alicerce.functions.expressions import aliased_columns, unique_column_name
from alicerce.llm.corpus import DOC_ORDER, split_by_ids, with_struct_fields
from alicerce.operators.joins import broadcast_if_small
from alicerce.sources.scratch import materialize

Normaliser = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return reduce(lambda acc, char: replace(acc, lit(char)), " \t\n\v\f\r", text)


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    prefix_bytes: int = 128,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return ``columns`` for every row, plus ``keep_id``, ``group_size`` and ``kept``.

    Texts are duplicates if they match after ``normalise``; null is treated as empty. Exactly one
    row per group is kept: the one with the most code points, then the smallest id (nulls last).
    Identical rows each count towards ``group_size``, and only one of them is kept. Empty input
    produces empty output.
    """
    classified_df, result_col = _classify_duplicates(
        docs, normalise, prefix_bytes, columns
    )
    return with_struct_fields(classified_df, col(result_col), replacing=result_col)


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    prefix_bytes: int = 128,
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with their columns unchanged."""
    classified_df, result_col = _classify_duplicates(
        docs, normalise, prefix_bytes, ["*"]
    )
    return classified_df.where(f"{result_col}.kept").drop(result_col)


def _classify_duplicates(
    docs: DataFrame, normalise: Normaliser, prefix_bytes: int, columns: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return a DataFrame of ``columns`` plus a dedup result struct, and the struct's column name."""
    content = normalise(expr("coalesce(text, '')")).cast("binary")
    candidates_df, unique_df = split_by_ids(
        docs, _find_candidate_ids(docs, content, prefix_bytes)
    )

    precedence = aliased_columns(
        brevity="-length(coalesce(text, ''))",
        doc_order=DOC_ORDER,
        spelling="xxhash64(text)",
        occurrence="monotonically_increasing_id()",
        doc_id="doc_id",
    )
    hashed_df = materialize(
        candidates_df.select(
            struct(*columns).alias("row"),
            unhex(sha2(content, 256)).alias("digest"),
            struct(*precedence).alias("precedence"),
        )
    )
    groups_df = hashed_df.groupBy("digest").agg(
        *aliased_columns(keeper="min(precedence)", size="count(*)")
    )

    result_col = unique_column_name(docs, "_verdict")
    group_fields = aliased_columns(
        keep_id="keeper.doc_id", group_size="size", kept="precedence = keeper"
    )
    unique_fields = aliased_columns(keep_id="doc_id", group_size="1L", kept="true")
    grouped_df = hashed_df.join(broadcast_if_small(groups_df), "digest").select(
        "row.*", struct(*group_fields).alias(result_col)
    )
    return (
        grouped_df.union(
            unique_df.select(*columns, struct(*unique_fields).alias(result_col))
        ),
        result_col,
    )


def _find_candidate_ids(
    docs: DataFrame, content: Column, prefix_bytes: int
) -> DataFrame:
    """Return the ``doc_order`` of rows whose length and prefix hash match another row's."""
    candidates_df = materialize(
        docs.select(
            *aliased_columns(doc_order=DOC_ORDER), content.alias("content")
        ).select(
            "doc_order",
            *aliased_columns(
                size="length(content)",
                opening=f"xxhash64(substr(content, 1, {prefix_bytes}))",
            ),
        )
    )
    for join_keys in (["size"], ["size", "opening"]):
        duplicate_keys_df = (
            candidates_df.groupBy(*join_keys)
            .count()
            .where("count > 1")
            .select(*join_keys)
        )
        candidates_df = candidates_df.join(
            broadcast_if_small(duplicate_keys_df), join_keys, "left_semi"
        )
    return materialize(candidates_df.select("doc_order"))
