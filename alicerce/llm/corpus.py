"""Spark helpers for processing a corpus without shuffling document text."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit

from alicerce.functions.expressions import aliased_columns, unique_column_name
from alicerce.llm.arrays import BLOCK_BYTES, iter_block_slices, release_memory
from alicerce.operators.joins import fits_broadcast, split_by_bitmap
from alicerce.sources.scratch import materialize_with_metrics

# Documents are ordered by id, with nulls last.
DOC_ORDER = f"coalesce(CAST(doc_id AS BIGINT), {2**63 - 1})"
DOCUMENT_KEY = ["doc_order", "variant"]
VALID_TEXT = "make_valid_utf8(coalesce(text, ''))"
TEXT_BYTES = "CAST(coalesce(text, '') AS BINARY)"

# Arrow batches are held both off-heap and in Python, so large ones cost memory twice.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration for jobs run inside the ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def with_struct_fields(
    df: DataFrame, struct: Column, replacing: str | None = None
) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it once, and drop ``replacing``."""
    temp_col = unique_column_name(df, "_record")
    df = df.withColumn(temp_col, struct).drop(*filter(None, [replacing]))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def make_block_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` per text block, slicing other columns to match."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = iter_block_slices(columns[0], block_bytes)
        results = [func(*(column[rows] for column in columns)) for rows in slices]
        release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)


def split_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split, without a shuffle, into rows whose id may be in ``ids_df.doc_order`` and the rest."""
    return split_by_bitmap(docs_df, DOC_ORDER, ids_df.select("doc_order"))


@dataclass(frozen=True)
class Documents:
    """Deduplicated documents, for operators that compute results and join them back to the input.

    A document is identified by :data:`DOCUMENT_KEY`. Rows with the same id and text count as one
    document. Different texts sharing an id are distinguished and ordered by their hash,
    ``variant``. ``texts`` has one row per document, with its key, ``doc_id`` and ``text``.
    """

    rows: DataFrame
    texts: DataFrame
    variant: str

    @classmethod
    def of(cls, docs_df: DataFrame) -> "Documents":
        id_counts_df = docs_df.groupBy(*aliased_columns(doc_order=DOC_ORDER)).count()
        duplicate_ids_df, metrics = materialize_with_metrics(
            id_counts_df.where("count > 1"), ids="count(*)"
        )
        variant = "xxhash64(coalesce(text, ''))" if metrics["ids"] else "0L"
        texts_df = docs_df.select(
            *aliased_columns(doc_order=DOC_ORDER, variant=variant), "doc_id", "text"
        )
        if metrics["ids"]:
            candidates_df, unique_df = split_by_ids(texts_df, duplicate_ids_df)
            texts_df = unique_df.unionByName(candidates_df.dropDuplicates(DOCUMENT_KEY))
        return cls(docs_df, texts_df, variant)

    def texts_of(self, results_df: DataFrame) -> DataFrame:
        """Join materialized results, with at most one row per key, to their documents' ``text``."""
        if fits_broadcast(results_df):
            return self.texts.join(broadcast(results_df), DOCUMENT_KEY)
        return split_by_ids(self.texts, results_df)[0].join(results_df, DOCUMENT_KEY)

    def attach(self, results_df: DataFrame) -> tuple[DataFrame, str]:
        """Left-join results to the input as a struct; return the DataFrame and the struct's name.

        ``results_df`` must be materialized, with at most one row per key. If it is too large to
        broadcast, rows with no match in it bypass the shuffle.
        """
        result_col = unique_column_name(self.rows, "_found")
        variant_col = unique_column_name(self.rows, "_variant")
        struct_df = results_df.select(F.struct("*").alias(result_col))
        condition = expr(
            f"{DOC_ORDER} = {result_col}.doc_order AND {variant_col} = {result_col}.variant"
        )

        def left_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
            keyed_df = left_df.withColumn(variant_col, expr(self.variant))
            return keyed_df.join(right_df, condition, "left").drop(variant_col)

        if fits_broadcast(results_df):
            return left_join(self.rows, broadcast(struct_df)), result_col
        candidates_df, unmatched_df = split_by_ids(self.rows, results_df)
        return (
            left_join(candidates_df, struct_df).union(
                unmatched_df.withColumn(result_col, lit(None))
            ),
            result_col,
        )
