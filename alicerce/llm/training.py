"""Select labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from alicerce.functions.expressions import aliased_columns
from alicerce.llm.corpus import VALID_TEXT

# Hold out 20% of the documents for classifier evaluation. Evaluates to null for a null id.
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls, conflicts and values other than 0 or 1."""
    return (
        labels.select("doc_id", col(label_column).cast("int").alias("label"))
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="max(label)", agreed="min(label) = max(label)"))
        .where("agreed")
        .drop("agreed")
    )


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Return a uniform sample of at most ``limit`` labels, independent of partitioning."""
    return labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)


def get_labelled_texts(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for a label sample small enough to broadcast."""
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_df.select("doc_id", "label", *aliased_columns(text=VALID_TEXT))
