"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is materialized as Parquet to truncate lineage, so losing an executor never recomputes an
earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from alicerce.llm import queries
from alicerce.llm.decontamination import drop_contaminated
from alicerce.llm.exact_duplicates import drop_exact_duplicates
from alicerce.llm.near_duplicates import drop_near_duplicates
from alicerce.llm.quality import drop_low_quality
from alicerce.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model trained on the labelled documents in ``sf_dir``.

    Rows are scored on text only, with null treated as empty. Without labels, all rows are kept.
    """
    return drop_low_quality(
        docs, queries.build_quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and treating null and blank texts as equal."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Documents are linked at 80% similarity on five-word shingles. Blank texts are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, queries.load_benchmark_items(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token IDs into 4,096-token sequences. A null text yields only the end-of-text token."""
    return queries.pack_corpus(docs, keep_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the packed segments, if any."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
