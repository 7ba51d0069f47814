"""Queries that run each corpus operator with production settings on a directory of input tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2

from alicerce.functions.expressions import aliased_columns
from alicerce.llm.chunk_dedup import remove_repeated_chunks
from alicerce.llm.decontamination import find_leaks, split_last_sentence
from alicerce.llm.exact_duplicates import mark_exact_duplicates, without_white_space
from alicerce.llm.minhash import MinHashScheme
from alicerce.llm.near_duplicates import mark_near_duplicates
from alicerce.llm.packing import pack_documents
from alicerce.llm.quality import score_quality, train_quality_model
from alicerce.llm.rule_ensemble import RuleEnsemble
from alicerce.llm.site_templates import extract_main_text
from alicerce.llm.suffix_dedup import remove_repeated_substrings
from alicerce.llm.tokens import Vocabulary
from alicerce.llm.toxicity import score_toxicity, train_toxicity_model
from alicerce.llm.training import IS_HELD_OUT
from alicerce.llm.url_filter import UrlRules, filter_urls
from alicerce.sources.tables import table_path

__all__ = [
    "benchmark_leaks",
    "chunk_deduplicated_texts",
    "exact_duplicate_groups",
    "near_duplicate_groups",
    "packed_pieces",
    "page_texts",
    "quality_scores",
    "repeated_substring_removals",
    "toxicity_scores",
    "url_verdicts",
]

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Active URL filter rules, as (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``benchmark`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out set."""
    return read_corpus_table(spark, data_dir, "labels").where(f"NOT ({IS_HELD_OUT})")


def build_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality model on labelled documents, excluding the held-out set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return train_quality_model(docs, load_training_labels(spark, data_dir))


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark texts and split them into questions and answers."""
    return split_last_sentence(read_corpus_table(spark, data_dir, "benchmark"))


def pack_corpus(
    docs: DataFrame, keep_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each piece's position and checksum."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    vocabulary = Vocabulary.from_file(path, by_word=True)
    contents = {"ids_crc32": crc32("ids")} | ({"ids": col("ids")} if keep_ids else {})
    return pack_documents(docs, vocabulary, END_OF_DOCUMENT_ID, contents=contents)


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", *aliased_columns(held_out=IS_HELD_OUT), "score", predicted
    )


def _summarise_removals(cleaned_df: DataFrame, **extra_exprs: str) -> DataFrame:
    count_cols = aliased_columns(
        n_bytes="BIGINT(coalesce(octet_length(text), 0))",
        n_removed="aggregate(removed, 0L, (total, run) -> total + run.end - run.start)",
        n_spans="BIGINT(size(removed))",
    )
    return cleaned_df.select("doc_id", *count_cols, *aliased_columns(**extra_exprs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, load_training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(docs, model), MIN_TOXICITY)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", *aliased_columns(n_chars="BIGINT(length(text))")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    return pack_corpus(read_corpus_table(spark, data_dir, "documents"), keep_ids=False)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, listing the matched items and their overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(docs, load_benchmark_items(spark, data_dir)).select(
        "doc_id",
        *aliased_columns(contaminated="size(leaks) > 0", n_items="BIGINT(size(leaks))"),
        "leaks",
    )


def chunk_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of content-defined chunks removed."""
    cleaned_df = remove_repeated_chunks(read_corpus_table(spark, data_dir, "documents"))
    return _summarise_removals(cleaned_df, text="CAST(kept_bytes AS STRING)")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and whether it meets ``MIN_QUALITY``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _select_predictions(
        score_quality(docs, build_quality_model(spark, data_dir)), MIN_QUALITY
    )


def repeated_substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings from each document.

    Returns removal counts and a SHA-256 hash of the remaining bytes.
    """
    cleaned_df = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _summarise_removals(cleaned_df, kept_sha256="sha2(kept_bytes, 256)")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules_df = spark.createDataFrame(
        URL_RULES, "host STRING, path STRING, verdict STRING"
    )
    classified_df = filter_urls(
        read_corpus_table(spark, data_dir, "pages"), UrlRules.build(rules_df)
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using an 85% Jaccard similarity threshold on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    marked_df = mark_near_duplicates(docs, MinHashScheme(shingle_words=3, percent=85))
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_sha256", sha2(without_white_space(expr("coalesce(text, '')")), 256)
    )
    marked_df = mark_exact_duplicates(docs, columns=["doc_id", "text_sha256"])
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
