"""Toxicity scores from a bidirectional GRU with attention over character and word inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, octet_length

from alicerce.functions.expressions import aliased_columns
from alicerce.llm.corpus import VALID_TEXT, make_block_udf
from alicerce.llm.minhash import MinHashScheme
from alicerce.llm.training import sample_labels, get_labelled_texts, get_valid_labels
from alicerce.llm.window_classifier import TrainingConfig, WindowClassifier


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_toxic_rows: int = 1_500,
    max_clean_rows: int = 4_500,
    max_training_bytes: int = 24 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> WindowClassifier:
    """Train a classifier on the 0/1 ``label_column`` of ``labels``, joined to ``docs`` on ``doc_id``.

    The network is fitted in numpy on a uniform sample of each class, bounded by the three ``max_``
    parameters. Texts larger than a tenth of ``max_training_bytes`` are excluded. Exact and near
    duplicates count once, since otherwise every word in them would look toxic. Null and conflicting
    labels are ignored. With no labels, every text scores 0.5.
    """
    valid_labels = get_valid_labels(labels, label_column)
    sampled_labels = sample_labels(
        valid_labels.where("label = 1"), max_toxic_rows
    ).union(sample_labels(valid_labels.where("label = 0"), max_clean_rows))
    shingles = make_block_udf(MinHashScheme().shingle_sets, "ARRAY<BIGINT>")("text")
    window = "OVER (ORDER BY xxhash64(text, label) ROWS UNBOUNDED PRECEDING)"
    sample = (
        get_labelled_texts(docs, sampled_labels)
        .where(octet_length("text") <= max_training_bytes // 10)
        .groupBy("label", get(shingles, 0))
        .agg(*aliased_columns(text="min(text)"))
        .select(
            "*",
            *aliased_columns(
                rows=f"count(*) {window}", bytes=f"sum(octet_length(text)) {window}"
            ),
        )
        .where(
            f"rows <= {max_toxic_rows + max_clean_rows} AND bytes <= {max_training_bytes}"
        )
        .toArrow()
    )
    return WindowClassifier.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), config
    )


def score_toxicity(
    docs: DataFrame, model: WindowClassifier, output_column: str = "score"
) -> DataFrame:
    """Add each text's toxicity probability, taken as the maximum over its overlapping windows.

    The score depends only on the text, so null ids and duplicate rows are scored normally. A null
    text is scored as an empty string, and empty input gives empty output. No shuffle is needed.
    """
    score_udf = make_block_udf(model.score, "DOUBLE", block_bytes=4 << 20)
    return docs.withColumn(output_column, score_udf(expr(VALID_TEXT)))
