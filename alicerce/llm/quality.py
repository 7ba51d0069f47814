"""A document quality classifier based on a small, interpretable rule ensemble over text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from alicerce.functions.expressions import unique_column_name
from alicerce.llm.corpus import TEXT_BYTES
from alicerce.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from alicerce.llm.text_statistics import STATISTICS, text_statistics
from alicerce.llm.training import sample_labels, get_labelled_texts, get_valid_labels


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Train on the 0/1 column ``label_col`` of ``labels``, joined to ``docs`` on ``doc_id``.

    Features are computed on executors for a uniform sample of at most ``max_training_rows``
    labelled documents, so no text is collected to the driver. Duplicate ids count once. Null and
    conflicting labels are ignored. With no labels, the model scores every text 0.5.
    """
    sample = (
        get_labelled_texts(
            docs, sample_labels(get_valid_labels(labels, label_col), max_training_rows)
        )
        .select("doc_id", "label", text_statistics(col("text")).alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .select("doc_id", "label", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(
        features, sample["label"].to_numpy(), num_trees, max_depth, penalty
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each document is high quality, without a shuffle.

    The score depends only on the full text, so rows with null ids and duplicate rows are scored
    normally. Null text is treated as empty, and empty input produces empty output.
    """
    stats_col = unique_column_name(docs, "_statistics")
    features_df = docs.withColumn(stats_col, text_statistics(expr(TEXT_BYTES)))
    return features_df.withColumn(output_col, model.probability(stats_col)).drop(
        stats_col
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    score_col = unique_column_name(docs, "_score")
    return (
        score_quality(docs, model, score_col)
        .where(col(score_col) >= min_score)
        .drop(score_col)
    )
