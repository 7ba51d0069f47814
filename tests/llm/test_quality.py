"""Tests for quality scoring. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from alicerce.llm import queries
from alicerce.llm.quality import drop_low_quality, score_quality, train_quality_model
from alicerce.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from alicerce.llm.text_statistics import STATISTICS, measure
from tests.llm import samples
from tests.llm.samples import documents, prose

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_text_statistics_match_hand_computed_values():
    null_stats, text_stats = measure(
        pa.array([None, "Go go go go go\n#1 okay.\n#1 okay."])
    ).to_pylist()
    assert null_stats == dict.fromkeys(STATISTICS, 0)
    assert text_stats == pytest.approx(
        {
            **{
                "capital_share": 1 / 32,
                "digit_share": 2 / 32,
                "punctuation_share": 2 / 32,
            },
            **{"symbol_share": 2 / 32, "words": 9, "mean_word_bytes": 24 / 9},
            **{
                "short_word_share": 7 / 9,
                "long_word_share": 0,
                "non_letter_word_share": 2 / 9,
            },
            **{"stutter_share": 3 / 9, "repeated_word_share": 5 / 9},
            **{"repeated_trigram_share": 1 / 7, "mean_line_bytes": 10},
            **{"finished_line_share": 2 / 3, "repeated_line_share": 1 / 3},
        }
    )


def test_sparse_rule_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in ("a", "b", "c", "noise")}
    labels = (
        (features["a"] > 0.5) & (features["b"] <= 0.3) | (features["c"] > 0.9)
    ).astype(int)
    train_features = {name: values[:2000] for name, values in features.items()}
    model = fit_rule_ensemble(
        train_features, labels[:2000], trees=30, depth=3, penalty=0.005
    )
    assert 1 <= len(model.rules) <= 10 and "noise" not in model.formula("x")
    assert RuleEnsemble.from_json(model.to_json()) == model

    log_odds = model.intercept + sum(
        weight
        * np.all(
            [
                (features[name] > threshold) == is_above
                for name, is_above, threshold in rule
            ],
            axis=0,
        )
        for rule, weight in model.rules
    )
    features_df = spark.createDataFrame(pa.table(features)).selectExpr("struct(*) AS x")
    probabilities = (
        features_df.select(model.probability("x")).toArrow().column(0).to_numpy()
    )
    assert probabilities == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert ((probabilities > 0.5) == labels)[2000:].mean() > 0.99


def test_handles_edge_case_rows_and_labels(spark):
    good_texts = [prose(n, 20 + 9 * n) for n in range(30)]
    spam_texts = ["BUY!! " * (9 + n) for n in range(30)]
    docs_df = documents(
        spark,
        [
            *enumerate(good_texts + spam_texts),
            (0, good_texts[0]),
            (60, None),
            (None, "x"),
        ],
    )
    labels = [(n, int(n < 30)) for n in range(61)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (3, 1),
        (4, 7),
    ]
    docs_df = samples.with_clashing_columns(docs_df)
    model = train_quality_model(docs_df, samples.table(spark, labels, LABELS_SCHEMA))

    rows = [(1, None), (2, ""), (3, prose(99, 60)), (3, prose(99, 60))]
    rows += [(None, prose(98, 60)), (4, prose(97, 60) + " BUY!!" * 300_000)]
    unseen_df = samples.with_clashing_columns(documents(spark, rows))
    scores = dict(score_quality(unseen_df, model).select("doc_id", "score").collect())
    assert 0 < scores[1] == scores[2] < 1 and scores[4] < 0.3 < min(
        scores[3], scores[None]
    )
    filtered_df = drop_low_quality(unseen_df.where("text <> ''"), model, 0.3)
    assert [row.doc_id for row in filtered_df.collect()] == [
        3,
        3,
        None,
    ] and filtered_df.columns == unseen_df.columns
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, [(1, "text")])
    model = train_quality_model(docs_df, samples.table(spark, labels, LABELS_SCHEMA))
    assert score_quality(docs_df, model).first().score == pytest.approx(score)


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    assert (
        np.mean([row.predicted == row.quality for row in held_out_df.collect()]) > 0.97
    )
    assert held_out_df.join(
        queries.load_training_labels(spark, medium_dir), "doc_id"
    ).isEmpty()
