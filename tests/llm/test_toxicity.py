"""Tests for toxicity scoring. The insults are made-up words."""

import numpy as np
import pyarrow as pa
import pytest

from alicerce.llm import queries
from alicerce.llm.lexicon import WordTable
from alicerce.llm.recurrent import ForwardPass, init_parameters
from alicerce.llm.toxicity import score_toxicity, train_toxicity_model
from alicerce.llm.window_classifier import TrainingConfig, WindowClassifier
from tests.llm import samples
from tests.llm.samples import documents, prose, words

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def surround_with_prose(phrase: str, seed: int, length: int = 70) -> str:
    return f"{prose(seed, seed % length)} {phrase} {prose(-seed, seed * 7 % length)}"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: param.astype(float) for name, param in init_parameters(3, 2, rng).items()
    }
    embeddings = rng.normal(size=(5, 3))
    tokens = rng.integers(0, 5, (6, 4))
    output_grad = rng.normal(size=4)
    weight_grads, embedding_grads = ForwardPass(
        weights, embeddings, tokens, for_training=True
    ).gradients(output_grad)

    def compute_loss() -> float:
        return ForwardPass(weights, embeddings, tokens).log_odds @ output_grad

    for values, gradient in [
        (embeddings, embedding_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_windows_overlap_and_cover_each_text():
    windows, window_counts = WordTable.of(
        pa.array(["a B, c d e f A h", "", "b c"])
    ).windows(4, 3)
    assert window_counts.tolist() == [3, 1, 1]
    assert windows.T.tolist() == [
        [1, 2, 3, 4],
        [4, 5, 6, 1],
        [5, 6, 1, 7],
        [0] * 4,
        [2, 3, 0, 0],
    ]


def test_classifier_learns_word_order():
    texts = [
        surround_with_prose(["snorg you", "you snorg"][n % 2], n, length=7)
        for n in range(700)
    ]
    labels = np.arange(700) % 2
    config = TrainingConfig(window_words=16, stride_words=8, vector_learning_rate=0.02)
    model = WindowClassifier.fit(pa.array(texts[:600]), labels[:600], config)
    assert (
        (model.score(pa.array(texts[600:])).to_numpy() > 0.5) == labels[600:]
    ).mean() > 0.9


def test_detects_unseen_word_forms_at_any_position_and_scores_edge_case_rows(spark):
    texts = [
        surround_with_prose(f"Snorgl{words(n, 1)[0]}" * (n % 4 == 0), n)
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (400, 0),
    ]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (400, None)])
    model = train_toxicity_model(
        samples.with_clashing_columns(docs_df),
        samples.table(spark, labels, LABELS_SCHEMA),
    )
    model = WindowClassifier.from_bytes(model.to_bytes())
    long_text = prose(1000, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} SNORGLING!"),
        (None, "a snorglet"),
    ] * 2
    scored_df = score_toxicity(
        samples.with_clashing_columns(documents(spark, rows)), model
    )
    score_rows = scored_df.select("doc_id", "score").collect()
    scores = dict(score_rows)
    assert [score for _, score in score_rows] == pytest.approx(
        [scores[doc_id] for doc_id, _ in rows]
    )
    assert scores[1] == pytest.approx(scores[2])
    assert 0 <= max(scores[2], scores[3]) < 0.5 < min(scores[4], scores[None]) <= 1
    samples.assert_clashing_columns_survive(scored_df)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 0)], 0.25)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, [(1, "text")])
    model = train_toxicity_model(docs_df, samples.table(spark, labels, LABELS_SCHEMA))
    assert score_toxicity(docs_df, model).first().score == pytest.approx(score)


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels_df = queries.read_corpus_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, medium_dir)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.05
