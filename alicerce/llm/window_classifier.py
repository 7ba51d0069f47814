"""A recurrent text classifier that max-pools scores over sliding windows.

Labels apply to whole texts, but a single sentence may determine the label. Training therefore uses
multiple-instance learning: it alternates between selecting each text's highest-scoring window and
training on the selected windows.
"""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from alicerce.llm.arrays import factorize, sizes_to_offsets, sizes_to_parent_indices
from alicerce.llm.lexicon import Lexicon, WordInputs, WordTable
from alicerce.llm.recurrent import (
    Adam,
    ForwardPass,
    Parameters,
    init_parameters,
    scatter_add_rows,
    sigmoid,
)

_WINDOWS_PER_PASS = 512
# Scale down the sum of a word's n-gram embeddings so that it does not dominate the word embedding.
_GRAM_SCALE = 0.25
# Odds of a positive label with no supporting evidence in the text. Modelling this label noise keeps
# the network from overfitting to it.
_UNEXPLAINED_ODDS = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters; ``batch_windows`` is the (negative, positive) count per batch."""

    window_words: int = 64
    stride_words: int = 48
    vector_size: int = 8
    units: int = 8
    searches: int = 3
    steps_per_search: int = 100
    batch_windows: tuple[int, int] = (72, 24)
    learning_rate: float = 0.02
    vector_learning_rate: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class WindowClassifier:
    lexicon: Lexicon
    weights: Parameters
    window_words: int
    stride_words: int

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the maximum positive-class probability over each text's windows."""
        table = WordTable.of(texts)
        windows, window_counts = table.windows(self.window_words, self.stride_words)
        log_odds = self._log_odds(self.lexicon.inputs(table), windows).astype(float)
        return pa.array(
            sigmoid(np.maximum.reduceat(log_odds, sizes_to_offsets(window_counts)[:-1]))
        )

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, config: TrainingConfig
    ) -> "WindowClassifier":
        """Fit to binary labels. If either class is missing, predict the smoothed positive rate.

        The first dimension of each embedding is initialised from the feature's log-count ratio, so
        a few dozen labelled texts are enough to train on.
        """
        rng = np.random.default_rng(config.seed)
        table = WordTable.of(texts)
        lexicon, *log_count_ratios = Lexicon.learn(table, labels)
        weights = init_parameters(2 * config.vector_size, config.units, rng)
        for name, ratios in zip(("words", "grams"), log_count_ratios):
            weights[name] = rng.normal(
                0, 0.01, (len(ratios), config.vector_size)
            ).astype("f4")
            weights[name][:, 0] = ratios / 4
        model = cls(lexicon, weights, config.window_words, config.stride_words)
        if 0 < labels.sum() < len(labels):
            model._train(table, labels, config, rng)
        else:
            weights["output"][:] = 0
            weights["output_bias"][:] = np.log(
                (labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)
            )
        return model

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        shape = [self.window_words, self.stride_words]
        np.savez(buffer, self.lexicon.words, self.lexicon.grams, shape, **self.weights)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "WindowClassifier":
        arrays = dict(np.load(io.BytesIO(data)))
        words, grams, shape = (arrays.pop(f"arr_{index}") for index in range(3))
        return cls(Lexicon(words, grams), arrays, *shape.tolist())

    def _train(
        self,
        table: WordTable,
        labels: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        inputs = self.lexicon.inputs(table)
        windows, window_counts = table.windows(self.window_words, self.stride_words)
        offsets = sizes_to_offsets(window_counts)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        network_optimizer = Adam(self.weights)
        embedding_optimizer = Adam(self.weights)
        for search_round in range(config.searches):
            scores = (self._log_odds if search_round else self._evidence)(
                inputs, windows
            )
            top_windows = np.lexsort((scores, sizes_to_parent_indices(window_counts)))[
                offsets[1:] - 1
            ]
            for step in range(config.steps_per_search):
                text_ids = np.concatenate(
                    list(map(rng.choice, class_indices, config.batch_windows))
                )
                # Every window of a negative text is negative, so sample a random window for half of
                # the negatives. Truncate half of those so that the model also sees short texts.
                use_random = (labels[text_ids] == 0) & (rng.random(len(text_ids)) < 0.5)
                random_windows = rng.integers(offsets[text_ids], offsets[text_ids + 1])
                batch = windows[
                    :, np.where(use_random, random_windows, top_windows[text_ids])
                ]
                truncate_at = rng.integers(-len(batch) // 4, len(batch), len(text_ids))
                should_truncate = use_random & (rng.random(len(text_ids)) < 0.5)
                batch[
                    should_truncate & (np.arange(len(batch))[:, None] >= truncate_at)
                ] = 0
                network_grads, embedding_grads = self._gradients(
                    inputs, batch, labels[text_ids]
                )
                lr_decay = (
                    1
                    - (search_round + step / config.steps_per_search) / config.searches
                )
                network_optimizer.step(network_grads, config.learning_rate * lr_decay)
                embedding_optimizer.step(
                    embedding_grads, config.vector_learning_rate * lr_decay
                )

    def _vectors(self, inputs: WordInputs, dims: slice = slice(None)) -> np.ndarray:
        """Concatenate each word's embedding with the scaled sum of its n-gram embeddings."""
        words, grams = (self.weights[name][:, dims] for name in ("words", "grams"))
        counts = np.diff(inputs.gram_offsets)
        gram_sums = scatter_add_rows(
            grams[inputs.gram_rows], sizes_to_parent_indices(counts), len(counts)
        )
        return np.hstack([words[inputs.word_rows], gram_sums * _GRAM_SCALE])

    def _evidence(self, inputs: WordInputs, windows: np.ndarray) -> np.ndarray:
        """Return each window's maximum word score from the log-count ratios, before training."""
        return self._vectors(inputs, slice(1)).sum(axis=1)[windows].max(axis=0)

    def _log_odds(self, inputs: WordInputs, windows: np.ndarray) -> np.ndarray:
        batch_log_odds = []
        for start in range(0, windows.shape[1], _WINDOWS_PER_PASS):
            batch_inputs, tokens = _reindex_words(
                inputs, windows[:, start : start + _WINDOWS_PER_PASS]
            )
            batch_log_odds.append(
                ForwardPass(self.weights, self._vectors(batch_inputs), tokens).log_odds
            )
        return np.concatenate(batch_log_odds)

    def _gradients(
        self, inputs: WordInputs, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[Parameters, Parameters]:
        """Return the gradients of the mean log loss for the network weights and the embeddings."""
        batch_inputs, tokens = _reindex_words(inputs, windows)
        forward = ForwardPass(
            self.weights, self._vectors(batch_inputs), tokens, for_training=True
        )
        probs = sigmoid(forward.log_odds)
        sample_weights = np.where(labels, probs / (probs + _UNEXPLAINED_ODDS), 1)
        output_grads = sample_weights * (probs - labels) / len(labels)
        network_grads, embedding_grads = forward.gradients(
            output_grads.astype(forward.log_odds.dtype)
        )
        word_grads, gram_grads = np.hsplit(embedding_grads, 2)
        gram_grads = np.repeat(
            gram_grads * _GRAM_SCALE, np.diff(batch_inputs.gram_offsets), axis=0
        )
        return network_grads, {
            "words": scatter_add_rows(
                word_grads, batch_inputs.word_rows, len(self.weights["words"])
            ),
            "grams": scatter_add_rows(
                gram_grads, batch_inputs.gram_rows, len(self.weights["grams"])
            ),
        }


def _reindex_words(
    inputs: WordInputs, windows: np.ndarray
) -> tuple[WordInputs, np.ndarray]:
    """Return the subset of inputs used by ``windows``, and the windows reindexed to that subset."""
    tokens, first_occurrences = factorize(windows.ravel())
    return inputs.take(windows.ravel()[first_occurrences]), tokens.reshape(
        windows.shape
    )
