"""NumPy implementation of a bidirectional GRU with attention pooling, backpropagation and Adam.

The input is a matrix of token ids with one column per window; each id indexes a row of an embedding
table. Internal arrays are indexed by time step, gate (update, reset, candidate), direction, window
and hidden unit, in that order, so both directions are computed in the same vectorised calls.
"""

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_weights(3, 2, input_size, hidden_size),
        "recurrent": 0.5 * init_weights(3, 2, hidden_size, hidden_size),
        "gate_bias": np.zeros((3, 2, 1, hidden_size), np.float32),
        "attention": init_weights(2 * hidden_size, hidden_size),
        "context": init_weights(hidden_size, 1),
        "output": init_weights(2 * hidden_size, 1),
        "output_bias": np.zeros(1, np.float32),
    }


def scatter_add_rows(rows: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` by their target ``indices`` into a matrix with ``size`` rows."""
    return np.stack(
        [np.bincount(indices, column, size) for column in rows.T], 1
    ).astype(rows.dtype)


class ForwardPass:
    """Compute the ``log_odds`` of each window. Set ``for_training`` to enable :meth:`gradients`."""

    def __init__(
        self,
        weights: Parameters,
        embeddings: np.ndarray,
        tokens: np.ndarray,
        for_training: bool = False,
    ):
        self._weights = weights
        self._vectors = embeddings
        self._tokens = tokens
        self._steps: list[tuple[np.ndarray, ...]] = []
        hidden_size = weights["recurrent"].shape[-1]

        projected = (embeddings @ weights["input"] + weights["gate_bias"]).reshape(
            3, -1, hidden_size
        )
        states = np.zeros(
            (len(tokens) + 1, 2, tokens.shape[1], hidden_size), embeddings.dtype
        )
        for step, indices in enumerate(
            np.stack([tokens, tokens[::-1] + len(embeddings)], 1)
        ):
            input_proj = projected.take(indices, 1)
            hidden_proj = states[step] @ weights["recurrent"]
            update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            states[step + 1] = candidate + update * (states[step] - candidate)
            if for_training:
                self._steps.append(
                    (states[step], update, reset, candidate, hidden_proj[2])
                )

        self._states = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=2)
        self._keys = np.tanh(self._states @ weights["attention"])
        scores = (self._keys @ weights["context"])[..., 0]
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("tw,twu->wu", self._attention, self._states)
        self.log_odds = (self._pooled @ weights["output"])[:, 0] + weights[
            "output_bias"
        ]

    def gradients(self, d_log_odds: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate each window's log-odds gradient to the weights and embeddings."""
        grads, d_states = self._through_attention(d_log_odds[:, None])
        d_input_proj, grads["recurrent"] = self._through_time(d_states)

        tokens = np.stack([self._tokens.ravel(), self._tokens[::-1].ravel()])
        grads["input"] = self._vectors[tokens].swapaxes(1, 2) @ d_input_proj
        grads["gate_bias"] = d_input_proj.sum(axis=2, keepdims=True)
        d_inputs = (d_input_proj @ self._weights["input"].swapaxes(2, 3)).sum(axis=0)
        return grads, scatter_add_rows(
            np.concatenate(d_inputs), tokens.ravel(), len(self._vectors)
        )

    def _through_attention(
        self, d_log_odds: np.ndarray
    ) -> tuple[Parameters, np.ndarray]:
        weights = self._weights
        attention = self._attention[..., None]
        sum_axes = [(0, 1), (0, 1)]
        d_pooled = d_log_odds * weights["output"].T
        d_scores = attention * ((self._states - self._pooled) * d_pooled).sum(
            2, keepdims=True
        )
        d_keys = d_scores * weights["context"].T * (1 - self._keys**2)
        grads = {
            "output_bias": d_log_odds.sum(axis=0),
            "output": self._pooled.T @ d_log_odds,
            "context": np.tensordot(self._keys, d_scores, sum_axes),
            "attention": np.tensordot(self._states, d_keys, sum_axes),
        }
        return grads, attention * d_pooled + d_keys @ weights["attention"].T

    def _through_time(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to the input projections and the recurrent weights."""
        d_forward, d_backward = np.split(d_states, 2, axis=2)
        d_outputs = np.stack([d_forward, d_backward[::-1]], 1)
        recurrent = self._weights["recurrent"]
        d_input_proj = np.empty((3, 2, *d_forward.shape), d_forward.dtype)
        d_recurrent, d_carry = np.zeros_like(recurrent), 0
        for step in reversed(range(len(self._steps))):
            prev_state, update, reset, candidate, hidden_proj = self._steps[step]
            d_state = d_outputs[step] + d_carry
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj[:, :, step] = d_hidden_proj = np.stack(
                [d_update, d_reset, d_candidate]
            )
            d_hidden_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_carry = d_state * update + (d_hidden_proj @ recurrent.swapaxes(2, 3)).sum(
                axis=0
            )
        return d_input_proj.reshape(3, 2, -1, d_forward.shape[-1]), d_recurrent


class Adam:
    """Adam optimiser (Kingma and Ba). Updates the parameters in place."""

    def __init__(self, parameters: Parameters):
        self._parameters, self._steps = parameters, 0
        self._mean = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._square = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Parameters, lr: float) -> None:
        self._steps += 1
        lr *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.001 * (gradient**2 - self._square[name])
            self._parameters[name] -= (
                lr * self._mean[name] / (np.sqrt(self._square[name]) + 1e-6)
            )
