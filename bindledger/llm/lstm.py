"""A small NumPy bidirectional LSTM for binary sequence labelling.

A batch consists of a matrix of concatenated sequences and an array of their lengths. No padding is
used: timestep t processes item t of only the sequences that are long enough.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _steps(lengths: np.ndarray, direction: str) -> list[np.ndarray]:
    """Return row indices per timestep, longest sequence first so that active sequences form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    lengths = lengths[order]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0]))
    starts, stride = (ends - lengths, 1) if direction == "forward" else (ends - 1, -1)
    return [starts[:count] + stride * step for step, count in enumerate(batch_sizes)]


def _read(
    x_proj: np.ndarray,
    recurrent: np.ndarray,
    steps: list[np.ndarray],
    cache: list | None,
) -> np.ndarray:
    """Return each row's hidden state, saving activations in ``cache`` for :func:`_backprop_through_time`."""
    hidden_size = len(recurrent)
    states = np.empty((len(x_proj), hidden_size), x_proj.dtype)
    hidden = cell = np.zeros((len(steps[0]), hidden_size), x_proj.dtype)
    for rows in steps:
        prev_hidden = hidden[: len(rows)]
        prev_cell = cell[: len(rows)]
        gates = _sigmoid(x_proj[rows] + prev_hidden @ recurrent)
        forget_gate, input_gate, output_gate, candidate = gates.reshape(
            -1, 4, hidden_size
        ).swapaxes(0, 1)
        cell = forget_gate * prev_cell + input_gate * (2 * candidate - 1)
        cell_tanh = np.tanh(cell)
        states[rows] = hidden = output_gate * cell_tanh
        if cache is not None:
            cache.append((rows, prev_hidden, prev_cell, gates, cell_tanh))
    return states


def _backprop_through_time(
    d_states: np.ndarray, recurrent: np.ndarray, cache: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to the input projection and the recurrent weights."""
    hidden_size = len(recurrent)
    d_x_proj = np.empty((len(d_states), 4 * hidden_size), d_states.dtype)
    prev_states = np.empty_like(d_states)
    d_h_next, d_c_next = np.zeros((2, len(cache[0][0]), hidden_size), d_states.dtype)
    for rows, prev_hidden, prev_cell, gates, cell_tanh in reversed(cache):
        forget_gate, input_gate, output_gate, candidate = gates.reshape(
            -1, 4, hidden_size
        ).swapaxes(0, 1)
        d_h = d_states[rows] + d_h_next[: len(rows)]
        d_c = d_c_next[: len(rows)] + d_h * output_gate * (1 - cell_tanh * cell_tanh)
        d_gates = np.concatenate(
            [
                d_c * prev_cell,
                d_c * (2 * candidate - 1),
                d_h * cell_tanh,
                2 * d_c * input_gate,
            ],
            1,
        )
        d_x_proj[rows] = d_gates = d_gates * gates * (1 - gates)
        prev_states[rows] = prev_hidden
        d_h_next[: len(rows)], d_c_next[: len(rows)] = (
            d_gates @ recurrent.T,
            d_c * forget_gate,
        )
    return d_x_proj, prev_states.T @ d_x_proj


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize a dense layer, one LSTM per direction, and an output layer over all three."""

    def random_weights(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape) / np.sqrt(shape[0])

    weights = {
        "dense": random_weights(input_size, hidden_size),
        "dense_bias": np.zeros(hidden_size),
    }
    for direction in _DIRECTIONS:
        weights[direction] = random_weights(hidden_size, 4 * hidden_size)
        weights[f"{direction}_recurrent"] = random_weights(hidden_size, 4 * hidden_size)
        # Set the forget gate bias to 1 so that cells initially tend to retain their state.
        weights[f"{direction}_bias"] = np.repeat([1.0, 0.0, 0.0, 0.0], hidden_size)
    weights |= {"output": random_weights(3 * hidden_size), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _encode_context(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, caches: dict[str, list]
) -> np.ndarray:
    layers = [np.tanh(inputs @ weights["dense"] + weights["dense_bias"])]
    for direction in _DIRECTIONS:
        x_proj = layers[0] @ weights[direction] + weights[f"{direction}_bias"]
        layers.append(
            _read(
                x_proj,
                weights[f"{direction}_recurrent"],
                _steps(lengths, direction),
                caches.get(direction),
            )
        )
    return np.hstack(layers)


def predict_log_odds(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the positive-class log odds for each item, conditioned on its full sequence."""
    return (
        _encode_context(weights, inputs, lengths, {}) @ weights["output"]
        + weights["output_bias"]
    )


def compute_gradients(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss for a batch."""
    caches: dict[str, list] = {direction: [] for direction in _DIRECTIONS}
    context = _encode_context(weights, inputs, lengths, caches)
    d_logits = (
        _sigmoid(context @ weights["output"] + weights["output_bias"]) - labels
    ) / len(labels)
    grads = {"output": d_logits @ context, "output_bias": d_logits.sum(keepdims=True)}
    dense = np.hsplit(context, 3)[0]
    d_dense, *d_states = np.hsplit(np.outer(d_logits, weights["output"]), 3)
    for direction, d_state in zip(_DIRECTIONS, d_states):
        d_x_proj, grads[f"{direction}_recurrent"] = _backprop_through_time(
            d_state, weights[f"{direction}_recurrent"], caches[direction]
        )
        grads[direction], grads[f"{direction}_bias"] = dense.T @ d_x_proj, d_x_proj.sum(
            axis=0
        )
        d_dense = d_dense + d_x_proj @ weights[direction].T
    d_dense *= 1 - dense * dense
    return grads | {"dense": inputs.T @ d_dense, "dense_bias": d_dense.sum(axis=0)}


def train(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    hidden_size: int,
    num_steps: int,
    seed: int,
    batch_size: int = 32,
) -> Weights:
    """Train on (inputs, labels) sequences with AdamW, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(sequences[0][0].shape[1], hidden_size, rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        inputs, labels = zip(
            *(sequences[i] for i in rng.integers(len(sequences), size=batch_size))
        )
        lengths = np.array(list(map(len, labels)))
        learning_rate = 0.03 * (1 - (step - 1) / num_steps)
        for name, grad in compute_gradients(
            weights, np.vstack(inputs), lengths, np.concatenate(labels)
        ).items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (grad * grad - exp_avg_sq[name])
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6)
            )
            weights[name] -= learning_rate * (update + 0.02 * weights[name])
    return weights
