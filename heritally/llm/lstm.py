"""A NumPy bidirectional LSTM for binary sequence labeling, with training and inference.

Variable-length sequences are concatenated into one matrix and processed together in descending order of
length, so no padding is needed and each timestep is a single matrix multiplication.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from heritally.llm.arrays import lengths_to_offsets

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")


class Batch(NamedTuple):
    """Concatenated ``inputs`` and binary ``labels`` for a batch of sequences with the given ``lengths``."""

    inputs: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the dense layer, both LSTM directions and the output layer. Each matrix's last row is its bias."""
    shapes = {
        "dense": (input_size + 1, hidden_size),
        "output": (3 * hidden_size + 1, 1),
    }
    shapes |= dict.fromkeys(_DIRECTIONS, (2 * hidden_size + 1, 4 * hidden_size))
    return {
        name: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def predict(weights: Weights, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one logit per input row."""
    dense = np.tanh(_affine(inputs, weights["dense"]))
    states = [
        _forward_pass(weights[name], dense, steps)
        for name, steps in zip(_DIRECTIONS, _timestep_indices(lengths), strict=True)
    ]
    return _affine(np.hstack((dense, *states)), weights["output"])[:, 0]


def compute_gradients(weights: Weights, batch: Batch) -> Weights:
    """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
    dense = np.tanh(_affine(batch.inputs, weights["dense"]))
    tapes = {name: [] for name in _DIRECTIONS}
    passes = zip(_DIRECTIONS, _timestep_indices(batch.lengths), strict=True)
    features = np.hstack(
        (
            dense,
            *(
                _forward_pass(weights[name], dense, steps, tapes[name])
                for name, steps in passes
            ),
        )
    )
    d_logits = (
        _sigmoid(_affine(features, weights["output"])) - batch.labels[:, None]
    ) / len(features)

    gradients = {"output": _affine_gradient(features, d_logits)}
    d_dense, *d_states = np.hsplit(d_logits @ weights["output"][:-1].T, 3)
    for name, d_state in zip(_DIRECTIONS, d_states, strict=True):
        gradients[name], d_inputs = _backward_pass(weights[name], tapes[name], d_state)
        d_dense = d_dense + d_inputs
    return gradients | {
        "dense": _affine_gradient(batch.inputs, d_dense * (1 - dense**2))
    }


def train(
    weights: Weights,
    batches: Iterable[Batch],
    steps: int,
    lr: float = 0.01,
    decay: float = 0.1,
) -> Weights:
    """Train with AdamW, decaying the learning rate linearly to zero over ``steps`` batches."""
    weights = {name: values.copy() for name, values in weights.items()}
    moment1, moment2 = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step, batch in zip(range(1, steps + 1), batches, strict=False):
        for name, gradient in compute_gradients(weights, batch).items():
            moment1[name] += 0.1 * (gradient - moment1[name])
            moment2[name] += 0.01 * (gradient**2 - moment2[name])
            update = (
                moment1[name]
                / (1 - 0.9**step)
                / (np.sqrt(moment2[name] / (1 - 0.99**step)) + 1e-6)
            )
            weights[name] -= (
                lr * (1 - (step - 1) / steps) * (update + decay * weights[name])
            )
    return weights


def _timestep_indices(lengths: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return each direction's row indices per timestep. A step's sequences are a prefix of the previous step's."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    lengths = lengths[longest_first]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
    ends = starts + lengths - 1
    return [starts[:n] + step for step, n in enumerate(n_active)], [
        ends[:n] - step for step, n in enumerate(n_active)
    ]


def _forward_pass(
    weights: np.ndarray,
    inputs: np.ndarray,
    steps: list[np.ndarray],
    tape: list | None = None,
) -> np.ndarray:
    size = inputs.shape[1]
    states = np.zeros_like(inputs)
    state = cell = np.zeros_like(inputs[: len(steps[0]) if steps else 0])
    for rows in steps:
        step_input = np.concatenate((inputs[rows], state[: len(rows)]), axis=1)
        prev_cell = cell[: len(rows)]
        preact = _affine(step_input, weights)
        gates = _sigmoid(preact[:, size:])
        candidate = np.tanh(preact[:, :size])
        cell = gates[:, :size] * candidate + gates[:, size : 2 * size] * prev_cell
        cell_tanh = np.tanh(cell)
        states[rows] = state = gates[:, 2 * size :] * cell_tanh
        if tape is not None:
            tape.append((rows, step_input, prev_cell, gates, candidate, cell_tanh))
    return states


def _backward_pass(
    weights: np.ndarray, tape: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight and input gradients for one direction, given its hidden state gradients."""
    n_rows, size = d_states.shape
    step_inputs = np.zeros((n_rows, 2 * size), d_states.dtype)
    d_preacts = np.zeros((n_rows, 4 * size), d_states.dtype)
    d_state_next = np.zeros_like(d_states)
    d_cell_next = np.zeros_like(d_states)
    for rows, step_input, prev_cell, gates, candidate, cell_tanh in reversed(tape):
        d_state = d_states[rows] + d_state_next[: len(rows)]
        d_cell = (
            d_state * gates[:, 2 * size :] * (1 - cell_tanh**2)
            + d_cell_next[: len(rows)]
        )
        d_gates = np.concatenate(
            (d_cell * candidate, d_cell * prev_cell, d_state * cell_tanh), axis=1
        )
        d_preact = np.concatenate(
            (
                d_cell * gates[:, :size] * (1 - candidate**2),
                d_gates * gates * (1 - gates),
            ),
            axis=1,
        )
        step_inputs[rows], d_preacts[rows] = step_input, d_preact
        d_state_next[: len(rows)] = d_preact @ weights[size:-1].T
        d_cell_next[: len(rows)] = d_cell * gates[:, size : 2 * size]
    return _affine_gradient(step_inputs, d_preacts), d_preacts @ weights[:size].T


def _affine(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _affine_gradient(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    return np.vstack((inputs.T @ d_outputs, d_outputs.sum(axis=0)))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
