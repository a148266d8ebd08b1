"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Arrays are laid out as (step, feature, window), so that every gate is a contiguous block of memory.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


class ForwardPass(NamedTuple):
    """Per-window logits and the cached activations required by ``compute_gradients``."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: dict[str, list]
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize weights from a normal distribution scaled by fan-in, with zero biases."""
    shapes = {
        "key": (n_hidden, 2 * n_hidden),
        "query": (n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {"bias": np.zeros(1, np.float32)}
    for direction in _DIRECTIONS:
        shapes |= {
            f"{direction}_input": (3 * n_hidden, n_inputs),
            f"{direction}_state": (3 * n_hidden, n_hidden),
        }
        weights[f"{direction}_bias"] = np.zeros((3 * n_hidden, 1), np.float32)
    for name, shape in shapes.items():
        weights[name] = rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def run(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, remember: bool = False
) -> ForwardPass:
    """Run the bidirectional forward pass and pool the first ``lengths`` hidden states of each window.

    Every length must be at least 1. Set ``remember`` to cache the activations required by ``compute_gradients``.
    """
    n_steps, _, n_windows = inputs.shape
    n_hidden = len(weights["query"])
    states = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
    steps = {direction: [] for direction in _DIRECTIONS}
    for (direction, order), direction_states in zip(
        _DIRECTIONS.items(), np.split(states, 2, axis=1)
    ):
        state = np.zeros((n_hidden, n_windows), inputs.dtype)
        for step in range(n_steps)[order]:
            input_proj = (
                weights[f"{direction}_input"] @ inputs[step]
                + weights[f"{direction}_bias"]
            )
            state_proj = weights[f"{direction}_state"] @ state
            gates = sigmoid(input_proj[:-n_hidden] + state_proj[:-n_hidden])
            update, reset = gates[:n_hidden], gates[n_hidden:]
            candidate = np.tanh(input_proj[-n_hidden:] + reset * state_proj[-n_hidden:])
            if remember:
                steps[direction].append(
                    (step, state, update, reset, candidate, state_proj[-n_hidden:])
                )
            state = direction_states[step] = candidate + update * (state - candidate)

    keys = np.tanh(weights["key"] @ states)
    scores = np.where(
        np.arange(n_steps)[:, None] < lengths, weights["query"] @ keys, -np.inf
    )
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ states)).sum(axis=0) + weights["bias"]
    return ForwardPass(logits, inputs, steps, states, keys, attention)


def compute_gradients(
    weights: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and inputs."""
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (
        weights["output"] @ cache.states - (cache.logits - weights["bias"])
    )
    d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - cache.keys**2)
    d_states = (
        weights["output"][:, None] * d_step_logits[:, None] + weights["key"].T @ d_keys
    )
    d_weights = {
        "bias": d_logits.sum(keepdims=True),
        "output": np.einsum("sfw,sw->f", cache.states, d_step_logits),
        "query": np.einsum("sfw,sw->f", cache.keys, d_scores),
        "key": _outer_sum(d_keys, cache.states),
    }
    d_inputs = np.zeros_like(cache.inputs)
    for (direction, order), d_direction_states in zip(
        _DIRECTIONS.items(), np.split(d_states, 2, axis=1)
    ):
        d_state, d_input_projs, d_state_projs = 0, [], []
        for (
            step,
            prev_state,
            update,
            reset,
            candidate,
            candidate_state_proj,
        ) in reversed(cache.steps[direction]):
            d_state = d_state + d_direction_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
            d_input_projs.append(np.concatenate([d_update, d_reset, d_candidate]))
            d_state_projs.append(
                np.concatenate([d_update, d_reset, d_candidate * reset])
            )
            d_state = (
                d_state * update + weights[f"{direction}_state"].T @ d_state_projs[-1]
            )
        d_input_proj = np.array(d_input_projs[::-1])[order]
        prev_states = np.array(
            [prev_state for _, prev_state, *_ in cache.steps[direction]]
        )
        d_weights[f"{direction}_input"] = _outer_sum(d_input_proj, cache.inputs)
        d_weights[f"{direction}_state"] = _outer_sum(
            np.array(d_state_projs[::-1]), prev_states
        )
        d_weights[f"{direction}_bias"] = d_input_proj.sum(axis=(0, 2))[:, None]
        d_inputs += weights[f"{direction}_input"].T @ d_input_proj
    return d_weights, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.n_steps = weights, 0
        self.mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self.square = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, d_weights: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self.n_steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        )
        for name, gradient in d_weights.items():
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.01 * (gradient**2 - self.square[name])
            self.weights[name] -= (
                step_size * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)
            )


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
