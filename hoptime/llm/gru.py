"""A bidirectional GRU for per-byte classification, trained by backpropagation through time.

Inputs are symbol matrices of shape (time steps, windows). A symbol is either a byte or `PAD`, which
closes the update gate so that the hidden state passes through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PAD = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_CLOSED_GATE_LOGIT = -1000.0
_TIME_ORDERS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights. The first axis is the direction, except for `bias`.

    Attributes:
        inputs: Input weights per gate, symbol and hidden unit, including the gate bias.
        recurrent: Hidden-to-hidden weight matrix per gate.
        outputs: Output weights per class and hidden unit.
        bias: Output bias per class.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_network(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Network:
    """Initialize small random weights, with update gate biases covering a range of timescales."""
    inputs = rng.normal(0, 0.1, (2, 3, PAD + 1, hidden_size))
    inputs[:, _UPDATE] += np.linspace(-1.5, 0.5, hidden_size)
    inputs[:, _UPDATE, PAD] = _CLOSED_GATE_LOGIT
    recurrent = rng.normal(
        0, 0.3 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
    )
    outputs = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_classes, hidden_size))
    weights = inputs, recurrent, outputs, np.zeros(num_classes)
    return Network(*(array.astype(np.float32) for array in weights))


def predict_proba(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return class probabilities of shape (classes, time steps, windows)."""
    states = [_forward(network, direction, symbols) for direction in range(2)]
    return _softmax(network, states).reshape(-1, *symbols.shape)


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy against each window's label."""
    tapes = [], []
    states = [
        _forward(network, direction, symbols, tapes[direction])
        for direction in range(2)
    ]
    grad_logits = _softmax(network, states)
    grad_logits[np.tile(labels, len(symbols)), np.arange(symbols.size)] -= 1
    is_byte = symbols.ravel() != PAD
    grad_logits *= is_byte / max(is_byte.sum(), 1)

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:] = grad_logits.sum(axis=1)
    for direction, order in enumerate(_TIME_ORDERS):
        grads.outputs[direction] = grad_logits @ states[direction]
        grad_outputs = (grad_logits.T @ network.outputs[direction]).reshape(
            *symbols.shape, -1
        )
        grad_inputs, grads.recurrent[direction] = _backward(
            network.recurrent[direction], tapes[direction], grad_outputs[order]
        )
        for gate, unit in np.ndindex(3, grad_inputs.shape[-1]):
            grad_unit = grad_inputs[gate, order, :, unit].ravel()
            grads.inputs[direction, gate, :, unit] = np.bincount(
                symbols.ravel(), grad_unit, PAD + 1
            )
    return grads


def train(
    network: Network, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]
) -> None:
    """Train the network in place with Adam on batches of (symbols, labels, learning rate)."""
    first_moments, second_moments = (
        [np.zeros_like(array) for array in network] for _ in range(2)
    )
    for step, (symbols, labels, lr) in enumerate(batches, 1):
        grads = compute_gradients(network, symbols, labels)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)


def _forward(
    network: Network, direction: int, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return one direction's hidden state per symbol. `tape` stores activations for `_backward`."""
    inputs = network.inputs[direction]
    recurrent = network.recurrent[direction]
    order = _TIME_ORDERS[direction]
    states = np.empty((*symbols.shape, inputs.shape[-1]), inputs.dtype)
    state = np.zeros_like(states[0])
    for step_symbols, new_state in zip(symbols[order], states[order]):
        activations = inputs.take(step_symbols, axis=1)
        hidden_proj = state @ recurrent
        gates = activations[:_CANDIDATE]
        candidate = activations[_CANDIDATE]
        # Compute the sigmoid in place via tanh, because this loop dominates the runtime.
        gates += hidden_proj[:_CANDIDATE]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        if tape is not None:
            tape.append((state, activations, hidden_proj[_CANDIDATE]))
        np.subtract(candidate, state, out=new_state)
        new_state *= gates[_UPDATE]
        new_state += state
        state = new_state
    return states.reshape(symbols.size, -1)


def _backward(
    recurrent: np.ndarray, tape: list, grad_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time, returning gradients for each step's inputs and `recurrent`."""
    grad_inputs = np.empty((3, *grad_outputs.shape), recurrent.dtype)
    grad_recurrent = np.zeros_like(recurrent)
    grad_state = 0
    for step in reversed(range(len(tape))):
        prev_state, (update, reset, candidate), hidden_proj = tape[step]
        grad_state = grad_state + grad_outputs[step]
        grad_update = grad_state * (candidate - prev_state) * 2 * update * (1 - update)
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_reset = grad_candidate * hidden_proj * 2 * reset * (1 - reset)
        grad_inputs[:, step] = grad_update, grad_reset, grad_candidate
        grad_hidden_proj = np.array([grad_update, grad_reset, grad_candidate * reset])
        grad_recurrent += prev_state.T @ grad_hidden_proj
        grad_state = grad_state * (1 - update) + (grad_hidden_proj @ recurrent.mT).sum(
            axis=0
        )
    return grad_inputs, grad_recurrent


def _softmax(network: Network, states: list[np.ndarray]) -> np.ndarray:
    scores = network.outputs[0] @ states[0].T + network.outputs[1] @ states[1].T
    scores += network.bias[:, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores
