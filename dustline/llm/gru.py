"""A NumPy implementation of a bidirectional GRU that labels every byte of a window.

Arrays are time-major and stack the forward and backward directions: a batch of windows has shape
(time, batch), and a hidden state has shape (direction, batch, hidden).
"""

from typing import NamedTuple

import numpy as np

# The padding symbol. It forces the update gate to zero, leaving the hidden state unchanged.
PAD = 256
_UPDATE, _RESET, _CANDIDATE = range(3)


class Network(NamedTuple):
    """The GRU weights, or their gradients, which have the same shapes."""

    inputs: np.ndarray  # gate, direction, symbol, hidden
    recurrent: np.ndarray  # gate, direction, hidden, hidden
    outputs: np.ndarray  # direction, label, hidden
    bias: np.ndarray  # label, 1


def init_network(
    num_labels: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    """Initialize a network with small random weights."""

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    inputs = init_weights(0.3, 3, 2, PAD + 1, hidden_size)
    inputs[_UPDATE, :, PAD] = -1e4
    recurrent = init_weights(hidden_size**-0.5, 3, 2, hidden_size, hidden_size)
    return Network(
        inputs,
        recurrent,
        init_weights(0.1, 2, num_labels, hidden_size),
        init_weights(0, num_labels, 1),
    )


def label_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape (time, label, batch). Padded positions are zero."""
    states = _start(network, windows)
    logits = np.empty(
        (len(windows), 2, len(network.bias), windows.shape[1]), states.dtype
    )
    for step, indices in enumerate(_bidirectional_indices(windows)):
        states = _gru_step(network, indices, states)[0]
        np.matmul(network.outputs, states.mT, out=logits[step])
    return _softmax(network, logits, windows)


def loss_and_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Compute the mean per-byte cross-entropy and its gradient by backpropagation through time."""
    indices = _bidirectional_indices(windows)
    states = [_start(network, windows)]
    gates = []
    reset_terms = []
    for row in indices:
        for history, value in zip(
            (states, gates, reset_terms), _gru_step(network, row, states[-1])
        ):
            history.append(value)
    states = np.stack(states)
    grad_logits = _softmax(network, network.outputs @ states[1:].mT, windows)
    mask = windows != PAD
    batch_indices = np.arange(len(labels))
    loss = -np.log(grad_logits[:, labels, batch_indices][mask] + 1e-30).mean()
    grad_logits[:, labels, batch_indices] -= mask
    grad_logits /= int(mask.sum())
    grad_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)

    grad_from_outputs = grad_logits.mT @ network.outputs
    recurrent_t = np.ascontiguousarray(network.recurrent.mT)
    grad_gates = np.empty((len(indices), *gates[0].shape), states.dtype)
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_from_next = 0
    for step in reversed(range(len(indices))):
        (update, reset, candidate), prev_state, grad_step = (
            gates[step],
            states[step],
            grad_gates[step],
        )
        grad_state = grad_from_outputs[step] + grad_from_next
        grad_candidate = grad_state * update
        grad_step[_CANDIDATE] = grad_candidate * (1 - candidate * candidate)
        grad_step[_UPDATE] = grad_candidate * (candidate - prev_state) * (1 - update)
        grad_step[_RESET] = grad_step[_CANDIDATE] * reset_terms[step] * (1 - reset)
        grad_hidden_proj = grad_step.copy()
        grad_hidden_proj[_CANDIDATE] *= reset
        grad_recurrent += prev_state.mT @ grad_hidden_proj
        grad_from_next = (
            grad_state - grad_candidate + (grad_hidden_proj @ recurrent_t).sum(axis=0)
        )

    unit_grads = grad_gates.transpose(1, 4, 0, 2, 3).reshape(-1, indices.size)
    sums = np.stack(
        [np.bincount(indices.ravel(), grad, 2 * (PAD + 1)) for grad in unit_grads]
    )
    grad_inputs = (
        sums.reshape(3, -1, 2, PAD + 1).transpose(0, 2, 3, 1).astype(states.dtype)
    )
    grad_outputs = (grad_logits @ states[1:]).sum(axis=0)
    grad_bias = grad_logits[:, 0].sum(axis=(0, 2))[:, None]
    return float(loss), Network(grad_inputs, grad_recurrent, grad_outputs, grad_bias)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    batch: int = 64,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Network:
    """Train a network with Adam and class-balanced sampling. Labels must be numbered from 0."""
    rng = np.random.default_rng(seed)
    counts = np.bincount(labels)
    network = init_network(len(counts), hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batches = rng.choice(
        len(labels), (steps, batch), p=1 / (counts[labels] * len(counts))
    )
    for step, batch_indices in enumerate(batches, start=1):
        _, gradients = loss_and_gradient(
            network, windows[:, batch_indices], labels[batch_indices]
        )
        norm = max(1.0, float(np.sqrt(sum((grad * grad).sum() for grad in gradients))))
        step_size = learning_rate * min(1, 2 * (1 - step / (steps + 1)))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * ((grad / norm) ** 2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row indices into the input weights for each time step and direction."""
    return np.stack([windows, windows[::-1] + (PAD + 1)], axis=1, dtype=np.intp)


def _start(network: Network, windows: np.ndarray) -> np.ndarray:
    return np.zeros(
        (2, windows.shape[1], network.inputs.shape[-1]), network.inputs.dtype
    )


def _gru_step(
    network: Network, indices: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the next states, the three gates and the candidate's reset-gated recurrent term."""
    gates = network.inputs.reshape(3, 2 * (PAD + 1), -1).take(
        indices, axis=1, mode="clip"
    )
    hidden_proj = states @ network.recurrent
    # Compute the sigmoid via tanh, which cannot overflow.
    sigmoid_gates = gates[:_CANDIDATE]
    sigmoid_gates += hidden_proj[:_CANDIDATE]
    sigmoid_gates *= 0.5
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates += 1
    sigmoid_gates *= 0.5
    candidate = gates[_CANDIDATE]
    reset_term = hidden_proj[_CANDIDATE]
    reset_term *= gates[_RESET]
    candidate += reset_term
    np.tanh(candidate, out=candidate)
    next_states = candidate - states
    next_states *= gates[_UPDATE]
    next_states += states
    return next_states, gates, reset_term


def _softmax(network: Network, logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    probs = logits[:, 0] + logits[::-1, 1] + network.bias
    probs -= probs.max(axis=1, keepdims=True)
    np.exp(probs, out=probs)
    probs *= (windows != PAD)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs
