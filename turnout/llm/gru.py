"""A bidirectional gated recurrent unit (GRU) network that labels every byte in a window.

The cell follows Cho et al., "Learning phrase representations using RNN encoder-decoder" (2014),
with the softsign activation x / (1 + |x|), which costs a quarter as much as tanh. The architecture
follows Kocmi and Bojar, "LanideNN" (2017). Token ID arrays have shape (position, window).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The token ID after the 256 byte values. It pads the last window of a text and is never labelled.
PADDING_ID = 256
FORWARD = slice(None)
BACKWARD = slice(None, None, -1)


class Network(NamedTuple):
    """Network weights. The first axis is the direction; gate order is reset, update, candidate."""

    embedding: np.ndarray  # direction, gate, token, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    readout: np.ndarray  # direction, label, unit

    @classmethod
    def untrained(
        cls, num_labels: int, units: int, rng: np.random.Generator
    ) -> "Network":
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, (2, *shape)).astype(np.float32)

        return cls(
            init_weights(0.1, 3, PADDING_ID + 1, units),
            init_weights(units**-0.5, 3, units, units),
            init_weights(units**-0.5, num_labels, units),
        )


class _StepCache(NamedTuple):
    """Forward-pass activations for one time step in one direction."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def predict_label_probabilities(network: Network, token_ids: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape (position, label, window). Padded positions are 0."""
    return _apply_output_layer(
        network,
        token_ids,
        [_run_direction(network, token_ids, direction) for direction in (0, 1)],
    )


def compute_gradients(
    network: Network, token_ids: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy using backpropagation through time."""
    caches = [
        list(_run_direction(network, token_ids, direction)) for direction in (0, 1)
    ]
    valid_mask = token_ids != PADDING_ID
    grad_logits = _apply_output_layer(network, token_ids, caches)
    grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
    grad_logits /= valid_mask.sum()

    grads = Network(*map(np.zeros_like, network))
    for direction, order in enumerate((FORWARD, BACKWARD)):
        cache = _StepCache(*map(np.stack, zip(*caches[direction])))
        grad_output = grad_logits[order].mT @ network.readout[direction]
        grad_input, grad_hidden_proj = _backpropagate(
            cache, grad_output, network.recurrent[direction]
        )
        grads.readout[direction] = (grad_logits[order] @ cache.state).sum(axis=0)
        grads.recurrent[direction] = (cache.before.mT[:, None] @ grad_hidden_proj).sum(
            axis=0
        )
        unique_ids, inverse = np.unique(token_ids[order].ravel(), return_inverse=True)
        one_hot = np.eye(len(unique_ids), dtype=grad_logits.dtype)[inverse]
        grads.embedding[direction][:, unique_ids] = one_hot.T @ np.concatenate(
            grad_input, axis=1
        )
    return grads


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> Network:
    """Run `steps` Adam updates on (token_ids, labels) batches, decaying the learning rate to 0."""
    network = Network(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in zip(range(1, steps + 1), batches):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = compute_gradients(network, *batch)
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _activate_in_place(values: np.ndarray, scratch: np.ndarray) -> None:
    np.abs(values, out=scratch)
    scratch += 1
    values /= scratch


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from the output of `_activate_in_place`."""
    return (1 - np.abs(activations)) ** 2


def _run_direction(
    network: Network, token_ids: np.ndarray, direction: int
) -> Iterator[_StepCache]:
    embedding = network.embedding[direction]
    recurrent = network.recurrent[direction]
    state = np.zeros((token_ids.shape[1], embedding.shape[-1]), embedding.dtype)
    for current_ids in token_ids[BACKWARD if direction else FORWARD]:
        # In-place operations keep each step's working set in the CPU cache.
        hidden_proj = state @ recurrent
        inputs = embedding.take(current_ids, axis=1, mode="clip")
        gates = inputs[:2]
        candidate = inputs[2]
        scratch = hidden_proj[:2]
        gates += hidden_proj[:2]
        _activate_in_place(gates, scratch)
        gates += 1
        gates *= 0.5
        candidate += np.multiply(gates[0], hidden_proj[2], out=scratch[0])
        _activate_in_place(candidate, scratch[0])
        prev_state = state
        state = np.subtract(candidate, state, out=scratch[0])
        state *= gates[1]
        state += prev_state
        yield _StepCache(prev_state, gates, hidden_proj[2], candidate, state)


def _apply_output_layer(
    network: Network, token_ids: np.ndarray, caches: list
) -> np.ndarray:
    seq_len, batch_size = token_ids.shape
    logits = np.zeros(
        (seq_len, network.readout.shape[1], batch_size), network.readout.dtype
    )
    for readout, steps, order in zip(network.readout, caches, (FORWARD, BACKWARD)):
        for step_logits, step in zip(logits[order], steps):
            step_logits += readout @ step.state.T
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= (token_ids != PADDING_ID)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs


def _backpropagate(
    cache: _StepCache, grad_output: np.ndarray, recurrent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients for the embedded input and hidden-state projection at each time step."""
    reset = cache.gates[:, 0]
    update = cache.gates[:, 1]
    gate_derivatives = 0.5 * _activation_derivative(2 * cache.gates - 1)
    grad_candidate = update * _activation_derivative(cache.candidate)
    grad_reset = grad_candidate * cache.recalled * gate_derivatives[:, 0]
    grad_update = (cache.candidate - cache.before) * gate_derivatives[:, 1]
    grad_input = np.stack([grad_reset, grad_update, grad_candidate], axis=1)
    grad_hidden_proj = np.stack(
        [grad_reset, grad_update, grad_candidate * reset], axis=1
    )

    grad_next = 0
    for t in reversed(range(len(grad_output))):
        grad_state = grad_output[t] + grad_next
        grad_input[t] *= grad_state
        grad_hidden_proj[t] *= grad_state
        grad_next = grad_state * (1 - update[t]) + (
            grad_hidden_proj[t] @ recurrent.mT
        ).sum(axis=0)
    return grad_input, grad_hidden_proj
