"""A bidirectional GRU (Cho et al., 2014) that labels every byte in a window of text.

A batch of windows is an array of symbols with shape (position, window), padded at the end.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol, after the 256 byte values. Its input weights stay zero, so padding preserves a zero state.
PAD = 256
# Slices of the position axis for the forward and backward directions.
DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """Model weights. The first axis is the direction; the three gates are update, reset and candidate."""

    inputs: np.ndarray  # direction, gate, symbol, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    output: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1

    @classmethod
    def random(cls, units: int, num_labels: int, rng: np.random.Generator) -> "Network":
        """Create a randomly initialized network."""

        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.3, 2, 3, PAD + 1, units)
        # Initialize update gates between 0.5 and nearly 0, so that units retain state over different timescales.
        inputs[:, 0] -= np.linspace(0, 1.5, units, dtype=np.float32)
        inputs[:, :, PAD] = 0
        recurrent = sample_normal(units**-0.5, 2, 3, units, units)
        output = sample_normal(units**-0.5, 2, num_labels, units)
        return cls(inputs, recurrent, output, np.zeros((num_labels, 1), np.float32))


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def predict_position_probabilities(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape (position, label, window). Padded positions are zero."""
    return _compute_probabilities(
        network,
        symbols,
        [_forward_pass(network, dir_idx, symbols) for dir_idx in range(2)],
    )


def compute_gradient(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean per-position cross-entropy by backpropagation through time."""
    passes = [list(_forward_pass(network, dir_idx, symbols)) for dir_idx in range(2)]
    is_text = symbols != PAD
    d_logits = _compute_probabilities(network, symbols, passes)
    d_logits[:, labels, np.arange(len(labels))] -= is_text
    d_logits /= is_text.sum()
    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
    for dir_idx, direction in enumerate(DIRECTIONS):
        cache = _StepCache(*map(np.stack, zip(*passes[dir_idx])))
        grads.output[dir_idx] = (d_logits[direction] @ cache.after).sum(axis=0)
        d_output = d_logits[direction].transpose(0, 2, 1) @ network.output[dir_idx]
        d_inputs, d_recurrent = _backpropagate_through_time(
            network.recurrent[dir_idx], cache, d_output
        )
        grads.recurrent[dir_idx] = (
            cache.before.transpose(0, 2, 1)[:, None] @ d_recurrent
        ).sum(axis=0)
        np.add.at(
            grads.inputs[dir_idx].swapaxes(0, 1),
            symbols[direction],
            d_inputs.swapaxes(1, 2),
        )
    grads.inputs[:, :, PAD] = 0
    return grads


def fit(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    lr: float,
) -> None:
    """Train in place on batches of symbols and labels, using Adam with linear learning rate decay to zero."""
    first_moments = Network(*map(np.zeros_like, network))
    second_moments = Network(*map(np.zeros_like, network))
    for step in range(1, num_steps + 1):
        step_size = (
            lr
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network,
            compute_gradient(network, *next(batches)),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _forward_pass(
    network: Network, dir_idx: int, symbols: np.ndarray
) -> Iterator[_StepCache]:
    """Advance all windows together, one position at a time. Arrays are updated in place for cache locality."""
    inputs = network.inputs[dir_idx]
    recurrent = network.recurrent[dir_idx]
    state = np.zeros((symbols.shape[1], recurrent.shape[-1]), recurrent.dtype)
    for step_symbols in symbols[DIRECTIONS[dir_idx]]:
        input_proj = inputs.take(step_symbols, axis=1)
        recurrent_proj = state @ recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += recurrent_proj[:2]
        # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is the fastest form in NumPy.
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * recurrent_proj[2]
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= gates[0]
        next_state += state
        yield _StepCache(state, gates, recurrent_proj[2], candidate, next_state)
        state = next_state


def _compute_probabilities(
    network: Network, symbols: np.ndarray, passes: list
) -> np.ndarray:
    logits = np.tile(network.bias, (len(symbols), 1, symbols.shape[1]))
    for output, direction, steps in zip(network.output, DIRECTIONS, passes):
        for step_logits, step in zip(logits[direction], steps):
            step_logits += output @ step.after.T
    logits -= logits.max(axis=1, keepdims=True)
    probs = np.exp(logits, out=logits)
    probs *= (symbols != PAD)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs


def _backpropagate_through_time(
    recurrent: np.ndarray, cache: _StepCache, d_output: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return loss gradients for the input and recurrent projections, shaped (position, gate, window, unit)."""
    update = cache.gates[:, 0]
    reset = cache.gates[:, 1]
    candidate_deriv = update * (1 - cache.candidate**2)
    update_deriv = (cache.candidate - cache.before) * 2 * update * (1 - update)
    reset_deriv = candidate_deriv * cache.recalled * 2 * reset * (1 - reset)
    d_inputs = np.stack([update_deriv, reset_deriv, candidate_deriv], axis=1)
    d_recurrent = np.stack([update_deriv, reset_deriv, candidate_deriv * reset], axis=1)
    d_next = 0
    recurrent_t = recurrent.transpose(0, 2, 1).copy()
    for position in reversed(range(len(d_output))):
        d_state = d_output[position] + d_next
        d_inputs[position] *= d_state
        d_recurrent[position] *= d_state
        d_next = d_state * (1 - update[position]) + (
            d_recurrent[position] @ recurrent_t
        ).sum(axis=0)
    return d_inputs, d_recurrent
