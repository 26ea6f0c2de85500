"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014). With ``x`` the
three input embeddings of a byte and ``h`` the previous hidden state, each step computes::

    update, reset = sigmoid(x[:2] + h U[:2])
    candidate = tanh(x[2] + reset * h U[2])
    h = update * h + (1 - update) * candidate

Windows are batched as the columns of a (step, window) array, so each step is vectorized over them.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Padding token for short windows. Its embeddings are zero, so a zero hidden state stays zero.
PAD = 256
_DIRECTIONS = (slice(None), slice(None, None, -1))
_MAX_GRADIENT_NORM = 1.0
# Adam's decay rates (beta1, beta2) and the epsilon that prevents division by zero.
_MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.99, 1e-8


class BidirectionalGru(NamedTuple):
    """Model weights. The first axis of every array except ``bias`` is the direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> BidirectionalGru:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, hidden_size**-0.5, shape).astype(np.float32)

        inputs = init_weights(2, 3, PAD + 1, hidden_size)
        inputs[:, :, PAD] = 0
        bias = np.zeros((n_classes, 1), np.float32)
        return cls(
            inputs,
            init_weights(2, 3, hidden_size, hidden_size),
            init_weights(2, n_classes, hidden_size),
            bias,
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return a (class, step, window) array of probabilities, zero at padded positions."""
        return self._classify(
            windows, [self._states(direction, windows) for direction in (0, 1)]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> BidirectionalGru:
        """Return gradients of the mean per-byte cross-entropy loss, given one label per window."""
        tapes = ([], [])
        states = [
            self._states(direction, windows, tapes[direction]) for direction in (0, 1)
        ]
        d_logits = self._classify(windows, states)
        d_logits[labels, :, np.arange(len(labels))] -= (windows != PAD).T
        d_logits = d_logits.reshape(len(d_logits), -1) / int((windows != PAD).sum())

        grads = BidirectionalGru(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=1)
        for direction, state in enumerate(states):
            grads.outputs[direction] = d_logits @ state.reshape(windows.size, -1)
            d_states = (d_logits.T @ self.outputs[direction]).reshape(state.shape)
            self._through_time(direction, windows, tapes[direction], d_states, grads)
        return grads

    def _states(
        self, direction: int, windows: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return one direction's (step, window, unit) states; ``tape`` records the activations."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        step_order = _DIRECTIONS[direction]
        states = np.empty((*windows.shape, inputs.shape[-1]), inputs.dtype)
        prev_state = np.zeros_like(states[0])
        for tokens, state in zip(windows[step_order], states[step_order]):
            input_proj = inputs.take(tokens, axis=1)
            hidden_proj = prev_state @ recurrent
            update, reset = (
                np.tanh((input_proj[:2] + hidden_proj[:2]) * 0.5) * 0.5 + 0.5
            )
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            np.add(candidate, update * (prev_state - candidate), out=state)
            if tape is not None:
                tape.append((prev_state, update, reset, candidate, hidden_proj[2]))
            prev_state = state
        return states

    def _classify(self, windows: np.ndarray, states: list[np.ndarray]) -> np.ndarray:
        forward, backward = (state.reshape(windows.size, -1).T for state in states)
        scores = self.outputs[0] @ forward
        scores += self.outputs[1] @ backward
        scores += self.bias
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (windows.ravel() != PAD) / scores.sum(axis=0)
        return scores.reshape(-1, *windows.shape)

    def _through_time(
        self,
        direction: int,
        windows: np.ndarray,
        tape: list,
        d_states: np.ndarray,
        grads: BidirectionalGru,
    ) -> None:
        """Backpropagate through time for one direction and add its gradients to ``grads``."""
        windows = windows[_DIRECTIONS[direction]]
        d_states = d_states[_DIRECTIONS[direction]]
        d_inputs = np.empty((3, *d_states.shape), d_states.dtype)
        d_next = 0
        for step in reversed(range(len(tape))):
            prev_state, update, reset, candidate, hidden_proj = tape[step]
            d_state = d_states[step] + d_next
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_inputs[0, step] = (
                d_state * (prev_state - candidate) * update * (1 - update)
            )
            d_inputs[1, step] = d_candidate * hidden_proj * reset * (1 - reset)
            d_inputs[2, step] = d_candidate
            d_hidden_proj = d_inputs[:, step].copy()
            d_hidden_proj[2] *= reset
            grads.recurrent[direction] += prev_state.T @ d_hidden_proj
            d_next = d_state * update + (
                d_hidden_proj @ self.recurrent[direction].swapaxes(1, 2)
            ).sum(axis=0)

        tokens = windows.ravel()
        for gate, unit in np.ndindex(3, d_states.shape[-1]):
            token_grads = np.bincount(
                tokens, d_inputs[gate, :, :, unit].ravel(), PAD + 1
            )
            grads.inputs[direction, gate, :PAD, unit] = token_grads[:PAD]


def train(
    model: BidirectionalGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train the model in place, with one Adam step and learning rate per (windows, labels) batch."""
    first_moments, second_moments = (
        BidirectionalGru(*map(np.zeros_like, model)) for _ in range(2)
    )
    for step, (learning_rate, batch) in enumerate(zip(learning_rates, batches), 1):
        grads = model.gradients(*batch)
        grad_norm = sum(float(np.square(grad).sum()) for grad in grads) ** 0.5
        for weights, grad, m, v in zip(model, grads, first_moments, second_moments):
            grad /= max(1.0, grad_norm / _MAX_GRADIENT_NORM)
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SMOOTHING) * (grad**2 - v)
            denominator = np.sqrt(v / (1 - _SMOOTHING**step)) + _EPSILON
            weights -= learning_rate / (1 - _MOMENTUM**step) * m / denominator
