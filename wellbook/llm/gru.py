"""A GRU (Cho et al., 2014) that predicts the next token with a class-factored softmax.

A stream of documents is split into a batch of sequences and processed one window of steps at a
time. The hidden state carries over between windows and is reset only after the end token;
backpropagation through time is truncated at the start of each window.

The last two array axes are (batch, feature). A preceding axis of size three indexes the update
gate, the reset gate and the candidate state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np

from wellbook.llm.adam import Adam, Shapes, named_views, weight_count
from wellbook.llm.class_softmax import END, ClassSoftmax, unigram_bias, unit_count

_PADDING = -1

# Minimum sequence length in windows, so that short streams still produce many updates.
_MIN_WINDOWS = 32


class _ForwardCache(NamedTuple):
    """Values cached by the forward pass over a window for use in the backward pass."""

    restarts: list[list[int]]
    previous: np.ndarray
    gates: np.ndarray
    proposals: np.ndarray


class Gru:
    """A GRU network with its weights stored in one flat vector.

    Args:
        class_edges: Token class boundaries; see ``class_softmax``.
        hidden: Size of the hidden state and of the token embeddings.
        weights: Flat weight vector, used without copying. Defaults to zeros.
    """

    def __init__(
        self, class_edges: Sequence[int], hidden: int, weights: np.ndarray | None = None
    ):
        self.class_edges = list(class_edges)
        self.hidden = hidden
        vocab_size = class_edges[-1]
        num_classes = len(class_edges) - 1
        self._shapes: Shapes = {
            "embedding": (vocab_size, hidden),
            "input": (3, hidden, hidden),
            "recurrent": (3, hidden, hidden),
            "bias": (3, 1, hidden),
            "output": (unit_count(class_edges), hidden),
            "output_bias": (unit_count(class_edges), 1),
        }
        num_weights = weight_count(self._shapes)
        self.weights = np.zeros(num_weights, np.float32) if weights is None else weights
        self._w = named_views(self.weights, self._shapes)
        # The extra last entry makes padding sort after every class.
        class_sizes = [*np.diff(class_edges), 1]
        self._class_of = np.repeat(
            np.arange(num_classes + 1, dtype=np.uint16), class_sizes
        )

    def __reduce__(self):
        return type(self), (self.class_edges, self.hidden, self.weights)

    def with_weights(self, weights: np.ndarray) -> Gru:
        """Return a network of the same shape with a copy of ``weights``."""
        return type(self)(
            self.class_edges, self.hidden, weights.astype(self.weights.dtype)
        )

    def initialize(self, counts: np.ndarray, seed: int) -> None:
        """Initialize random features and unigram output biases. ``counts`` must be positive."""
        rng, w = np.random.default_rng(seed), self._w
        for matrix in (w.embedding, w.input, w.recurrent):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        # Spread the update gate biases so that the state has both short- and long-term memory.
        w.bias[0] = np.linspace(-2, 4, self.hidden)
        w.output_bias[:, 0] = unigram_bias(self.class_edges, counts)

    def train(
        self, stream: np.ndarray, optimizer: Adam, window: int, batch_size: int
    ) -> None:
        """Train for one epoch, updating after every window. ``stream`` must end with ``END``."""
        batch_size = min(batch_size, len(stream) // (_MIN_WINDOWS * window) + 1)
        boundaries = np.linspace(0, len(stream), batch_size + 1).astype(np.int64)
        state = np.zeros((batch_size, self.hidden), self.weights.dtype)
        for _, inputs, targets in _iter_windows(stream, boundaries, lambda _: window):
            gradient, state = self.gradient(inputs, targets, state[: inputs.shape[1]])
            optimizer.step(gradient / (batch_size * window))

    def log_probabilities(
        self, stream: np.ndarray, window: int, batch_size: int
    ) -> np.ndarray:
        """Return each token's natural log-probability given all earlier tokens in its document."""
        doc_starts = np.append(0, np.flatnonzero(stream == END) + 1)
        boundaries = np.unique(
            doc_starts[
                np.searchsorted(doc_starts, np.linspace(0, len(stream), batch_size + 1))
            ]
        )
        state = np.zeros((len(boundaries) - 1, self.hidden), self.weights.dtype)
        log_probs = np.empty(len(stream), self.weights.dtype)
        # No gradients are needed, so windows can grow as sequences end, keeping token counts even.
        windows = _iter_windows(
            stream, boundaries, lambda num_active: window * batch_size // num_active
        )
        for positions, inputs, targets in windows:
            states, _ = self._unroll(inputs, state[: inputs.shape[1]])
            order, predictions = self._predict(states, targets)
            log_probs[positions.take(order)] = predictions.log_probabilities()
            state = states[-1]
        return log_probs

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's summed negative log-likelihood and the final state."""
        flat_grads = np.zeros_like(self.weights)
        grads = named_views(flat_grads, self._shapes)
        states, cache = self._unroll(inputs, state)
        order, predictions = self._predict(states, targets)
        d_features = predictions.backpropagate(grads.output, grads.output_bias)
        inverse_order = np.zeros(targets.size, np.intp)
        inverse_order[order] = np.arange(len(order))
        d_states = d_features.take(inverse_order.reshape(targets.shape), axis=0)
        d_states[np.nonzero(targets == _PADDING)] = 0
        self._backpropagate(inputs, cache, d_states, grads)
        return flat_grads, states[-1]

    def _unroll(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, _ForwardCache]:
        """Run the forward pass over a window; return the state after each step and the cache."""
        w, half = self._w, np.array(0.5, state.dtype)
        # sigmoid(x) = (1 + tanh(x / 2)) / 2; the inner division by 2 is applied once, up front.
        gate_scale = np.array([0.5, 0.5, 1], state.dtype)[:, None, None]
        recurrent = gate_scale * w.recurrent
        token_projections = gate_scale * (w.embedding @ w.input + w.bias)
        gates = np.empty((len(inputs), 3, *state.shape), state.dtype)
        prev_states, candidates, states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        state_resets = [[] for _ in range(len(inputs))]
        for step, seq_index in np.argwhere(inputs == END).tolist():
            state_resets[step].append(seq_index)
        for step in range(len(inputs)):
            prev_state = prev_states[step]
            candidate = candidates[step]
            prev_state[...] = state
            for seq_index in state_resets[step]:
                prev_state[seq_index] = 0
            # `gate[2]` is the candidate's recurrent term, which the reset gate scales.
            gate = np.matmul(prev_state, recurrent, out=gates[step])
            sigmoid_gates = gate[:2]
            input_projection = token_projections.take(inputs[step], axis=1)
            sigmoid_gates += input_projection[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= half
            sigmoid_gates += half
            np.multiply(gate[1], gate[2], out=candidate)
            candidate += input_projection[2]
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=states[step])
            state *= gate[0]
            state += candidate
        return states, _ForwardCache(state_resets, prev_states, gates, candidates)

    def _backpropagate(
        self,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_states: np.ndarray,
        grads: SimpleNamespace,
    ) -> None:
        """Backpropagate ``d_states``, writing recurrent-layer and embedding gradients to ``grads``."""
        w = self._w
        d_projections = np.empty((3, *d_states.shape), d_states.dtype)
        d_gate = np.empty_like(cache.gates[0])
        for step in reversed(range(len(inputs))):
            update, reset, recurrent_term = cache.gates[step]
            prev_state = cache.previous[step]
            candidate = cache.proposals[step]
            d_state = d_states[step]
            d_prev_state = d_state * update
            d_state -= d_prev_state
            d_candidate = np.multiply(
                d_state, 1 - candidate * candidate, out=d_projections[2, step]
            )
            np.multiply(d_state * update, prev_state - candidate, out=d_gate[0])
            np.multiply(d_candidate, reset, out=d_gate[2])
            np.multiply(d_gate[2] * recurrent_term, 1 - reset, out=d_gate[1])
            d_projections[:2, step] = d_gate[:2]
            grads.recurrent += prev_state.T @ d_gate
            if step:
                for gate_contribution in d_gate @ w.recurrent.mT:
                    d_prev_state += gate_contribution
                for seq_index in cache.restarts[step]:
                    d_prev_state[seq_index] = 0
                d_states[step - 1] += d_prev_state

        # An input projection depends only on its token, so sum its gradients per token first.
        step_grads = d_projections.reshape(3, inputs.size, -1)
        token_grads = _sum_by_token(inputs.ravel(), step_grads, len(w.embedding))
        grads.bias[:, 0] = np.ones(len(w.embedding), token_grads.dtype) @ token_grads
        grads.input[:] = w.embedding.T @ token_grads
        grads.embedding[:] = (token_grads @ w.input.mT).sum(axis=0)

    def _predict(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ClassSoftmax]:
        """Return the non-padding step indices, sorted by target class, and their predictions."""
        tokens = targets.ravel()
        order = np.argsort(self._class_of.take(tokens), kind="stable")
        order = order[: np.count_nonzero(tokens != _PADDING)]
        features = states.reshape(-1, self.hidden).take(order, axis=0)
        output_params = self.class_edges, self._w.output, self._w.output_bias
        return order, ClassSoftmax(*output_params, features, tokens.take(order))


def _sum_by_token(
    tokens: np.ndarray, values: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Sum ``values`` along the middle axis, grouped by ``tokens``."""
    sums = np.zeros((len(values), vocab_size, values.shape[-1]), values.dtype)
    flat_indices = (
        np.arange(sums[0].size).reshape(vocab_size, -1).take(tokens, axis=0).ravel()
    )
    for gate_sums, gate_values in zip(sums, values, strict=True):
        np.add.at(gate_sums.ravel(), flat_indices, gate_values.ravel())
    return sums


def _iter_windows(
    stream: np.ndarray, boundaries: np.ndarray, window_size_fn: Callable[[int], int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each window's positions, inputs and targets as (step, batch) arrays.

    ``boundaries`` splits the stream into sequences, which are sorted longest first and dropped once
    they end. ``window_size_fn`` maps the number of active sequences to the window length in steps.
    """
    longest_first = np.argsort(-np.diff(boundaries), kind="stable")
    starts = boundaries[longest_first]
    lengths = np.diff(boundaries)[longest_first]
    offset = 0
    while num_active := np.count_nonzero(lengths > offset):
        steps = np.arange(offset, min(offset + window_size_fn(num_active), lengths[0]))[
            :, None
        ]
        valid_mask = steps < lengths[:num_active]
        positions = np.where(valid_mask, starts[:num_active] + steps, 0)
        targets = np.where(valid_mask, stream.take(positions).astype(np.intp), _PADDING)
        yield positions, stream.take(positions - 1).astype(np.intp), targets
        offset += len(steps)
