"""Class-factored softmax over a vocabulary (Goodman, 2001).

A top-level softmax selects the end token, the rare-word token or an in-vocabulary word. For an
in-vocabulary word, further softmaxes select its class and then the word within that class, which
avoids normalising over the whole vocabulary.

Class ``c`` holds the token ids from ``class_offsets[c]`` up to the next offset. ``END`` and
``RARE`` are the first two classes. There is one output unit per token, then three for the top-level
softmax, and then one per word class.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np

from wellbook.llm.buffers import lengths_to_offsets

END, RARE, FIRST_WORD = 0, 1, 2

# Exponentials of logits within this bound neither overflow nor underflow in single precision.
_MAX_SAFE_LOGIT = 60


def unit_count(class_offsets: Sequence[int]) -> int:
    """Return the number of output units."""
    return class_offsets[-1] + len(class_offsets)


def unigram_bias(class_offsets: Sequence[int], counts: np.ndarray) -> np.ndarray:
    """Return biases that give the unigram distribution at zero weights. Counts must be positive."""
    class_counts = np.add.reduceat(counts, class_offsets[:-1])
    total_word_count = counts[FIRST_WORD:].sum() + 1e-12
    return np.log(
        np.append(counts, np.insert(class_counts, FIRST_WORD, total_word_count))
        / counts.sum()
    )


class ClassSoftmax:
    """Forward and backward pass for rows of ``features`` in [-1, 1] and their target ``tokens``.

    Rows must be sorted by the class of their target token. All softmaxes share one buffer, in which
    each is a (unit, row) matrix, so that most steps are a single vectorised operation.
    """

    def __init__(
        self,
        class_offsets: Sequence[int],
        weights: np.ndarray,
        bias: np.ndarray,
        features: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        self._weights, self._features = weights, features
        self._rows, self._units, target_units = zip(
            *_iter_softmax_targets(class_offsets, tokens), strict=True
        )
        heights = np.array([units.stop - units.start for units in self._units])
        widths = np.array([len(units) for units in target_units])
        cell_offsets = lengths_to_offsets(heights * widths)
        column_offsets = lengths_to_offsets(widths)
        self._odds, self._totals = (
            np.empty(offsets[-1], weights.dtype)
            for offsets in (cell_offsets, column_offsets)
        )
        self._columns = list(_edges_to_slices(column_offsets.tolist()))
        self._tables = [
            self._odds[cells].reshape(height, -1)
            for cells, height in zip(
                _edges_to_slices(cell_offsets.tolist()), heights.tolist(), strict=True
            )
        ]
        base_offsets = (
            cell_offsets[:-1]
            - column_offsets[:-1]
            - widths * [units.start for units in self._units]
        )
        self._true_cells = np.concatenate(target_units) * np.repeat(widths, widths)
        self._true_cells += np.repeat(base_offsets, widths) + np.arange(
            column_offsets[-1]
        )

        logit_bounds = np.abs(weights) @ np.ones_like(weights[0]) + np.abs(bias[:, 0])
        is_exp_safe = logit_bounds.max() < _MAX_SAFE_LOGIT
        for logits, rows, units in zip(
            self._tables, self._rows, self._units, strict=True
        ):
            np.matmul(weights[units], features[rows].T, out=logits)
            logits += bias[units]
            if not is_exp_safe:
                np.maximum(logits - logits.max(axis=0), -_MAX_SAFE_LOGIT, out=logits)
        np.exp(self._odds, out=self._odds)
        for exp_logits, columns in zip(self._tables, self._columns, strict=True):
            np.add.reduce(exp_logits, out=self._totals[columns])

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log-probability of each row's target token."""
        factor_log_probs = np.log(self._odds.take(self._true_cells)) - np.log(
            self._totals
        )
        log_probs = np.zeros(len(self._features), factor_log_probs.dtype)
        for rows, columns in zip(self._rows, self._columns, strict=True):
            log_probs[rows] += factor_log_probs[columns]
        return log_probs

    def backpropagate(self, d_weights: np.ndarray, d_bias: np.ndarray) -> np.ndarray:
        """Backpropagate the summed negative log-likelihood and return the feature gradients.

        Parameter gradients are written to ``d_weights`` and ``d_bias``. The forward pass results
        are overwritten and cannot be reused.
        """
        scales = 1 / self._totals
        ones = np.ones(len(self._features), self._totals.dtype)
        for exp_logits, columns in zip(self._tables, self._columns, strict=True):
            exp_logits *= scales[columns]
        self._odds[self._true_cells] -= 1
        d_features = np.zeros_like(self._features)
        for d_logits, rows, units in zip(
            self._tables, self._rows, self._units, strict=True
        ):
            np.matmul(d_logits, self._features[rows], out=d_weights[units])
            np.matmul(d_logits, ones[rows], out=d_bias[units, 0])
            d_features[rows] += d_logits.T @ self._weights[units]
        return d_features


def _iter_softmax_targets(
    class_offsets: Sequence[int], tokens: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the row slice, output unit slice and per-row target units of each required softmax."""
    row_offsets = np.searchsorted(tokens, class_offsets).tolist()
    top_level_start = class_offsets[-1]
    class_start = class_offsets[-1] + FIRST_WORD + 1
    top_level_targets = top_level_start + np.minimum(tokens, FIRST_WORD)
    yield slice(None), slice(top_level_start, class_start), top_level_targets
    if row_offsets[FIRST_WORD] < len(tokens):
        class_units = slice(class_start, unit_count(class_offsets))
        class_targets = np.repeat(
            np.arange(class_units.start, class_units.stop),
            np.diff(row_offsets[FIRST_WORD:]),
        )
        yield slice(row_offsets[FIRST_WORD], None), class_units, class_targets
    for rows, units in zip(
        _edges_to_slices(row_offsets), _edges_to_slices(class_offsets), strict=True
    ):
        if rows.start < rows.stop and units.stop - units.start > 1:
            yield rows, units, tokens[rows]


def _edges_to_slices(edges: Sequence[int]) -> Iterator[slice]:
    return itertools.starmap(slice, itertools.pairwise(edges))
