"""Find runs in symbol sequences using a dictionary of basic factors (Karp, Miller and Rosenberg).

A basic factor is a substring whose length is a power of two. Equal factors get the same ID, and a
factor's ID is derived from the IDs of its halves, so each length costs one sort. A factor that
occurs only once cannot be part of a repetition and is pruned; in typical text this removes nearly
all factors after a few doublings.

Inside a run with smallest period q, a factor of length at least q next occurs exactly q positions
later. Its occurrences thus form an arithmetic progression, whose step is a candidate period.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Runs(NamedTuple):
    """Parallel arrays with one element per run, sorted by start and then period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(
    symbols: np.ndarray, offsets: np.ndarray, min_length: int, min_exponent: int
) -> Runs:
    """Find the runs in the sequences delimited by ``offsets``. Starts are indices into ``symbols``.

    A run is a substring with smallest period q that cannot be extended in either direction and is
    at least ``min_length`` and ``min_exponent * q`` long. ``min_exponent`` must be at least 3.
    """
    size = len(symbols)
    sequence_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    positions = np.arange(size)
    keys = sequence_ids * (int(symbols.max(initial=0)) + 1) + symbols
    # A factor is shorter than two periods, so this many later occurrences fit in the shortest run.
    num_successors = min(min_exponent - 2, 2)
    run_batches = [np.empty((3, 0), np.int64)]
    length = 1
    while len(positions):
        factor_ids, gaps = _name_factors(keys, positions, size)
        positions = positions[factor_ids[positions] > 0]
        run_batches.append(
            _find_runs_at_length(positions, gaps, length, num_successors)
        )

        positions = positions[positions + length < offsets[sequence_ids[positions] + 1]]
        positions = positions[factor_ids[positions + length] > 0]
        keys = (
            factor_ids[positions].astype(np.int64) << 32
            | factor_ids[positions + length]
        )
        length *= 2

    start, length, period = np.hstack(run_batches)
    valid_indices = np.flatnonzero(
        length >= np.maximum(min_length, min_exponent * period)
    )
    order = valid_indices[np.lexsort((period[valid_indices], start[valid_indices]))]
    return Runs(start[order], length[order], period[order])


def _name_factors(
    keys: np.ndarray, positions: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each factor's ID and the distance to its next occurrence, indexed by position.

    The ID is 0 for a factor that is not repeated, and the distance is 0 at its last occurrence.
    """
    order = np.argsort(keys, kind="stable")
    keys, positions = keys[order], positions[order]
    is_repeat = keys[1:] == keys[:-1]
    has_predecessor = np.append(False, is_repeat)
    has_successor = np.append(is_repeat, False)
    factor_ids, gaps = np.zeros((2, size), np.int32)
    factor_ids[positions] = np.cumsum(~has_predecessor) * (
        has_predecessor | has_successor
    )
    gaps[positions[has_successor]] = np.diff(positions)[is_repeat]
    return factor_ids, gaps


def _find_runs_at_length(
    positions: np.ndarray, gaps: np.ndarray, length: int, num_successors: int
) -> np.ndarray:
    """Return the start, length and period of the runs with ``length / 2 < period <= length``.

    This range assigns each period to exactly one factor length, so no run is found twice. Every
    position in a run starts a progression as long as one still fits, so merging adjacent candidates
    recovers the whole run.
    """
    positions = positions[(length // 2 < gaps[positions]) & (gaps[positions] <= length)]
    for step in range(1, num_successors):
        positions = positions[
            gaps[positions + step * gaps[positions]] == gaps[positions]
        ]
    periods = gaps[positions].astype(np.int64)
    is_start = (np.diff(positions, prepend=-2) > 1) | (np.diff(periods, prepend=0) != 0)
    first_pos = positions[is_start]
    last_pos = positions[np.roll(is_start, -1)]
    periods = periods[is_start]
    return np.stack(
        [first_pos, last_pos - first_pos + num_successors * periods + length, periods]
    )
