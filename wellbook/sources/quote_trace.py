"""Track the CSV quote state across the lines of each file split as a task reads them.

This is a cumulative calculation in read order. A window function would shuffle the raw text of the
entire delivery, whereas iterating over Arrow batches needs no shuffle. The UDF works from two flags
per line, so the text itself never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

QUOTE_TRACE_SCHEMA = (
    "line bigint, "
    "open_if_outside boolean, continues_if_outside boolean, ended_if_outside bigint, "
    "open_if_inside boolean, continues_if_inside boolean, ended_if_inside bigint"
)


def trace_quotes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number each split's lines and compute their quote state for both possible start states.

    Each input line is a struct of ``split`` and ``open_if_*``, which indicates whether the line
    ends inside a quote given the start state of the *line*. In the output, ``open_if_*`` depends on
    the start state of the *split* instead, as do ``continues_if_*`` (the line starts inside a
    quote) and ``ended_if_*`` (the number of records in the split that end before the line).
    """
    for _, split_batches in groupby(
        _slice_batches_by_split(batches), key=lambda batch: batch["split"][0].as_py()
    ):
        line_offset = 0
        states = {"outside": (False, 0), "inside": (True, 0)}
        for batch in split_batches:
            transitions = [
                batch[f"open_if_{start}"].to_numpy(zero_copy_only=False)
                for start in states
            ]
            columns = {"line": line_offset + np.arange(len(batch))}
            for start, (was_open, record_offset) in states.items():
                is_open = _compute_quote_states(*transitions, was_open)
                record_counts = record_offset + np.cumsum(~is_open)
                columns[f"open_if_{start}"] = is_open
                columns[f"continues_if_{start}"] = np.append(was_open, is_open[:-1])
                columns[f"ended_if_{start}"] = np.append(
                    record_offset, record_counts[:-1]
                )
                states[start] = (is_open[-1], record_counts[-1])
            line_offset += len(batch)
            yield pa.record_batch(columns).to_struct_array()


def _compute_quote_states(
    open_if_outside: np.ndarray, open_if_inside: np.ndarray, initial: bool
) -> np.ndarray:
    """Return whether each line ends inside a quote.

    Takes the last state set unconditionally, or ``initial`` if none, and applies later toggles.
    """
    toggled = np.logical_xor.accumulate(open_if_outside & ~open_if_inside)
    positions = np.arange(len(toggled))
    last_reset = np.maximum.accumulate(
        np.where(open_if_outside == open_if_inside, positions, -1)
    )
    return (
        np.where(last_reset < 0, initial, (open_if_outside ^ toggled)[last_reset])
        ^ toggled
    )


def _slice_batches_by_split(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
    for batch in map(pa.RecordBatch.from_struct_array, filter(len, batches)):
        boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, end - start)
