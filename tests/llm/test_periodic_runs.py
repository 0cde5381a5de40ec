"""Test run detection (dictionary of basic factors) against brute force on synthetic texts."""

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.helpers import (
    documents,
    make_edge_case_rows,
    get_query_plan,
    read_rows,
    with_conflicting_columns,
)
from wellbook.llm import jobs
from wellbook.llm import periodic_runs as module
from wellbook.llm.basic_factors import find_runs
from wellbook.llm.buffers import lengths_to_offsets
from wellbook.llm.periodic_runs import collapse_runs, find_periodic_runs, run_report


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_runs(
    words: list, min_length: int = 6, min_exponent: int = 4
) -> list[tuple]:
    """Return (start, length, period) for each run by checking every candidate period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = {}
    for period in range(1, len(words) // min_exponent + 1):
        matches = np.flatnonzero(symbols[:-period] == symbols[period:]).tolist()
        for _, group in groupby(enumerate(matches), lambda pair: pair[1] - pair[0]):
            positions = [pos for _, pos in group]
            if len(positions) + period >= max(min_length, min_exponent * period):
                runs.setdefault((positions[0], len(positions) + period), period)
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda run: run[::2]
    )


def reference_report(doc_id: int | None, words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    texts = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    )
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else [None] * 4
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
    )


nested_repeats = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.builds(
        lambda prefix, unit, repeats, extra: prefix
        + (unit * repeats + unit[:extra])[:300],
        inner,
        inner,
        st.integers(1, 5),
        st.integers(0, 9),
    ),
    max_leaves=6,
)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(nested_repeats, max_size=3), st.sampled_from([(6, 4), (1, 3), (9, 5)]))
def test_finds_each_run_once_without_crossing_sequence_boundaries(
    sequences, thresholds
):
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    actual = find_runs(np.array(sum(sequences, []), int), offsets, *thresholds)
    assert list(zip(*actual, strict=True)) == [
        (offset + start, length, period)
        for offset, sequence in zip(offsets, sequences, strict=False)
        for start, length, period in brute_force_runs(sequence, *thresholds)
    ]


@pytest.mark.parametrize("period", [2, 3, 4, 5, 31, 32, 33, 1025])
def test_run_requires_four_full_periods(period):
    symbols = np.arange(4 * period) % period
    assert find_runs(symbols, np.array([0, len(symbols)]), 6, 4).period.tolist() == [
        period
    ]
    assert not len(find_runs(symbols[1:], np.array([0, len(symbols) - 1]), 6, 4).period)


def test_collapse_keeps_first_period_and_preserves_other_formatting(spark):
    cases = [
        ("Title\n\n ha ha\tha  ha ha\nha end\n", "Title\n\n ha end\n"),
        ("a b a b a b a b a B", "a b B"),
        (("x " * 6 + "é ") * 4 + "!", "x é !"),
        ("no no no no no", "no no no no no"),
        ("", ""),
        (None, None),
    ]
    input_df = with_conflicting_columns(
        documents(spark, enumerate(text for text, _ in cases))
    )
    collapsed_df = collapse_runs(input_df)
    assert collapsed_df.columns == input_df.columns
    assert_same_rows(
        collapsed_df.select("doc_id", "text"), enumerate(text for _, text in cases)
    )


def test_handles_edge_case_rows_ties_and_very_long_run(spark, monkeypatch):
    monkeypatch.setattr(module, "_BLOCK_BYTES", 500)
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("ab", [4, 1], k=90))) for n in range(100, 140)]
    rows += [
        *make_edge_case_rows(),
        (1, "a " * 8 + "b c " * 4),
        (2, "a a a"),
        (3, "a a a"),
    ]
    report_df = run_report(
        find_periodic_runs(with_conflicting_columns(documents(spark, rows)))
    )
    assert_same_rows(
        report_df, [reference_report(doc_id, split(text)) for doc_id, text in rows]
    )

    (long_run_row,) = find_periodic_runs(
        documents(spark, [(1, "so " + "on and " * 400_000)])
    ).collect()
    assert (long_run_row.runs, long_run_row.collapsed) == (
        [(1, 800_000, 2)],
        "so on and ",
    )


def test_handles_empty_input(spark):
    assert run_report(find_periodic_runs(documents(spark, []))).collect() == []


def test_job_scans_each_text_once_without_shuffle(spark, tiny_dir, capsys):
    report_df = jobs.repeated_stretches(spark, tiny_dir)
    plan = get_query_plan(report_df, capsys)
    assert "Exchange" not in plan and plan.count("search(") == 1
    rows = read_rows(tiny_dir, "documents", "doc_id", "text")
    assert_same_rows(
        report_df, [reference_report(doc_id, split(text)) for doc_id, text in rows]
    )
