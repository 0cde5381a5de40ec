"""Detect and collapse periodic runs (consecutively repeated words) in generated and scraped text.

Each text is processed within its input partition, so no shuffle is needed. Runtime is roughly
linear for typical text, with at most one sort per doubling of the longest repetition's length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    expr,
    format_string,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)
from pyspark.sql.pandas.types import from_arrow_type

from wellbook.llm.basic_factors import Runs, find_runs
from wellbook.llm.buffers import (
    lengths_to_offsets,
    pack_strings,
    iter_text_blocks,
    unpack_strings,
)
from wellbook.llm.text import text_bytes

MIN_LENGTH, MIN_EXPONENT = 6, 4

# The dictionary of basic factors uses about 20 times as much memory as its input text.
_BLOCK_BYTES = 2 << 20

_RUN_TYPE = pa.struct(dict.fromkeys(Runs._fields, pa.int64()))
_RESULT_TYPE = pa.struct({"runs": pa.list_(_RUN_TYPE), "collapsed": pa.binary()})
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def find_periodic_runs(
    documents: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """Return the ``doc_id``, periodic ``runs`` and ``collapsed`` text of each row.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of words with
    smallest ``period`` q. Runs are sorted by ``start`` (a zero-based word index) and then by
    period, and include their ``length``; they may overlap or be nested. The collapsed text omits
    every word after the first q words of any run, along with the whitespace preceding that word.
    All other text is unchanged.

    Texts are searched in full, regardless of length. Null, empty and blank texts have no runs and
    are returned unchanged. Rows with null or duplicate ids are preserved, extra columns are
    ignored, and empty input gives empty output.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        min_length: Minimum number of words in a run.
        min_exponent: Minimum number of periods in a run; must be at least 3.
    """
    results = documents.select(
        "doc_id", "text", _run_search_result(min_length, min_exponent).alias("found")
    )
    return results.select(
        "doc_id", "found.runs", _collapsed_text(col("found")).alias("collapsed")
    )


def collapse_runs(
    documents: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """Collapse the runs in ``text`` as in ``find_periodic_runs``, keeping all rows and columns."""
    return documents.withColumn(
        "text", _collapsed_text(_run_search_result(min_length, min_exponent))
    )


def run_report(runs_df: DataFrame) -> DataFrame:
    """Return a fixed-size summary of each row produced by ``find_periodic_runs``.

    The summary contains ``n_runs``; the longest run (the first on a tie, null if there are none);
    and SHA-256 digests of all runs as ``start,length,period`` lines and of the remaining words
    joined by single spaces.
    """
    lengths = col("runs.length")
    longest = get("runs", (array_position(lengths, array_max(lengths)) - 1).cast("int"))
    lines = transform("runs", lambda run: format_string("%d,%d,%d\n", *_fields(run)))
    normalized = regexp_replace(
        coalesce("collapsed", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return runs_df.withColumn("longest", longest).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(trim(normalized), 256).alias("collapsed_sha256"),
    )


def _fields(run: Column) -> list[Column]:
    return [run[name] for name in Runs._fields]


def _collapsed_text(result: Column) -> Column:
    return coalesce(result["collapsed"].cast("string"), "text")


def _run_search_result(min_length: int, min_exponent: int) -> Column:
    """Return a struct of the text's ``runs`` and ``collapsed`` bytes (null if it has no runs)."""
    if min_exponent < 3:
        raise ValueError("need min_exponent >= 3")

    def search_batch(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})], _BLOCK_BYTES)
        results = [
            _find_runs(block["text"], min_length, min_exponent) for block in blocks
        ]
        return pa.chunked_array(results, _RESULT_TYPE).combine_chunks()

    return arrow_udf(search_batch, from_arrow_type(_RESULT_TYPE))(text_bytes())


def _find_runs(texts: pa.Array, min_length: int, min_exponent: int) -> pa.StructArray:
    data, offsets = unpack_strings(texts)
    in_word = ~_IS_SPACE[data]
    word_before = np.append(False, in_word)
    word_after = np.append(in_word, False)
    mid_word = word_before & word_after
    mid_word[offsets] = False
    starts = np.flatnonzero(word_after & ~mid_word)
    ends = np.flatnonzero(word_before & ~mid_word)
    words = pack_strings(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, offsets)

    runs = find_runs(words.indices.to_numpy(), word_offsets, min_length, min_exponent)
    run_offsets = np.searchsorted(runs.start, word_offsets)
    relative_runs = runs._replace(
        start=runs.start - np.repeat(word_offsets[:-1], np.diff(run_offsets))
    )
    run_lists = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(relative_runs, Runs._fields)
    )

    repeat_ranges = (
        ends[runs.start + runs.period - 1],
        ends[runs.start + runs.length - 1],
    )
    collapsed = pc.if_else(
        np.diff(run_offsets) > 0,
        _remove_byte_ranges(data, offsets, *repeat_ranges),
        None,
    )
    return pa.StructArray.from_arrays([run_lists, collapsed], fields=list(_RESULT_TYPE))


def _remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Remove the given byte ranges from the texts. The ranges may overlap."""
    depth = np.zeros(len(data) + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    dropped = np.flatnonzero(np.cumsum(depth, out=depth))
    return pack_strings(
        np.delete(data, dropped), offsets - np.searchsorted(dropped, offsets)
    )
