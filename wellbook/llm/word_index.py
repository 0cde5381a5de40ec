"""Join every word of a corpus with a table that is too large to broadcast.

Documents are processed in blocks. Each block is dictionary-encoded into its distinct words, each
with a numbered slot, and the slot at every word position. Only the (block, slot, word) rows are
shuffled, so a word costs one row per block however often it occurs. The positions are stored in a
table bucketed by block and cogrouped with the looked-up values after the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, posexplode, transform, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wellbook.llm.buffers import BLOCK_BYTES, lengths_to_offsets, iter_text_blocks
from wellbook.llm.planes import compress_planes, decompress_planes
from wellbook.llm.text import text_bytes
from wellbook.session import session_options
from wellbook.storage.workspace import materialize_bucketed

Splitter = Callable[[pa.BinaryArray], pa.ListArray]

# Splitting needs about ten times the memory of the input text, and a batch is copied several times
# on its way to Python. To limit memory, read each block in small batches and split it in slices.
_SLICE_BYTES = 1 << 20
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int32()),
        "words": pa.list_(pa.binary()),
        "slots": pa.list_(pa.binary()),
    }
)


class JoinedBlock(NamedTuple):
    """A block of documents with the values joined to its words.

    Word ``p`` of document ``d`` has the values ``values[slots[offsets[d] + p]]``.
    """

    doc_ids: pa.Array
    offsets: np.ndarray
    slots: np.ndarray
    values: pa.RecordBatch


class SelectedWords(NamedTuple):
    """The IDs of the selected documents and their ``words``, concatenated in order."""

    doc_ids: pa.Array
    words: pa.DictionaryArray


@dataclass(frozen=True)
class WordIndex:
    """A positional index of the words in a set of documents, stored in the shared folder."""

    blocks: DataFrame
    buckets: int

    @classmethod
    def build(
        cls, documents: DataFrame, splitter: Splitter, block_bytes: int = BLOCK_BYTES
    ) -> WordIndex:
        """Index the ``text`` column, using ``splitter`` to split it into words."""

        def index_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = iter_text_blocks(batches, min(block_bytes, _SLICE_BYTES))
            for block_id, first_slice in enumerate(
                slices, TaskContext.get().partitionId() << 32
            ):
                yield _build_index_block(
                    block_id,
                    _take_slices(block_bytes, chain([first_slice], slices)),
                    splitter,
                )
            pa.default_memory_pool().release_unused()

        conf = documents.sparkSession.conf
        limit_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        num_buckets = min(int(conf.get(key)) for key in limit_keys)
        texts = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        blocks = texts.mapInArrow(index_partition, from_arrow_schema(_BLOCK_SCHEMA))
        with session_options(documents.sparkSession, _SMALL_BATCH_CONF):
            return cls(
                materialize_bucketed([blocks], "block", num_buckets), num_buckets
            )

    def scan(
        self,
        doc_filter: Callable[[Column], Column],
        map_partition: Callable[[Iterator[SelectedWords]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_partition`` to each partition and return the resulting rows.

        It receives, block by block, the word sequence of the documents whose ID passes
        ``doc_filter``.
        """

        def iter_selected_words(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[SelectedWords]:
            for block in (row for batch in batches for row in batch.to_struct_array()):
                offsets, slots = _decode_positions(block)
                doc_mask = block["chosen"].values.fill_null(False).to_numpy(False)
                selected_slots = slots[np.repeat(doc_mask, np.diff(offsets))]
                words = pa.DictionaryArray.from_arrays(
                    selected_slots, block["words"].values, safe=False
                )
                yield SelectedWords(block["doc_ids"].values.filter(doc_mask), words)

        flagged_blocks = self.blocks.withColumn(
            "chosen", transform("doc_ids", doc_filter)
        )
        return flagged_blocks.mapInArrow(
            lambda batches: map_partition(iter_selected_words(batches)), schema
        )

    def join(
        self,
        lookup: Callable[[DataFrame], DataFrame],
        reassemble: Callable[[JoinedBlock], pa.Table],
        schema: str,
        num_passes: int = 1,
    ) -> DataFrame:
        """Join each word to its values and reassemble each block into documents.

        Args:
            lookup: Adds value columns to rows of ``block``, ``slot`` and ``word``. Must return
                exactly one row per input row.
            reassemble: Builds a block's output rows, which must match ``schema``.
            num_passes: Number of disjoint vocabulary partitions to join sequentially. More passes
                proportionally reduce shuffle disk usage and the work repeated after a failure.
        """
        block_words = self.blocks.select("block", posexplode("words")).toDF(
            "block", "slot", "word"
        )
        if num_passes == 1:
            word_values = lookup(block_words).drop("word")
        else:
            word_pass = pmod(xxhash64("word"), lit(num_passes))
            joined = (
                lookup(block_words.where(word_pass == pass_id))
                for pass_id in range(num_passes)
            )
            parts = [
                part.drop("word").repartition(self.buckets, "block") for part in joined
            ]
            word_values = materialize_bucketed(parts, "block", self.buckets)

        def reassemble_block(blocks: pa.Table, values: pa.Table) -> pa.Table:
            documents = reassemble(_build_joined_block(blocks, values))
            pa.default_memory_pool().release_unused()
            return documents

        positions = self.blocks.drop("words").groupBy("block")
        return positions.cogroup(word_values.groupBy("block")).applyInArrow(
            reassemble_block, schema
        )


def _take_slices(
    byte_budget: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield slices until their total size reaches ``byte_budget``."""
    for batch in slices:
        yield batch
        if (byte_budget := byte_budget - batch.nbytes) <= 0:
            return


def _build_index_block(
    block_id: int, slices: Iterable[pa.RecordBatch], splitter: Splitter
) -> pa.RecordBatch:
    """Build a block's index row. Frequent words get low slots so the positions compress well."""
    doc_ids, lengths, chunks = [], [], []
    for batch in slices:
        words = splitter(batch["text"])
        # Copy the IDs, since a slice would keep the whole batch in memory.
        doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
        lengths.append(words.value_lengths().to_numpy())
        chunks.append(words.flatten().dictionary_encode())
    encoded = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
    chunks.clear()
    codes = encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    code_to_slot = np.argsort(frequency_order).astype(np.uint32)
    list_values = (
        pa.concat_arrays(doc_ids),
        pa.array(lengths_to_offsets(np.concatenate(lengths)), pa.int32()),
        encoded.dictionary.take(frequency_order),
        pa.array(compress_planes(code_to_slot[codes]), pa.binary()),
    )
    list_columns = [
        pa.ListArray.from_arrays([0, len(items)], items) for items in list_values
    ]
    return pa.record_batch(
        [pa.array([block_id], pa.int64()), *list_columns], schema=_BLOCK_SCHEMA
    )


def _build_joined_block(blocks: pa.Table, values: pa.Table) -> JoinedBlock:
    (block,) = blocks.to_struct_array()
    slot_order = np.argsort(values["slot"].to_numpy())
    columns = [column.take(slot_order).combine_chunks() for column in values.columns]
    sorted_values = pa.record_batch(columns, values.column_names)
    return JoinedBlock(
        block["doc_ids"].values, *_decode_positions(block), sorted_values
    )


def _decode_positions(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's document offsets and the slot at every word position."""
    offsets = block["offsets"].values.to_numpy()
    return offsets, decompress_planes(block["slots"].as_py(), offsets[-1])
