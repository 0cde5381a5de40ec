"""Byte-level BPE tokenization of a corpus that encodes each distinct word only once.

Encoding explodes the pre-tokens with their positions (see ``word_index``), deduplicates words
across the corpus, encodes them, joins the ids back and reassembles each document by position.
Decoding looks the ids up in a table of token bytes.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from wellbook.llm import pretokens
from wellbook.llm.buffers import (
    BLOCK_BYTES,
    TOKEN_ID,
    lengths_to_offsets,
    pack_strings,
    gather_and_concat,
    iter_text_blocks,
    unpack_strings,
)
from wellbook.llm.word_index import JoinedBlock, WordIndex
from wellbook.storage.files import HadoopFileSystem

_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_ID_BYTES_PER_BATCH = 2 << 20
_WORDS_PER_BATCH = 1 << 17


class ByteBpe:
    """Byte-level BPE tokenizer in which each token's merge rank is also its id."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for byte {missing[0]}")
        self._ranks = dict(ranks)
        self._broadcast = spark.sparkContext.broadcast

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str) -> ByteBpe:
        """Load a ``.tiktoken`` file, in which each line holds a base64 token and its rank."""
        fields = HadoopFileSystem(spark).read_text(path).split()
        pairs = zip(
            map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True
        )
        return cls(spark, dict(pairs))

    def encode(
        self, documents: DataFrame, waves: int = 6, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids`` (little-endian uint32).

        The ids match tiktoken's ``encode_ordinary`` with ``pretokens.PATTERN``. Null or empty text
        produces no tokens, and long text is not truncated. Rows with a null or duplicate id each
        produce their own result, other columns are ignored, and empty input gives empty output.

        Args:
            documents: DataFrame with ``doc_id`` and ``text`` columns.
            waves: Number of batches in which the distinct words are shuffled.
            block_bytes: Size in bytes of the text blocks within which words are deduplicated.
        """
        char_classes = self._broadcast(pretokens.character_classes())
        encode_udf = self._merge_function()

        def join_token_ids(entries: DataFrame) -> DataFrame:
            encoded = (
                entries.select("word").distinct().withColumn("ids", encode_udf("word"))
            )
            return entries.join(encoded, "word")

        index = WordIndex.build(
            documents,
            lambda texts: pretokens.split(texts, char_classes.value),
            block_bytes,
        )
        return index.join(
            join_token_ids,
            _to_document_batches,
            "doc_id long, n_tokens long, ids binary",
            waves,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. Nulls are preserved; unknown ids become U+FFFD.

        The token-byte table is no larger than the vocabulary, so it is broadcast and looked up by
        id within each task, which preserves token order without a shuffle.
        """
        bytes_by_id = [_REPLACEMENT_CHAR_BYTES] * (max(self._ranks.values()) + 2)
        for token, rank in self._ranks.items():
            bytes_by_id[rank] = token
        token_bytes = self._broadcast(pa.array(bytes_by_id, pa.binary()))

        def decode_block(packed_ids: pa.Array) -> pa.Array:
            data, offsets = unpack_strings(packed_ids)
            indices = np.minimum(data.view(TOKEN_ID), len(token_bytes.value) - 1)
            decoded = gather_and_concat(
                token_bytes.value, indices, offsets // TOKEN_ID.itemsize
            )
            return pc.if_else(packed_ids.is_valid(), decoded, None)

        def decode_batch(packed_ids: pa.Array) -> pa.Array:
            blocks = iter_text_blocks(
                [pa.record_batch({"text": packed_ids})], _ID_BYTES_PER_BATCH
            )
            return pa.concat_arrays(
                [decode_block(block["text"]) for block in blocks] or [packed_ids]
            )

        return arrow_udf(decode_batch, "binary")(ids)

    def _merge_function(self):
        """Build a UDF that encodes each pre-token in a column as packed token ids."""
        word_encoding = tiktoken.Encoding(
            "word", pat_str=r"(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )
        encoder = self._broadcast(word_encoding)

        def encode_words(words: pa.Array) -> pa.Array:
            ids = list(
                map(
                    encoder.value.encode_ordinary,
                    words.cast(pa.string()).to_numpy(False),
                )
            )
            flat_ids = np.fromiter(itertools.chain.from_iterable(ids), TOKEN_ID)
            return pack_strings(
                flat_ids, lengths_to_offsets(list(map(len, ids))) * TOKEN_ID.itemsize
            )

        return arrow_udf(encode_words, "binary")


def _to_document_batches(block: JoinedBlock) -> pa.Table:
    """Split a block into small batches of whole documents, which Spark consumes one at a time."""
    split_targets = np.arange(0, block.offsets[-1], _WORDS_PER_BATCH)
    boundaries = np.unique(
        [0, *np.searchsorted(block.offsets, split_targets), len(block.doc_ids)]
    )
    batches = []
    for start, end in itertools.pairwise(boundaries):
        doc_ids = block.doc_ids[start:end]
        offsets = block.offsets[start : end + 1]
        word_indices = block.slots[offsets[0] : offsets[-1]]
        ids = gather_and_concat(block.values["ids"], word_indices, offsets - offsets[0])
        n_tokens = np.diff(unpack_strings(ids)[1]).astype(np.int64) // TOKEN_ID.itemsize
        batches.append(
            pa.record_batch({"doc_id": doc_ids, "n_tokens": n_tokens, "ids": ids})
        )
    return pa.Table.from_batches(batches)
