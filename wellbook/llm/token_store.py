"""Store a corpus as a single token id stream, in compressed chunks with a Parquet index.

Directory layout::

    data/part-*.bin   chunks of ``chunk_ids`` ids (the last in a file may be shorter), each a
                      sequence of zstandard frames, one per byte or bit plane
    index/            Parquet, one row per chunk: its file, byte offset, frame sizes, start position
                      in the stream, and the documents that start in it
    manifest.json     format parameters, written last

Each task attempt writes its own file, which only becomes part of the store once the index references
it. Failed or speculative attempts can therefore leave orphan files but cannot corrupt the store.
"""

from __future__ import annotations

import json
import os
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import get_args
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, substring, transform
from pyspark.sql.pandas.types import from_arrow_schema

from wellbook.errors import WellbookError
from wellbook.llm.buffers import TOKEN_ID, iter_text_blocks
from wellbook.llm.planes import PlaneUnit, compress_planes, decompress_planes
from wellbook.llm.text import text_bytes, text_or_empty
from wellbook.llm.tokenizer import CachingTokenizer
from wellbook.session import session_options
from wellbook.storage.files import HadoopFileSystem, join, literal
from wellbook.storage.workspace import discarding_intermediates, materialize

_MANIFEST = "manifest.json"

# Encoding uses about 10x the text size in memory, on top of the tokenizer and its cache.
_TEXT_BLOCK_BYTES = 9 << 20
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Range partitioning collects a sample of the keys to the driver, so they must be short.
_RANGE_KEY_BYTES = 32

_SPAN_FIELDS = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()}
_DOCUMENT_SCHEMA = pa.schema(_SPAN_FIELDS | {"ids": pa.binary()})
_INDEX_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "file": pa.string(),
        "offset": pa.int64(),
        "frame_sizes": pa.list_(pa.int32()),
        "start": pa.int64(),
        "n_ids": pa.int32(),
        "documents": pa.list_(pa.struct(_SPAN_FIELDS)),
    }
)


@dataclass(frozen=True)
class StoreFormat:
    """Storage parameters: end-of-document id, chunk size, plane unit and compression level."""

    end_id: int = 0
    chunk_ids: int = 1 << 18
    unit: PlaneUnit = "byte"
    level: int = 1

    def __post_init__(self) -> None:
        if self.unit not in get_args(PlaneUnit) or self.chunk_ids < 1:
            raise ValueError(f"not a valid format: {self}")


class TokenStore:
    """A committed store at ``path``, which must be accessible to both Spark and ``pyarrow.fs``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        fs = HadoopFileSystem(spark)
        manifest = json.loads(fs.read_text(join(path, _MANIFEST)))
        self.format = StoreFormat(**manifest["format"])
        self.index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            literal(join(path, "index", manifest.get("index", "")))
        )
        self._parts = manifest["parts"]
        self._data = fs.qualified(join(path, "data"))

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_file: str,
        store_format: StoreFormat = StoreFormat(),
        text_bytes_per_file: int = 160 << 20,
        spell_special: bool = False,
    ) -> TokenStore:
        """Tokenize ``documents`` and write them in ``doc_id`` order, each followed by the end id.

        The texts are range-partitioned by id in a single shuffle, with one file per partition. A
        null or empty text is stored as just the end id, and a long text spans multiple chunks. Every
        row is stored: null ids sort first, and rows with duplicate ids are ordered by text. Other
        columns are ignored, and empty input produces an empty store. Writing to an existing store
        raises an error, but the path of an interrupted write can be reused.

        Heavily skewed ids, including null, are split across files by text prefix.
        With ``spell_special``, special token strings in a text are encoded as ordinary text,
        so a document cannot inject an end-of-document token.
        """
        spark = documents.sparkSession
        fs = HadoopFileSystem(documents.sparkSession)
        if fs.exists(join(path, _MANIFEST)):
            raise WellbookError(f"{path} already holds a token store")
        fs.make_folder(join(path, "data"))
        data_uri = fs.qualified(join(path, "data"))
        tokenizer_broadcast = spark.sparkContext.broadcast(fs.read_text(tokenizer_file))

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _tokenize_batches(
                batches, tokenizer_broadcast, store_format.end_id, spell_special
            )
            return _write_file(
                _rechunk(blocks, store_format.chunk_ids), data_uri, store_format
            )

        (total_bytes,) = documents.agg(F.sum(octet_length(text_or_empty()) + 1)).first()
        num_partitions = (total_bytes or 0) // text_bytes_per_file + 1
        texts_df = documents.select(
            col("doc_id").cast("long"), text_bytes().alias("text")
        )
        partitioned_df = texts_df.repartitionByRange(
            num_partitions, "doc_id", substring("text", 1, _RANGE_KEY_BYTES)
        )
        sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
        with discarding_intermediates(), session_options(spark, _SMALL_BATCH_CONF):
            chunks_df = materialize(
                sorted_df.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
            )
            with fs.numbered_folder(join(path, "index")) as index_path:
                _with_stream_positions(chunks_df).write.parquet(index_path, "append")
        manifest = {
            "format": asdict(store_format),
            "parts": num_partitions,
            "index": index_path.rpartition("/")[2],
        }
        fs.write_text(join(path, _MANIFEST), json.dumps(manifest))
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Read all documents as rows of ``doc_id``, ``start``, ``n_tokens`` and packed ``ids``."""
        partitioned_index = self.index.repartitionById(
            self._parts, "part"
        ).sortWithinPartitions("start")
        read_partition = partial(
            _read_documents, data=self._data, unit=self.format.unit
        )
        return partitioned_index.mapInArrow(
            read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
        )

    def span(self, start: int, end: int) -> DataFrame:
        """Read stream positions ``[start, end)`` as rows of ``start`` and packed ``ids``.

        Only the chunks that overlap the span are read.
        """
        data_uri, unit = self._data, self.format.unit

        def read_span(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, ids in _read_chunks(batches, data_uri, unit):
                slice_start = max(start, chunk["start"])
                span_ids = ids[slice_start - chunk["start"] : end - chunk["start"]]
                yield pa.record_batch(
                    {"start": [slice_start], "ids": [span_ids.tobytes()]}
                )

        overlaps = (col("start") < end) & (col("start") + col("n_ids") > start)
        return self.index.where(overlaps).mapInArrow(
            read_span, "start long, ids binary"
        )


_TokenBlock = tuple[np.ndarray, list[dict]]


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer_broadcast,
    end_id: int,
    spell_special: bool,
) -> Iterator[_TokenBlock]:
    """Yield the token ids and file-relative document spans for each block of documents."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, position = None, 0
    for block in iter_text_blocks(batches, _TEXT_BLOCK_BYTES):
        tokenizer = tokenizer or CachingTokenizer(
            tokenizer_broadcast.value, spell_special=spell_special
        )
        ids, offsets = tokenizer.encode(block["text"])
        spans = []
        for doc_id, num_tokens in zip(
            block["doc_id"].to_pylist(), np.diff(offsets) + 1, strict=True
        ):
            spans.append(
                {"doc_id": doc_id, "start": position, "n_tokens": int(num_tokens)}
            )
            position += int(num_tokens)
        yield np.insert(ids, offsets[1:], end_id), spans


def _rechunk(blocks: Iterable[_TokenBlock], chunk_size: int) -> Iterator[_TokenBlock]:
    """Split the stream into fixed-size chunks, each with the spans of documents that start in it."""
    buffer = np.empty(0, TOKEN_ID)
    spans = deque()
    chunk_end = chunk_size
    for ids, new_spans in blocks:
        spans.extend(new_spans)
        while len(ids) >= (remaining := chunk_size - len(buffer)):
            chunk_spans = []
            while spans and spans[0]["start"] < chunk_end:
                chunk_spans.append(spans.popleft())
            yield np.concatenate([buffer, ids[:remaining]]), chunk_spans
            buffer = buffer[:0]
            ids = ids[remaining:]
            chunk_end = chunk_end + chunk_size
        buffer = np.concatenate([buffer, ids])
    if len(buffer):
        yield buffer, list(spans)


def _write_file(
    chunks: Iterator[_TokenBlock], data: str, store_format: StoreFormat
) -> Iterator[pa.RecordBatch]:
    """Write a partition's chunks to a new file and yield their index rows."""
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06}-{uuid.uuid4().hex}.bin"
    fs, path = _resolve_filesystem(data)
    index_row = {"part": partition_id, "file": file_name, "offset": 0, "start": 0}
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        for ids, spans in chunks:
            frames = compress_planes(ids, store_format.unit, store_format.level)
            index_row |= {
                "frame_sizes": list(map(len, frames)),
                "n_ids": len(ids),
                "documents": spans,
            }
            yield pa.RecordBatch.from_pylist([index_row], _INDEX_SCHEMA)
            index_row["offset"] += file.write(b"".join(frames))
            index_row["start"] += len(ids)


def _with_stream_positions(chunks_df: DataFrame) -> DataFrame:
    """Convert file-relative positions to global ones. The unpartitioned window has one row per file."""
    sizes_df = chunks_df.groupBy("part").agg(F.sum("n_ids").alias("size"))
    preceding_ids = F.sum("size").over(Window.orderBy("part")) - col("size")
    base = col("base")
    shifted_spans = transform(
        "documents", lambda span: span.withField("start", span.start + base)
    )
    return (
        chunks_df.join(sizes_df.select("part", preceding_ids.alias("base")), "part")
        .withColumns({"start": col("start") + base, "documents": shifted_spans})
        .select(*_INDEX_SCHEMA.names)
    )


def _read_chunks(
    batches: Iterable[pa.RecordBatch], data: str, unit: PlaneUnit
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each index row with the decompressed token ids of its chunk."""
    fs, path = _resolve_filesystem(data)
    index_rows = (row for batch in batches for row in batch.to_pylist())
    for file_name, chunks in groupby(index_rows, itemgetter("file")):
        with fs.open_input_file(f"{path}/{file_name}") as file:
            for chunk in chunks:
                file.seek(chunk["offset"])
                frames = [file.read(size) for size in chunk["frame_sizes"]]
                yield chunk, decompress_planes(frames, chunk["n_ids"], unit)


def _read_documents(
    batches: Iterable[pa.RecordBatch], data: str, unit: PlaneUnit
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from chunks. The index rows must be sorted and cover whole files."""
    buffer, spans = bytearray(), deque()
    for chunk, ids in _read_chunks(batches, data, unit):
        buffer += ids.data
        spans.extend(chunk["documents"])
        complete_docs = []
        while spans and (num_bytes := spans[0]["n_tokens"] * TOKEN_ID.itemsize) <= len(
            buffer
        ):
            complete_docs.append(spans.popleft() | {"ids": buffer[:num_bytes]})
            del buffer[:num_bytes]
        yield pa.RecordBatch.from_pylist(complete_docs, _DOCUMENT_SCHEMA)


def _resolve_filesystem(hadoop_uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI."""
    scheme, _, location = hadoop_uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )
