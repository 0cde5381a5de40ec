"""Shared support for streaming jobs: checkpointing, table storage and precedence-based upserts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from wellbook.columns import unique_column_name
from wellbook.errors import WellbookError
from wellbook.operators.keys import null_safe_join
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.storage.files import HadoopFileSystem, join
from wellbook.storage.keyed_table import BucketSpec, KeyedTable
from wellbook.storage.workspace import discarding_intermediates


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and tables in one folder.

    Each micro-batch builds on the previous table version and commits with its batch ID as the new
    version. Retries are therefore idempotent: a batch replayed after a failure performs only the
    unfinished writes. Starting a job on the same folder resumes it from the checkpoint.
    """

    output_mode = "append"

    # Columns to select from each input stream.
    reads: Sequence[str] = ("*",)

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._progress = join(folder, "progress")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the stream returned by ``prepare``."""

    @property
    @abstractmethod
    def output(self) -> KeyedTable:
        """The output table that the job maintains for downstream readers."""

    @property
    def has_started(self) -> bool:
        """Whether the job's folder contains a checkpoint."""
        return HadoopFileSystem(self.spark).exists(self._progress)

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        if not self.has_started and self.output.version >= 0:
            raise WellbookError(
                f"{self.folder} holds tables but not the progress that wrote them"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with discarding_intermediates():
                self.apply_batch(batch_df, batch_id)

        writer = (
            self.prepare(*[stream.select(*self.reads) for stream in streams])
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._progress)
            .foreachBatch(process_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def table(
        self, name: str, key: Sequence[str], schema: str, **options
    ) -> KeyedTable:
        """Return a ``KeyedTable`` stored under the job's folder."""
        options |= {"compact_after": self.settings.compact_after}
        return KeyedTable(self.spark, join(self.folder, name), key, schema, **options)

    def by_hash_of(self, column: str) -> BucketSpec:
        """Return a bucket spec for state that is looked up by ``column`` rather than by period."""
        return BucketSpec(column, self.settings.state_buckets)


def upsert_by_precedence(
    table: KeyedTable,
    incoming_df: DataFrame,
    order_by: Sequence[str],
    read_existing: Callable[[int], DataFrame],
    batch_id: int,
) -> None:
    """Upsert incoming rows that have a new key or sort before the stored row by ``order_by``.

    Args:
        table: The target table.
        incoming_df: The incoming rows, at most one per key.
        order_by: The columns that determine precedence, lowest first. Arrival time is never used.
        read_existing: Reads a subset of the table covering all incoming keys, as of a version.
        batch_id: The micro-batch ID.
    """
    if batch_id > 0:
        precedence = struct(*order_by)
        stored_column = unique_column_name(incoming_df, "_stored")
        stored_df = read_existing(batch_id - 1).select(
            *table.key, precedence.alias(stored_column)
        )
        should_upsert = isnull(stored_column) | (precedence < col(stored_column))
        incoming_df = (
            null_safe_join(incoming_df, stored_df, table.key, "left")
            .filter(should_upsert)
            .drop(stored_column)
        )
    table.upsert(incoming_df, batch_id)
