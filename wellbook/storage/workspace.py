"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wellbook.errors import WellbookError
from wellbook.session import session_options
from wellbook.storage.files import HadoopFileSystem, ManagedFolder, join, literal

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Maximum concurrent output files per task. Beyond this, Spark sorts the remaining rows.
MAX_OPEN_FILES = 100

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may do without one; it gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise WellbookError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for a job with no explicit output folder."""
    return join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for an intermediate result.

    Its files are deleted when the application or an enclosing ``discarding_intermediates`` exits.
    """
    return join(_get_scratch_folder(spark).path, "rows")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet at a ``new_scratch_path`` and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the
    actual size, so the result is broadcast only if small and is otherwise eligible for skew splitting.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(path))


def materialize_bucketed(
    dfs: Sequence[DataFrame], key: str, num_buckets: int
) -> DataFrame:
    """Materialize the union of ``dfs``, bucketed by ``key`` to avoid later shuffles on it.

    The DataFrames are written sequentially, releasing each one's shuffle files before the next.
    """
    spark = dfs[0].sparkSession
    table_name = f"wellbook_scratch_{uuid.uuid4().hex}"
    path = new_scratch_path(spark)
    try:
        with eager_shuffle_cleanup(spark):
            for df in dfs:
                writer = df.write.bucketBy(num_buckets, key)
                writer.saveAsTable(
                    table_name, "parquet", "append", path=path, compression="zstd"
                )
        return spark.table(table_name)
    finally:
        # The scan retains the bucketing, and dropping an external table does not delete its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: ManagedFolder | None = None

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Materialize ``state_df`` and delete the previous checkpoint, making it unreadable."""
        folder = _get_scratch_folder(state_df.sparkSession)
        path = join(folder.path, "rows")
        state_df.write.parquet(path, compression="zstd")
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return state_df.sparkSession.read.schema(state_df.schema).parquet(literal(path))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when a query ends instead of waiting for GC."""
    return session_options(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, tasks write partitions or buckets without sorting and spilling.

    The option is session-wide, so wrap concurrent writes in one context rather than one each.
    """
    return session_options(spark, {_MAX_FILE_WRITERS_CONF: str(MAX_OPEN_FILES)})


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete the intermediate results that this thread materialized within the context.

    Use this for work that writes its final results to storage before exiting.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def _get_scratch_folder(spark: SparkSession) -> ManagedFolder:
    folder = HadoopFileSystem(spark).make_transient_folder(get_shared_folder(spark))
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return folder


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wellbook-", ignore_cleanup_errors=True)
