"""A crash-safe Parquet table that supports upserts and deletes.

Each commit adds one versioned folder containing a snapshot or a delta. A commit is visible only
once its marker file exists and is immutable after that, so retrying a merge is safe. The marker
lists the commit's partitions, so reads merge deltas only into the partitions that have them, and
compaction rewrites only those partitions. Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wellbook.columns import BUCKET, CHANGE, VERSION, quoted
from wellbook.errors import NoDataError, WellbookError
from wellbook.operators.keys import (
    DELETED,
    UNCHANGED,
    UPDATED,
    diff_snapshots,
    null_safe_join,
    keep_first_per_key,
)
from wellbook.small_tables import create_local_df
from wellbook.storage.files import HadoopFileSystem, join, literal
from wellbook.storage.workspace import unsorted_writes

_SNAPSHOTS, _CHANGES = "snapshots", "changes"
_COMMIT_MARKER = "_COMMITTED"
_NULL_PARTITION_SUFFIX = "=__HIVE_DEFAULT_PARTITION__"

# Minimum ratio of delta size to snapshot size at which a partition is worth compacting.
_COMPACTION_RATIO = 0.1

# Below this input size, a shuffle is cheaper than writing one file per task and partition.
_SMALL_INPUT_BYTES = 16 << 20


class BucketSpec(NamedTuple):
    """Hash partitioning on a key ``column``. The table's first commit fixes the ``count``."""

    column: str
    count: int


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    path: str


class _PartitionSlice(NamedTuple):
    """One partition's folder within a commit. ``partition`` is empty for unpartitioned tables."""

    write: _Commit
    partition: str

    @property
    def path(self) -> str:
        return join(self.write.path, self.partition)


class KeyedTable:
    """A versioned table with one row per ``key``, using null-safe key comparison.

    Args:
        spark: The session used to read the table.
        folder: The table's root folder.
        key: The primary key columns. If empty, upserts simply append.
        schema: The schema as a DDL string. If omitted, the latest commit's schema is used, and
            the table cannot be read before its first commit.
        partition_by: A column that is determined by the key and that readers filter on, or a
            ``BucketSpec``.
        sort_by: The sort order within a partition's files, which enables data skipping.
        compact_after: The number of deltas between compaction checks for a partition. The deltas
            are compacted into a new snapshot only if they are large enough to justify a rewrite.
        in_place: Whether each task writes its rows directly, one file per partition, to avoid
            shuffling full rows. Small writes and compactions are still rebalanced.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: str | None = None,
        partition_by: str | BucketSpec | None = None,
        sort_by: Sequence[str] = (),
        compact_after: int = 24,
        in_place: bool = False,
    ) -> None:
        self.key = list(key)
        self.folder = folder
        self._spark = spark
        self._declared_schema = schema
        self._buckets = partition_by if isinstance(partition_by, BucketSpec) else None
        self._partition_column = None if self._buckets else partition_by
        self._sort_by = sort_by
        self._compact_after = compact_after
        self._in_place = in_place
        self._files = HadoopFileSystem(spark)
        self._committed: set[_Commit] = set()
        self._markers: dict[_Commit, dict] = {}

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        return max((commit.version for commit in self._writes()), default=-1)

    def read(
        self, version: int | None = None, buckets: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally limited to ``buckets``."""
        commits = self._writes(version)
        partitions = self._live_pieces(commits)
        selected = (
            partitions
            if buckets is None
            else [f"{BUCKET}={bucket}" for bucket in buckets]
        )
        return self._rows(
            [partitions[name] for name in selected], self._schema(commits)
        )

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in ``df`` hash to."""
        return [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]

    def changes_since(self, version: int) -> DataFrame | None:
        """Return the rows upserted or deleted after ``version``, with the change type in ``CHANGE``.

        Returns ``None`` if there are no later commits, or if the change history is incomplete
        because the table was overwritten or a retention job has removed a delta.
        """
        commits = self._writes()
        deltas = [
            commit
            for commit in commits
            if commit.version > version and not commit.is_snapshot
        ]
        if (
            not deltas
            or sum(map(self._has_marker, deltas)) != commits[0].version - version
        ):
            return None
        slices = [
            _PartitionSlice(commit, name)
            for commit in deltas
            for name in self._marker(commit)["holds"]
        ]
        live_slices = self._live_pieces(commits)
        compacted = (
            slice_ for slice_ in slices if slice_ not in live_slices[slice_.partition]
        )
        if not all(self._files.exists(slice_.path) for slice_ in compacted):
            return None
        return self._scan(slices, self._schema(deltas).add(CHANGE, "string"))

    def revised_since(self, version: int) -> tuple[DataFrame, DataFrame] | None:
        """Return the partitions written after ``version``, both as of that version and as of now.

        Both DataFrames use the current schema. Returns ``None`` if the whole table was overwritten.
        """
        commits = self._writes()
        changed_partitions = set()
        for commit in (commit for commit in commits if commit.version > version):
            marker = self._marker(commit)
            if commit.is_snapshot and marker["replaces"] is None:
                return None
            changed_partitions.update(marker["holds"], marker["replaces"] or ())
        return tuple(
            self._rows(
                [slices[name] for name in sorted(changed_partitions)],
                self._schema(commits),
            )
            for slices in map(self._live_pieces, (self._writes(version), commits))
        )

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partitions: Iterable[int | None] | None = None,
    ) -> None:
        """Overwrite the table with ``df``, or only ``partitions``, which must cover its rows."""
        commit = self._write_of(
            self.version + 1 if version is None else version, is_snapshot=True
        )
        if self._has_marker(commit):
            raise WellbookError(f"{commit.path} is already committed")
        replaces = (
            None
            if partitions is None
            else sorted(map(self._partition_name, partitions))
        )
        self._commit(df, commit, self._in_place, replaces)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert the rows of ``df``, replacing any existing rows with the same key.

        Streaming jobs pass the batch ID as ``version`` so that replayed batches are ignored.
        """
        self._merge(df.withColumn(CHANGE, lit(UPDATED)), version)

    def revise(
        self, old_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences."""
        diff_df = diff_snapshots(old_df, new_df, self.key).filter(
            col("cambio") != UNCHANGED
        )
        changes_df = diff_df.select(
            *self.key,
            coalesce("despues", "antes").alias("row"),
            col("cambio").alias(CHANGE),
        ).select(*self.key, "row.*", CHANGE)
        self._merge(changes_df.select(*map(quoted, new_df.columns), CHANGE), version)

    def superseded_folders(self) -> list[str]:
        """Return the data folders that neither the current nor the previous version needs.

        The table never deletes files. A retention job may delete these once no reader is using them.
        """
        commits = self._writes(self.version - 1)
        live_slices = self._live_pieces(commits)
        slices = [
            _PartitionSlice(commit, name)
            for commit in commits
            for name in self._marker(commit)["holds"]
        ]
        return sorted(
            slice_.path
            for slice_ in slices
            if slice_ not in live_slices[slice_.partition]
        )

    def _merge(self, changes_df: DataFrame, version: int | None) -> None:
        latest_version = self.version
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        self._commit(
            changes_df, self._write_of(version, is_snapshot=False), self._in_place
        )
        commits = self._writes()
        to_compact = {
            name: slices
            for name, slices in self._live_pieces(commits).items()
            if slices[0].write.version == version and self._is_worth_compacting(slices)
        }
        if to_compact:
            compacted_df = self._rows(to_compact.values(), self._schema(commits))
            snapshot = self._write_of(version, is_snapshot=True)
            self._commit(
                compacted_df, snapshot, in_place=False, replaces=sorted(to_compact)
            )

    def _is_worth_compacting(self, slices: Sequence[_PartitionSlice]) -> bool:
        snapshots, deltas = _split_snapshots_and_deltas([slices])
        if len(deltas) % self._compact_after:
            return False
        snapshot_bytes, delta_bytes = (
            sum(self._files.size(slice_.path) for slice_ in group)
            for group in (snapshots, deltas)
        )
        return delta_bytes >= _COMPACTION_RATIO * snapshot_bytes

    def _commit(
        self,
        df: DataFrame,
        commit: _Commit,
        in_place: bool,
        replaces: list[str] | None = None,
    ) -> None:
        """Write the data files, then the commit marker.

        A snapshot overwrites the partitions in ``replaces``, or all partitions if it is ``None``.
        """
        marker = {"schema": df.drop(CHANGE).schema.jsonValue(), "replaces": replaces}
        column = BUCKET if self._buckets else self._partition_column
        if self._buckets:
            df, marker["buckets"] = (
                df.withColumn(BUCKET, self._bucket()),
                self._bucket_count(),
            )
        if column and (not in_place or self._is_small(df)):
            # Rebalance to write a few large files per partition and to split skewed partitions.
            df = df.hint("rebalance", column).sortWithinPartitions(
                column, *self._sort_by
            )
        writer = df.write.option("partitionOverwriteMode", "static")
        if in_place:
            with unsorted_writes(df.sparkSession):
                writer.parquet(
                    commit.path, "overwrite", partitionBy=column, compression="zstd"
                )
        else:
            writer.parquet(commit.path, "overwrite", partitionBy=column)
        marker["holds"] = self._files.names(commit.path) if column else [""]
        self._files.write_text(join(commit.path, _COMMIT_MARKER), json.dumps(marker))

    def _is_small(self, df: DataFrame) -> bool:
        sizes = map(
            self._files.size, filter(self._files.exists, map(unquote, df.inputFiles()))
        )
        return all(total < _SMALL_INPUT_BYTES for total in accumulate(sizes, initial=0))

    def _partition_name(self, value: int | None) -> str:
        return self._partition_column + (
            _NULL_PARTITION_SUFFIX if value is None else f"={value}"
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._buckets.column), lit(self._bucket_count()))

    def _bucket_count(self) -> int:
        commits = self._writes()
        return self._marker(commits[0])["buckets"] if commits else self._buckets.count

    def _write_of(self, version: int, is_snapshot: bool) -> _Commit:
        subfolder = _SNAPSHOTS if is_snapshot else _CHANGES
        return _Commit(
            version, is_snapshot, join(self.folder, subfolder, f"{VERSION}={version}")
        )

    def _writes(self, version: int | None = None) -> list[_Commit]:
        """List commits up to ``version``, newest first. Known commits skip the marker check."""
        max_version = math.inf if version is None else version
        listed = {
            self._write_of(
                int(name.removeprefix(f"{VERSION}=")), subfolder == _SNAPSHOTS
            )
            for subfolder in (_SNAPSHOTS, _CHANGES)
            for name in self._files.names(join(self.folder, subfolder))
            if name.startswith(f"{VERSION}=")
        }
        cached = listed & self._committed
        self._committed = commits = cached | set(
            filter(self._has_marker, listed - cached)
        )
        return sorted(
            (commit for commit in commits if commit.version <= max_version),
            reverse=True,
        )

    def _has_marker(self, commit: _Commit) -> bool:
        return self._files.exists(join(commit.path, _COMMIT_MARKER))

    def _marker(self, commit: _Commit) -> dict:
        if commit not in self._markers:
            self._markers[commit] = json.loads(
                self._files.read_text(join(commit.path, _COMMIT_MARKER))
            )
        return self._markers[commit]

    def _live_pieces(
        self, commits: Sequence[_Commit]
    ) -> dict[str, list[_PartitionSlice]]:
        """Map each partition to its live slices: deltas, newest first, then the base snapshot."""
        slices, replaced = defaultdict(list), set()
        for commit in commits:
            marker = self._marker(commit)
            for name in marker["holds"]:
                if name not in replaced:
                    slices[name].append(_PartitionSlice(commit, name))
            if commit.is_snapshot and marker["replaces"] is None:
                break
            replaced.update(marker["replaces"] or ())
        return slices

    def _schema(self, commits: Sequence[_Commit]) -> StructType:
        if self._declared_schema:
            return StructType.fromDDL(self._declared_schema)
        if not commits:
            raise NoDataError(f"nothing is stored in {self.folder}")
        return StructType.fromJson(self._marker(commits[0])["schema"])

    def _rows(
        self, partitions: Iterable[Sequence[_PartitionSlice]], schema: StructType
    ) -> DataFrame:
        """Read the given partitions with deltas applied. Those without deltas are a plain scan."""
        groups = defaultdict(list)
        for slices in filter(None, partitions):
            has_deltas = not slices[0].write.is_snapshot
            is_null_partition = slices[0].partition.endswith(_NULL_PARTITION_SUFFIX)
            groups[has_deltas, has_deltas and is_null_partition].append(slices)
        dfs = [
            self._merged(*_split_snapshots_and_deltas(group), schema)
            for group in groups.values()
        ]
        return reduce(DataFrame.union, dfs or [self._scan([], schema)])

    def _merged(
        self,
        snapshots: Sequence[_PartitionSlice],
        deltas: Sequence[_PartitionSlice],
        schema: StructType,
    ) -> DataFrame:
        if not deltas:
            return self._scan(snapshots, schema)
        # Include the partition column in the window and join keys so partition pruning applies to
        # every scan. It can only be a join key for non-null partitions.
        is_null_partition = deltas[0].partition.endswith(_NULL_PARTITION_SUFFIX)
        pruning_keys = (
            [self._partition_column]
            if self._partition_column and not is_null_partition
            else []
        )
        delta_schema = (
            StructType(list(schema)).add(CHANGE, "string").add(VERSION, "long")
        )
        latest_df = changes_df = self._scan(deltas, delta_schema)
        if self.key and len({slice_.write for slice_ in deltas}) > 1:
            window_keys = [*self.key, *filter(None, [self._partition_column])]
            latest_df = keep_first_per_key(changes_df, window_keys, [desc(VERSION)])
        upserts_df = latest_df.filter(col(CHANGE) != DELETED).drop(CHANGE, VERSION)
        if not snapshots:
            return upserts_df
        snapshot_df = self._scan(snapshots, schema)
        if self.key:
            keys_df = changes_df.select(*self.key, *pruning_keys)
            snapshot_df = null_safe_join(
                snapshot_df, keys_df, self.key, "anti", never_null=pruning_keys
            )
        return snapshot_df.union(upserts_df)

    def _scan(self, slices: Sequence[_PartitionSlice], schema: StructType) -> DataFrame:
        """Read the given slices, which must be either all snapshots or all deltas."""
        if not slices:
            return create_local_df(self._spark, [], schema)
        base_path = slices[0].write.path.rpartition("/")[0]
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*[literal(slice_.path) for slice_ in slices])
        return df.selectExpr(*map(quoted, schema.names))


def _split_snapshots_and_deltas(
    partitions: Iterable[Sequence[_PartitionSlice]],
) -> tuple[list[_PartitionSlice], list[_PartitionSlice]]:
    """Split the partitions' slices into snapshot slices and delta slices."""
    snapshots, deltas = [], []
    for slice_ in (slice_ for slices in partitions for slice_ in slices):
        (snapshots if slice_.write.is_snapshot else deltas).append(slice_)
    return snapshots, deltas
