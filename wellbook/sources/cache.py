"""A cache that stores each source both as a raw snapshot and prepared for the fact table.

Each fetch writes a snapshot to ``source-<name>/<number>-<id>/`` and commits it by writing a marker
file after the data. A failed fetch removes its partial output. A snapshot that later proves
unreadable is quarantined by another marker, which holds the error.

Each snapshot directory also holds its *prepared* reports: normalised, filtered to the scope,
deduplicated by well and date, and bucketed by well. All sources use the same buckets, so a run
merges them and builds every per-well table without shuffling, parsing or even counting an unchanged
source again. Neither duplicate reports nor rows without a well ID can skew a bucket; see
``deduplicate_by_well``. Prepared reports are rebuilt only if a setting that affects them changes.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wellbook.columns import REPORT_KEY
from wellbook.errors import UnreadableSourceError
from wellbook.operators.facts import deduplicate_by_well
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.sources.accounts import CACHED, FALLBACK, FETCHED, SourceStats
from wellbook.sources.damage import STRICT_READ_OPTIONS, blaming
from wellbook.sources.tables import LoadedSource, Source
from wellbook.storage.bucketed import MAX_BUCKETS, read_bucketed, write_bucketed
from wellbook.storage.files import HadoopFileSystem, join, literal

log = logging.getLogger(__name__)

_LANDED = "_LANDED"
_PREPARED = "_PREPARED"
_QUARANTINED = "_QUARANTINED"

# The SourceStats fields persisted with the prepared reports.
_CACHED_STATS_FIELDS = ("read", "in_scope", "fault", "date_order")

# Part of every prepared table's cache key. Bump it when the normalisation output changes.
_PREPARATION_VERSION = 1


class SourceCache:
    """A cache of source snapshots in ``cache_dir``. Assumes no concurrent runs."""

    def __init__(
        self, spark: SparkSession, cache_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self._spark = spark
        self._settings = settings
        self._files = HadoopFileSystem(spark)
        self._folder = self._files.qualified(cache_dir)
        self.buckets = well_buckets(spark, settings)

    def contribution(self, source: Source, refresh: bool = False) -> LoadedSource:
        """Load a source's prepared reports, fetching first on a cache miss or with ``refresh``.

        If the read fails, fall back to the upstream source and then to older snapshots, recording
        the first error in the stats. If every attempt fails, the source is omitted.
        """
        snapshots = self._usable(self._copies_of(source), _LANDED)
        snapshots = [
            path for path in snapshots if self._read(path, _LANDED) == source.path
        ]
        attempts = [(FETCHED, None), *[(FALLBACK, snapshot) for snapshot in snapshots]]
        if snapshots and not refresh:
            attempts[:2] = [(CACHED, snapshots[0]), (FETCHED, None)]
        errors = []
        for origin, snapshot in attempts:
            try:
                snapshot = snapshot or self._fetch(source)
                loaded = self._prepared(source.copy_in(snapshot), snapshot)
            except UnreadableSourceError as error:
                errors.append(str(error))
                log.warning("Source %s: %s", source.name, error)
                if snapshot:
                    self.quarantine(snapshot, error)
            else:
                error = errors[0] if errors else None
                return loaded._replace(
                    account=replace(loaded.account, origin=origin, error=error)
                )
        return source.omitted(errors[0])

    def quarantine(self, directory: str, error: object) -> None:
        """Mark a snapshot or its prepared reports as unusable without deleting the files."""
        self._files.write_text(join(directory, _QUARANTINED), str(error))

    def _fetch(self, source: Source) -> str:
        source.check(self._spark)
        with self._files.numbered_folder(self._copies_of(source)) as snapshot:
            with blaming(self._files, source.path):
                source.fetch(self._spark, snapshot)
            self._files.write_text(join(snapshot, _LANDED), source.path)
        return snapshot

    def _prepared(self, source: Source, snapshot: str) -> LoadedSource:
        settings = self._settings
        cache_key = (settings.scope, settings.spellings, settings.extra_period_formats)
        cache_key += (
            settings.infer_date_layouts,
            source.schema,
            self.buckets,
            _PREPARATION_VERSION,
        )
        parent_dir = join(snapshot, "_prepared", _digest(repr(cache_key)))
        prepared_dir, *_ = self._usable(parent_dir, _PREPARED) or [
            self._prepare(source, parent_dir)
        ]

        metadata = json.loads(self._read(prepared_dir, _PREPARED))
        schema = metadata.pop("schema")
        stats = SourceStats(source.rank, name=source.name, **metadata)
        if not schema:
            return LoadedSource(stats)
        path = join(prepared_dir, "reports")
        df = _scan(self._spark, path, StructType.fromJson(schema), self.buckets)
        return LoadedSource(
            stats, df.withColumn("source_rank", lit(source.rank)), prepared_dir
        )

    def _prepare(self, source: Source, parent_dir: str) -> str:
        with self._files.numbered_folder(parent_dir) as prepared_dir, blaming(
            self._files, source.path
        ):
            stats, reports_df, _ = source.load(self._spark, self._settings)
            metadata = {name: getattr(stats, name) for name in _CACHED_STATS_FIELDS} | {
                "schema": None
            }
            if reports_df is not None:
                deduped_df = deduplicate_by_well(reports_df, self.buckets).drop(
                    "source_rank"
                )
                stored_df = write_bucketed_by_well(
                    deduped_df, join(prepared_dir, "reports"), self.buckets
                )
                metadata["schema"] = stored_df.schema.jsonValue()
            self._files.write_text(join(prepared_dir, _PREPARED), json.dumps(metadata))
        return prepared_dir

    def _copies_of(self, source: Source) -> str:
        safe_name = re.sub(r"[^\w.-]", "_", source.name, flags=re.ASCII)[:100]
        label = (
            safe_name
            if safe_name == source.name
            else f"{safe_name}-{_digest(source.name)}"
        )
        return join(self._folder, f"source-{label}")

    def _usable(self, parent_dir: str, marker: str) -> list[str]:
        """List the committed, non-quarantined directories in ``parent_dir``, newest first."""
        committed = set(self._files.marked_folders(parent_dir, marker))
        usable = committed.difference(
            self._files.marked_folders(parent_dir, _QUARANTINED)
        )
        return [join(parent_dir, name) for name in sorted(usable, reverse=True)]

    def _read(self, directory: str, marker: str) -> str:
        return self._files.read_text(join(directory, marker))


def well_buckets(spark: SparkSession, settings: Settings) -> int:
    """Return the number of buckets to use when bucketing by well."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return settings.well_buckets or min(shuffle_partitions, MAX_BUCKETS)


def write_bucketed_by_well(df: DataFrame, path: str, num_buckets: int) -> DataFrame:
    """Write ``df``, bucketed by well if it has the report key, and return a bucket-aware scan."""
    if _has_report_key(df.schema):
        write_bucketed(df, path, "pozo_id", num_buckets)
    else:
        df.write.parquet(path)
    return _scan(df.sparkSession, path, df.schema, num_buckets)


def _scan(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    if _has_report_key(schema):
        return read_bucketed(
            spark, path, schema, "pozo_id", num_buckets, STRICT_READ_OPTIONS
        )
    return (
        spark.read.schema(schema).options(**STRICT_READ_OPTIONS).parquet(literal(path))
    )


def _has_report_key(schema: StructType) -> bool:
    """Check for both key columns. Without both, deduplication depends on the other sources."""
    return set(REPORT_KEY) <= set(schema.names)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
