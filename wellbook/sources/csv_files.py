"""CSV file sources, each with its own header and delimiter."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from wellbook.errors import UnreadableSourceError
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.sources.accounts import SourceStats
from wellbook.sources.delivery import INCOMPLETE
from wellbook.sources.landing import (
    COMPLETE_SUFFIX,
    INCOMPLETE_SUFFIX,
    is_complete,
    read_landed_files,
)
from wellbook.sources.records import copy_lines
from wellbook.sources.tables import LoadedSource, Source
from wellbook.storage.files import FileEntry, HadoopFileSystem, is_hidden, join


@dataclass(frozen=True)
class CsvSource(Source):
    """A CSV file that follows the landing directory's naming and validation rules (see ``landing``).

    Its records are numbered in file order, so it needs no ``row_ord``.
    """

    FAULT_IF_UNREADABLE = INCOMPLETE

    def check(self, spark: SparkSession) -> None:
        fs = HadoopFileSystem(spark)
        if not fs.exists(self.path):
            raise UnreadableSourceError(f"{self.path} does not exist")
        entry = self._entry(fs)
        if is_hidden(entry.name):
            raise UnreadableSourceError(
                f"{self.path} has a name that Spark's readers pass over"
            )
        if not is_complete(fs, entry):
            raise UnreadableSourceError(f"{self.path} has not arrived whole")

    def fetch(self, spark: SparkSession, folder: str) -> None:
        """Copy the file's raw lines into an empty directory in parallel."""
        copy_lines(
            spark, self._entry(HadoopFileSystem(spark)), self.copy_in(folder).path
        )

    def copy_in(self, folder: str) -> CsvSource:
        return replace(
            self, path=join(folder, self.path.rstrip("/").rpartition("/")[2])
        )

    def load(
        self, spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
    ) -> LoadedSource:
        """Validate and parse the file. If empty or malformed, return its fault and no reports."""
        parent_dir, _, name = (
            HadoopFileSystem(spark).qualified(self.path).rpartition("/")
        )
        delivery = read_landed_files(spark, parent_dir, [name], first_id=self.rank)
        if error := delivery.files[0].error:
            raise UnreadableSourceError(error)
        stats = SourceStats(
            self.rank, name=self.name, fault=delivery.skipped.get(self.rank)
        )
        if stats.fault:
            return LoadedSource(stats)
        reports_df = delivery.reports_in_scope(settings).withColumn(
            "source_rank", lit(self.rank)
        )
        counts = {"read": delivery.rows_read[self.rank], "in_scope": reports_df.count()}
        date_order = delivery.date_orders(settings).get(self.rank)
        return LoadedSource(replace(stats, date_order=date_order, **counts), reports_df)

    def _entry(self, fs: HadoopFileSystem) -> FileEntry:
        parent_dir, _, name = fs.qualified(self.path).rpartition("/")
        return fs.entry(parent_dir, name)


def create_source(name: str, rank: int, path: str) -> Source:
    """Create a CSV source if the path has a CSV suffix, otherwise a Parquet source."""
    is_csv = path.rstrip("/").lower().endswith((COMPLETE_SUFFIX, INCOMPLETE_SUFFIX))
    return (CsvSource if is_csv else Source)(name, rank, path)
