"""Parquet table sources, each with its own schema and a ``row_ord`` column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wellbook.columns import require_columns
from wellbook.errors import UnreadableSourceError, summarize_error
from wellbook.operators.date_layouts import infer_date_orders, with_inferred_dates
from wellbook.operators.harmonize import harmonize, tidy_name
from wellbook.operators.normalize import normalize, union_reports, with_filed_period
from wellbook.operators.scope import filter_scope
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.sources.accounts import OMITTED, SourceStats
from wellbook.sources.damage import STRICT_READ_OPTIONS, parse_read_failure
from wellbook.sources.delivery import UNREADABLE
from wellbook.sources.skipping import profile_scope
from wellbook.storage.files import HadoopFileSystem, literal


class LoadedSource(NamedTuple):
    """A source's statistics and, if it is usable, its in-scope ``reports`` and input ``path``."""

    account: SourceStats
    reports: DataFrame | None = None
    path: str | None = None


@dataclass(frozen=True)
class Source:
    """A table of reports. Where sources overlap, the lowest ``rank`` takes precedence.

    If no ``schema`` (a DDL string) is given, the schema stored in the files is used.
    """

    name: str
    rank: int
    path: str
    schema: str | None = None

    FAULT_IF_UNREADABLE = UNREADABLE

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the raw source rows."""
        reader = spark.read.schema(self.schema) if self.schema else spark.read
        return reader.options(**STRICT_READ_OPTIONS).parquet(literal(self.path))

    def check(self, spark: SparkSession) -> None:
        """Raise ``UnreadableSourceError`` if the path or schema is invalid. No rows are read."""
        if not HadoopFileSystem(spark).exists(self.path):
            raise UnreadableSourceError(f"{self.path} does not exist")
        try:
            reader = spark.read.options(**STRICT_READ_OPTIONS, mergeSchema=True)
            columns = reader.parquet(literal(self.path)).columns
        except (AnalysisException, Py4JJavaError) as error:
            raise UnreadableSourceError(
                str(parse_read_failure(error) or summarize_error(error))
            ) from error
        if "row_ord" not in map(tidy_name, columns):
            raise UnreadableSourceError(f"{self.path} has no column row_ord")

    def fetch(self, spark: SparkSession, folder: str) -> None:
        """Copy the source into an empty folder in parallel, decoding every value."""
        self.read(spark).write.parquet(
            self.copy_in(folder).path, "append", compression="zstd"
        )

    def copy_in(self, folder: str) -> Source:
        """Return a source pointing to the copy that ``fetch`` wrote to ``folder``."""
        return replace(self, path=folder)

    def load(
        self, spark: SparkSession, settings: Settings = DEFAULT_SETTINGS
    ) -> LoadedSource:
        """Count the source's rows and plan a scan that skips out-of-scope data."""
        harmonized_df = harmonize_source(self.read(spark), self.rank, settings)
        profile = profile_scope(harmonized_df, settings.scope)
        date_orders = infer_date_orders(with_filed_period(harmonized_df), settings)
        reports_df = filter_scope(
            normalize(profile.narrow(harmonized_df), settings), settings.scope
        )
        base_stats = SourceStats(
            self.rank, profile.read, profile.in_scope, name=self.name
        )
        stats = replace(base_stats, date_order=date_orders.get(self.rank))
        return LoadedSource(
            stats, with_inferred_dates(reports_df, date_orders, settings), self.path
        )

    def omitted(self, error: object) -> LoadedSource:
        """Return a result with no reports that marks the source as omitted due to ``error``."""
        failure_details = {
            "origin": OMITTED,
            "fault": self.FAULT_IF_UNREADABLE,
            "error": str(error),
        }
        return LoadedSource(SourceStats(self.rank, name=self.name, **failure_details))


def harmonize_source(
    df: DataFrame, rank: int, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply canonical column names to a batch or streaming source and add ``source_rank``."""
    harmonized_df = harmonize(df, settings.spellings)
    require_columns(harmonized_df, "row_ord")
    return harmonized_df.withColumn("source_rank", lit(rank))


def normalize_source(
    df: DataFrame, rank: int, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert a batch or streaming source to normalised reports."""
    return normalize(harmonize_source(df, rank, settings), settings)


def read_reports(
    spark: SparkSession,
    sources: Sequence[Source],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read and union the normalised reports of all sources. Every source must be readable."""
    reports_df = union_reports(
        [
            normalize_source(source.read(spark), source.rank, settings)
            for source in sources
        ]
    )
    return with_inferred_dates(
        reports_df, infer_date_orders(reports_df, settings), settings
    )
