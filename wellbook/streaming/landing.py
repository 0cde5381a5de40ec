"""Streaming ingestion from a landing folder."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    lit,
    map_filter,
)

from wellbook.columns import REPORTED_PERIOD, REPORT_COLUMNS, REPORT_TYPES, quoted
from wellbook.functions.numbers import total
from wellbook.functions.periods import UNDATED_LABEL, month_label
from wellbook.operators.normalize import with_all_report_columns
from wellbook.operators.scope import filter_scope
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.small_tables import create_local_df
from wellbook.sources.delivery import INCOMPLETE, MAX_FILES, Delivery
from wellbook.sources.landing import (
    is_awaiting_chunks,
    list_landed_files,
    read_landed_files,
)
from wellbook.storage.files import HadoopFileSystem, literal
from wellbook.storage.keyed_table import KeyedTable
from wellbook.streaming.job import StreamJob

STATUS_ACCEPTED = "aceptado"

_STATE_SCHEMA = "file_name string, estado string"
_STORED_TYPES = {
    name: kind for name, kind in REPORT_TYPES.items() if name != "source_rank"
}


class LandingStream(StreamJob):
    """Appends the in-scope rows of each newly completed CSV file to a table, exactly once.

    The stream only signals that files have arrived, because each file has its own header and must
    be validated as a whole. Each micro-batch first records all new file names, so that a retry
    processes the same files, and then reads them in parallel like a batch load. A single file must
    appear atomically under its final name, and a chunked file is loaded only once its marker
    exists; see ``sources.landing``.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_folder: str,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.landing_folder = landing_folder

    @cached_property
    def output(self) -> KeyedTable:
        """The ingested reports, including duplicates. ``otras`` holds the unrecognized columns."""
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _STORED_TYPES.items()
        )
        return self.table(
            "reports", [], f"file_name string, {columns_ddl}, otras map<string,string>"
        )

    @cached_property
    def file_states(self) -> KeyedTable:
        """The status of every discovered file: accepted, or the reason it was skipped."""
        return self.table("files", ["file_name"], _STATE_SCHEMA)

    @cached_property
    def _taken(self) -> KeyedTable:
        return self.table("taken", [], "file_name string")

    def prepare(self) -> DataFrame:
        reader = self.spark.readStream.format("binaryFile").schema(
            "path string, modificationTime timestamp, length long, content binary"
        )
        # Moved files keep their modification time, so never ignore a file because of its age.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        files_df = reader.load(literal(self.landing_folder), **options)
        return files_df.select(col("_metadata.file_path").alias("uri"))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        claimed_files, incomplete_files = self._take(batch_id)
        deliveries = [
            read_landed_files(
                self.spark,
                self.landing_folder,
                claimed_files[start : start + MAX_FILES],
            )
            for start in range(0, len(claimed_files) or 1, MAX_FILES)
        ]
        statuses = [(name, INCOMPLETE) for name in incomplete_files] + [
            (file.name, delivery.skipped.get(file.file_id, STATUS_ACCEPTED))
            for delivery in deliveries
            for file in delivery.files
        ]
        self.output.upsert(
            reduce(DataFrame.union, map(self._rows, deliveries)), batch_id
        )
        status_df = create_local_df(self.spark, statuses, _STATE_SCHEMA).coalesce(1)
        self.file_states.upsert(status_df, batch_id)

    def _rows(self, delivery: Delivery) -> DataFrame:
        """Return a delivery's in-scope reports with the output table's schema."""
        file_rows = [(file.file_id, file.name) for file in delivery.files]
        files_df = create_local_df(
            self.spark, file_rows, "source_rank bigint, file_name string"
        )
        reports_df = with_all_report_columns(delivery.reports(self.settings)).drop(
            REPORTED_PERIOD
        )
        extra_columns = [
            name for name in reports_df.columns if name not in REPORT_COLUMNS
        ]
        extras = create_map(
            *[expr for name in extra_columns for expr in (lit(name), quoted(name))]
        )
        non_null_extras = map_filter(
            extras.cast("map<string,string>"), lambda _, value: value.isNotNull()
        )
        in_scope_df = filter_scope(reports_df, self.settings.scope)
        projected_df = in_scope_df.select(
            *REPORT_COLUMNS, non_null_extras.alias("otras")
        )
        joined_df = projected_df.join(broadcast(files_df), "source_rank")
        return joined_df.select("file_name", *_STORED_TYPES, "otras")

    def _take(self, batch_id: int) -> tuple[list[str], list[str]]:
        """Claim new files for this batch. Return their names and those still awaiting chunks."""
        fs = HadoopFileSystem(self.spark)

        def create_names_df(names: list[str]) -> DataFrame:
            return create_local_df(self.spark, zip(names), "file_name string")

        def collect_names(df: DataFrame) -> list[str]:
            return sorted(row.file_name for row in df.collect())

        landed_df = create_names_df(list_landed_files(fs, self.landing_folder))
        ready_files, incomplete_files = [], []
        for name in collect_names(
            landed_df.join(self._taken.read(batch_id - 1), "file_name", "anti")
        ):
            entry = fs.entry(self.landing_folder, name)
            (incomplete_files if is_awaiting_chunks(fs, entry) else ready_files).append(
                name
            )
        self._taken.upsert(create_names_df(ready_files).coalesce(1), batch_id)
        return collect_names(self._taken.changes_since(batch_id - 1)), incomplete_files


def summarize_loads_by_month(reports_df: DataFrame) -> DataFrame:
    """Aggregate ``LandingStream`` output into row counts, well counts and volumes per file and month."""
    month = coalesce(month_label(col("fecha")), lit(UNDATED_LABEL))
    return reports_df.groupBy("file_name", month.alias("anio_mes")).agg(
        count("*").alias("registros"),
        count_distinct("pozo_id").alias("pozos"),
        total("petroleo_m3").alias("petroleo_m3"),
        total("gas_mm3").alias("gas_mm3"),
    )
