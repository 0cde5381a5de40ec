"""Access to the registry's Parquet tables and the job inputs derived from them."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellbook.operators import history
from wellbook.operators.facts import build_facts
from wellbook.operators.scope import filter_scope
from wellbook.settings import Settings
from wellbook.sources.delivery import Delivery
from wellbook.sources.rules import load_company_rules, load_spellings
from wellbook.sources.tables import Source, harmonize_source, read_reports
from wellbook.storage.files import join, literal

# Settings for the mid-2026 edition of the registry.
EDITION_SETTINGS = Settings(as_of=date(2026, 6, 30), last_year=2026)

# The overlapping sources, in order of precedence.
SOURCE_NAMES = ("prod_history", "prod_2024", "prod_2025", "prod_2026")
REISSUE_NAME = "prod_2026_reissue"

_CURRENT_YEAR_SCHEMA = (
    "row_ord bigint, pozoid bigint, empresa string, fecha string, produccion_petroleo string, "
    "gas_mm3 string, notes string"
)
SOURCE_SCHEMAS = {
    "prod_history": (
        "row_ord bigint, idpozo bigint, sigla string, empresa string, cuenca string, "
        "provincia string, yacimiento string, formacion string, tipo_recurso string, anio int, "
        "mes int, prod_pet double, prod_gas double, prod_agua double, profundidad double, "
        "fechaingreso timestamp_ltz, observaciones string"
    ),
    "prod_2024": (
        "row_ord bigint, id_pozo bigint, operadora string, cuenca string, tiporecurso string, "
        "campo string, periodo string, petroleo string, gas string, agua string"
    ),
    "prod_2025": (
        "row_ord bigint, sigla string, empresa string, cuenca string, formacion string, "
        "yac string, anio_mes string, pet_m3 string, produccion_gas string, "
        "produccion_agua string, provincia string"
    ),
    "prod_2026": _CURRENT_YEAR_SCHEMA,
    "prod_2026_reissue": _CURRENT_YEAR_SCHEMA,
    "csv_files": "file_id bigint, file_name string, header_text string, is_complete boolean",
    "csv_records": "record_id bigint, file_id bigint, record_text string",
    "company_rules": "rule_id bigint, grupo string, patron string",
    "column_spellings": "spelling_id bigint, canonico string, variante string",
}


@dataclass(frozen=True)
class Registry:
    """Reads the ``<name>.parquet`` tables in ``folder`` using the given settings."""

    spark: SparkSession
    folder: str
    settings: Settings = EDITION_SETTINGS

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            literal(self._path(name))
        )

    def with_company_rules(self) -> Registry:
        """Return a registry with ``company_rules`` loaded, unless rules are already configured."""
        if self.settings.company_rules:
            return self
        return self._with_settings(
            company_rules=load_company_rules(self.table("company_rules"))
        )

    def with_spellings(self) -> Registry:
        """Return a registry with aliases from ``column_spellings``, unless custom ones are configured."""
        if self.settings.spellings != EDITION_SETTINGS.spellings:
            return self
        return self._with_settings(
            spellings=load_spellings(self.table("column_spellings"))
        )

    def sources(self) -> list[Source]:
        """Return the overlapping sources, ranked by precedence starting at 1."""
        return [self._source(name, rank) for rank, name in enumerate(SOURCE_NAMES, 1)]

    def reissue(self) -> Source:
        """Return the reissued version of the last source."""
        return self._source(REISSUE_NAME, len(SOURCE_NAMES))

    def harmonized(self) -> dict[str, DataFrame]:
        """Return each source's raw values with canonical column names, keyed by source name."""
        return {
            source.name: harmonize_source(
                source.read(self.spark), source.rank, self.settings
            )
            for source in self.sources()
        }

    def reports(self, *sources: Source) -> DataFrame:
        """Read normalised reports from the given sources, defaulting to all sources."""
        return read_reports(self.spark, sources or self.sources(), self.settings)

    def reports_in_scope(self) -> DataFrame:
        """Return the normalised reports that pass the scope filter, including duplicates."""
        return filter_scope(self.reports(), self.settings.scope)

    def facts(self) -> DataFrame:
        """Build the fact table from the sources."""
        return build_facts(self.reports(), self.with_company_rules().settings)

    def history(self) -> DataFrame:
        """Read the raw historical source."""
        return self.table("prod_history")

    def filings(self) -> DataFrame:
        """Return the historical rows that have a well ID and a valid month."""
        return history.filings(self.history(), self.settings)

    def well_months(self) -> DataFrame:
        """Return one historical row per well and month."""
        return history.well_months(self.history(), self.settings)

    def delivery(self) -> Delivery:
        """Load the archived delivery of CSV files."""
        return Delivery.from_tables(self.table("csv_files"), self.table("csv_records"))

    def _path(self, name: str) -> str:
        return join(self.folder, f"{name}.parquet")

    def _source(self, name: str, rank: int) -> Source:
        return Source(name, rank, self._path(name), SOURCE_SCHEMAS[name])

    def _with_settings(self, **overrides) -> Registry:
        return replace(self, settings=replace(self.settings, **overrides))
