"""Business rules and thresholds. Everything a data team may want to change lives here."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import NamedTuple

# Canonical column names mapped to the header aliases that the registry has used for them,
# in priority order.
KNOWN_COLUMN_ALIASES = {
    "empresa": ("empresa", "operadora"),
    "pozo_id": ("idpozo", "id_pozo", "sigla", "pozoid"),
    "cuenca": ("cuenca",),
    "yacimiento": ("yacimiento", "nombre_yacimiento", "yac", "campo"),
    "formacion": ("formacion", "formación"),
    "tipo_recurso": (
        "tiporecurso",
        "tipo_recurso",
        "subtipoderecurso",
        "sub_tipo_recurso",
    ),
    "periodo": ("periodo", "fecha", "anio_mes", "anomes"),
    "anio": ("anio", "año", "year"),
    "mes_num": ("mes", "month"),
    "petroleo_m3": ("prod_pet", "produccion_petroleo", "petroleo", "pet_m3"),
    "gas_mm3": ("prod_gas", "produccion_gas", "gas_mm3", "gas"),
    "agua_m3": ("prod_agua", "produccion_agua", "agua"),
    "provincia": ("provincia",),
}


class ColumnAlias(NamedTuple):
    """A header alias (``variant``) for a canonical column name."""

    canonical: str
    variant: str


class CompanyRule(NamedTuple):
    """Maps company names containing ``pattern`` to ``group``; the lowest ``rule_id`` wins."""

    rule_id: int
    group: str
    pattern: str


def build_column_aliases(
    variants: Mapping[str, Sequence[str]],
) -> tuple[ColumnAlias, ...]:
    """Flatten ``{canonical name: [aliases]}`` into column aliases in priority order."""
    return tuple(
        ColumnAlias(name, variant) for name in variants for variant in variants[name]
    )


def rules_from(patterns: Mapping[str, Sequence[str]]) -> tuple[CompanyRule, ...]:
    """Flatten ``{group: [patterns]}`` into rules numbered in the order given."""
    pairs = [(group, pattern) for group in patterns for pattern in patterns[group]]
    return tuple(CompanyRule(rule_id, *pair) for rule_id, pair in enumerate(pairs, 1))


@dataclass(frozen=True)
class Scope:
    """Upper-case substrings that identify the target play in the dimension columns."""

    basin: str = "TALMARIN"
    formation: str = "PIZARRA HONDA"
    resource_type: str = "NO CONVENCIONAL"


@dataclass(frozen=True)
class Factors:
    """Unit conversion factors.

    ``gas_to_boe`` defaults to 5886, the factor used in the figures published so far. It is correct
    for millions of m³. For gas reported in thousands of m³ the physical factor is 5.886; the
    ``gas_factor_sensitivity`` job shows how the choice affects shares and rankings.
    """

    oil_to_boe: float = 6.29
    gas_to_boe: float = 5886.0
    gas_to_m3: float = 1000.0


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    Attributes:
        scope: The play to filter rows to.
        factors: Unit conversion factors.
        company_rules: Substring rules that map operator names to parent groups.
        spellings: Header aliases for the canonical columns, in priority order.
        extra_period_formats: Spark date patterns tried on periods that match no built-in format.
        infer_date_layouts: Whether to try periods that remain unparsed as ``yyyyMMdd``, as
            ``MMM yyyy`` and as day, month and year in the order inferred from their source's rows.
        as_of: The reference date. Later reports count as future-dated, and forecasts start from
            the data known on this date. ``None`` means today.
        first_year: The earliest year that the well-history analyses accept as valid.
        last_year: The latest valid year; ``None`` means the current year. The
            ``history_exclusions`` job counts the rows outside this range.
        top_wells: Number of wells in the ranking.
        stage_limits: Water cut thresholds, in percent, for the intermediate and mature stages.
        full_year_months: A year with fewer months of data is marked as partial.
        min_curve_wells: Minimum number of wells for a type curve point to be representative.
        max_curve_age: Maximum well age, in months, shown on a type curve.
        jump_threshold: Relative change in monthly output above which a month is anomalous.
        origin: Free-text label for the data's provenance, recorded in the run manifest.
        split_tables: The summary tables that are too large for one file. Each is written in
            parallel as a directory of part files, whose names sort in row order.
        verify_reused_years: Whether to read published years before reusing them and rewrite any
            that were modified. Otherwise only their file names are checked.
        well_buckets: Number of buckets for facts and cached sources; defaults to the session's
            shuffle partition count. Changing it causes the sources to be prepared again.
        state_buckets: Number of buckets for per-well or per-operator streaming state. Choose it
            so that a bucket stays within a few gigabytes; it is fixed by a job's first batch.
        compact_after: The number of change sets after which a stored partition may be compacted.
    """

    scope: Scope = Scope()
    factors: Factors = Factors()
    company_rules: tuple[CompanyRule, ...] = ()
    spellings: tuple[ColumnAlias, ...] = build_column_aliases(KNOWN_COLUMN_ALIASES)
    extra_period_formats: tuple[str, ...] = ()
    infer_date_layouts: bool = False
    as_of: date | None = None
    first_year: int = 1900
    last_year: int | None = None
    top_wells: int = 200
    stage_limits: tuple[float, float] = (30, 60)
    full_year_months: int = 10
    min_curve_wells: int = 5
    max_curve_age: int = 120
    jump_threshold: float = 0.5
    origin: str = "Public registry of well production"
    split_tables: tuple[str, ...] = ()
    verify_reused_years: bool = False
    well_buckets: int | None = None
    state_buckets: int = 16
    compact_after: int = 24

    def __post_init__(self) -> None:
        # Expressions compiled from the settings are cached by value, so convert lists to tuples.
        for name, value in vars(self).items():
            if isinstance(value, list):
                object.__setattr__(self, name, tuple(value))

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file, using defaults for missing keys."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        converters = {
            "scope": lambda table: Scope(**table),
            "factors": lambda table: Factors(**table),
            "company_rules": rules_from,
            "spellings": lambda table: build_column_aliases(
                KNOWN_COLUMN_ALIASES | table
            ),
        }
        for name in converters.keys() & config.keys():
            config[name] = converters[name](config[name])
        return cls(**config)


DEFAULT_SETTINGS = Settings()
