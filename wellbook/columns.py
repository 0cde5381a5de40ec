"""Canonical column names and types, and helpers for DataFrames that may lack some of them.

The names are Spanish because the registry's files and the dashboards built on the published tables
use them. The README has a glossary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellbook.errors import MissingColumnsError

# Row lineage. When reports overlap, deduplication keeps the row with the lowest pair.
FILE_ORDER_COLUMNS = ("source_rank", "row_ord")
REPORT_KEY = ("pozo_id", "fecha")
PERIOD_COLUMNS = ("periodo", "anio", "mes_num")
DIMENSIONS = (
    "empresa",
    "cuenca",
    "provincia",
    "yacimiento",
    "formacion",
    "tipo_recurso",
)
MEASURES = ("petroleo_m3", "gas_mm3", "agua_m3")
DERIVED_COLUMNS = (
    "empresa_grupo",
    "anio",
    "mes",
    "anio_mes",
    "boe",
    "gas_m3",
    "water_cut_pct",
    "gor",
)

# The raw period value from the source, kept to help diagnose null dates.
REPORTED_PERIOD = "periodo_informado"

# Metadata columns added by stored tables.
CHANGE = "_change"
VERSION = "table_version"
BUCKET = "table_bucket"

# Source columns handled by normalisation. All others are passed through unchanged.
RECOGNISED_COLUMNS = ("pozo_id", *PERIOD_COLUMNS, *DIMENSIONS, *MEASURES)

REPORT_TYPES = {
    "source_rank": "int",
    "row_ord": "bigint",
    "pozo_id": "string",
    "fecha": "date",
    **dict.fromkeys(DIMENSIONS, "string"),
    **dict.fromkeys(MEASURES, "double"),
}
REPORT_COLUMNS = tuple(REPORT_TYPES)
FACT_COLUMNS = (*REPORT_COLUMNS, *DERIVED_COLUMNS)

# A pass-through source column is renamed if it collides with one of these names.
RESERVED_COLUMNS = (*FACT_COLUMNS, REPORTED_PERIOD, CHANGE, VERSION, BUCKET)

_STANDARD_ORDER = tuple(
    dict.fromkeys((*FILE_ORDER_COLUMNS, *REPORT_KEY, REPORTED_PERIOD, *FACT_COLUMNS))
)


def present(df: DataFrame, *names: str) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the order given."""
    available = set(df.columns)
    return [name for name in names if name in available]


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has all of ``names``."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"no source provides {', '.join(missing)}")


def quoted(name: str) -> str:
    """Quote a column name so Spark reads it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that collides with no column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def reorder_columns(df: DataFrame) -> DataFrame:
    """Put the canonical columns first, in standard order, followed by pass-through columns."""
    passthrough_cols = [name for name in df.columns if name not in _STANDARD_ORDER]
    return df.selectExpr(
        *map(quoted, [*present(df, *_STANDARD_ORDER), *passthrough_cols])
    )


def with_pushdown_barrier(df: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on the named columns (default: all) so they are evaluated once.

    Spark pushes a filter down by inlining the expressions behind its columns. For parsed text this
    skips no data, repeats the parsing, and can grow the generated code past the JVM's compilation
    limit. Filters on a generator's output are not pushed down, and this generator yields exactly
    one row per input row, so the data is unchanged.
    """
    struct_fields = ", ".join(map(quoted, names or df.columns))
    other_cols = [quoted(name) for name in df.columns if names and name not in names]
    barrier_df = df.selectExpr(*other_cols, f"inline(array(struct({struct_fields})))")
    return barrier_df.selectExpr(*map(quoted, df.columns))


def valid_utf8_exprs(df: DataFrame) -> dict[str, str]:
    """Map each column name to a SQL expression, replacing invalid UTF-8 in strings with U+FFFD."""
    return {
        name: f"make_valid_utf8({quoted(name)})" if dtype == "string" else quoted(name)
        for name, dtype in df.dtypes
    }
