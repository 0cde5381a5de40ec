"""Definitions of the nine published tables: names, build functions and sort orders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, desc, lit

from wellbook.columns import present
from wellbook.functions.numbers import total
from wellbook.operators import quality, tables
from wellbook.settings import Settings


@dataclass(frozen=True)
class PublishedTable:
    """Definition of a published table. To publish an additional table, pass its definition to a run.

    Attributes:
        name: The name of the table and of its file or folder.
        build: Builds the table from the fact rows.
        control: The column summed to produce a control total for the written rows.
        order: The sort columns; missing columns are ignored.
        descending: The column in ``order``, if any, to sort in descending order.
        essential: Whether a failure aborts the run rather than only being reported.
        from_rollup: Builds the same table from the fact rollup, if the run has one.
        from_months: Builds the same table from monthly fact totals, if the run has them.
    """

    name: str
    build: Callable[[DataFrame, Settings], DataFrame]
    control: str
    order: tuple[str, ...] = ()
    descending: str | None = None
    essential: bool = False
    from_rollup: Callable[[DataFrame, Settings], DataFrame] | None = None
    from_months: Callable[[DataFrame, Settings], DataFrame] | None = None

    def sort_order(self, df: DataFrame) -> list[Column]:
        """Return the sort expressions used when writing the table."""
        sort_columns = present(df, *self.order)
        return [
            desc(name) if name == self.descending else asc(name)
            for name in sort_columns
        ]

    def measures(self, df: DataFrame) -> tuple[Column, Column]:
        """Return aggregates for the row count and the control total (0 if its column is missing)."""
        control_col = col(self.control) if self.control in df.columns else lit(None)
        return count("*").alias("filas"), total(control_col.cast("double")).alias(
            "control"
        )


MONTHLY_PRODUCTION = PublishedTable(
    "01_produccion_mensual",
    lambda facts_df, _: tables.monthly_production(facts_df),
    control="boe",
    order=("anio_mes", "empresa_grupo"),
    from_months=lambda monthly_df, _: tables.monthly_production(
        monthly_df, totalled=True
    ),
)
FIELD_PRODUCTION = PublishedTable(
    "02_por_yacimiento",
    lambda facts_df, _: tables.field_production(facts_df),
    control="boe",
    order=("boe", "yacimiento", "empresa_grupo", "anio"),
    descending="boe",
    from_rollup=lambda rollup_df, _: tables.field_production(rollup_df),
)
TOP_WELLS = PublishedTable(
    "03_top_pozos",
    tables.top_wells,
    control="boe_acumulado",
    order=("rank",),
    from_rollup=partial(tables.top_wells, rolled_up=True),
)
WELL_EFFICIENCY = PublishedTable(
    "04_eficiencia_pozos",
    tables.well_efficiency,
    control="meses",
    order=("pozo_id", "empresa_grupo", "yacimiento"),
    from_rollup=partial(tables.well_efficiency, rolled_up=True),
)
MARKET_SHARE = PublishedTable(
    "05_market_share",
    tables.market_share,
    control="boe",
    order=("anio", "market_share_pct", "empresa_grupo"),
    descending="market_share_pct",
    from_rollup=partial(tables.market_share, rolled_up=True),
)
NEW_WELLS = PublishedTable(
    "06_nuevos_pozos",
    lambda facts_df, _: tables.new_wells(facts_df),
    control="pozos_nuevos",
    order=("anio_mes_inicio", "empresa_grupo"),
    from_rollup=lambda rollup_df, _: tables.new_wells(rollup_df),
)
DETAIL = PublishedTable(
    "07_raw_filtrado", lambda facts_df, _: facts_df, control="boe", essential=True
)
DECLINE_CURVES = PublishedTable(
    "08_declinacion_cohortes",
    tables.decline_curves,
    control="pozos_en_muestra",
    order=("cohorte", "mes_vida"),
    from_months=partial(tables.decline_curves, totalled=True),
)
QUALITY_REPORT = PublishedTable(
    "09_data_quality", quality.run_checks, control="registros_afectados", essential=True
)

# Tables that have a company group column.
GROUPED_TABLES = (
    MONTHLY_PRODUCTION,
    FIELD_PRODUCTION,
    TOP_WELLS,
    WELL_EFFICIENCY,
    MARKET_SHARE,
    NEW_WELLS,
    DETAIL,
)
TABLES = (*GROUPED_TABLES, DECLINE_CURVES, QUALITY_REPORT)
