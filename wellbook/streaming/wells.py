"""Streaming jobs that maintain well-level tables from historical production reports.

Volumes are recomputed for the months or wells affected by a batch, rather than adjusted by deltas,
so a corrected value leaves no residual from the one it replaces. State that is looked up by well is
hash-bucketed by well ID, and each batch reads only the buckets that contain its wells.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    transform,
    unix_micros,
)

from wellbook.functions.periods import (
    month_index_to_date,
    month_index_to_label,
    date_to_month_index,
    month_index_to_year,
)
from wellbook.operators.history import VOLUMES, filings, well_months, with_parent_group
from wellbook.operators.wells import (
    MIN_HIGH_WATER_CUT_RUN,
    high_water_cut_months,
    high_water_cut_runs,
)
from wellbook.storage.keyed_table import KeyedTable
from wellbook.storage.pruning import collect_distinct_periods, build_period_filter
from wellbook.storage.workspace import materialize
from wellbook.streaming.job import StreamJob, upsert_by_precedence

_FILING_COLUMNS = ("row_ord", "idpozo", "anio", "mes")


class _WellMonthStream(StreamJob):
    """Base class for jobs that derive their output from the first filing per well and month."""

    reads = (*_FILING_COLUMNS, "empresa", *VOLUMES)

    def _ledger_table(self, **layout) -> KeyedTable:
        schema = (
            "idpozo bigint, month int, row_ord bigint, prod_pet double, prod_gas double, "
            "prod_agua double, empresa string, boe double, anio int"
        )
        return self.table(
            "well_months", ["idpozo", "month"], schema, sort_by=["month"], **layout
        )

    def _record(
        self,
        ledger: KeyedTable,
        batch_df: DataFrame,
        batch_id: int,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        """Upsert a batch into the ledger and return the inserted or updated well-months."""

        def read_batch_months(version: int) -> DataFrame:
            months = collect_distinct_periods(filings(batch_df, self.settings), "month")
            return ledger.read(version, buckets).filter(_in_months(months))

        incoming_df = well_months(batch_df, self.settings).withColumn(
            "anio", month_index_to_year(col("month"))
        )
        upsert_by_precedence(
            ledger, incoming_df, ["row_ord"], read_batch_months, batch_id
        )
        return ledger.changes_since(batch_id - 1)


class MonthlyProductionStream(_WellMonthStream):
    """Maintains production volumes and reporting well counts per month and company group."""

    @cached_property
    def output(self) -> KeyedTable:
        schema = (
            "anio_mes string, empresa_grupo string, petroleo_m3 double, gas_mm3 double, "
            "agua_m3 double, boe double, pozos_activos bigint"
        )
        return self.table("monthly_production", ["anio_mes", "empresa_grupo"], schema)

    @cached_property
    def _ledger(self) -> KeyedTable:
        return self._ledger_table(partition_by="anio")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        months = collect_distinct_periods(
            self._record(self._ledger, batch_df, batch_id), "month"
        )
        well_months_df = with_parent_group(
            self._ledger.read().filter(_in_months(months)), self.settings
        )
        totals_df = well_months_df.groupBy("month", "empresa_grupo").agg(
            F.sum("prod_pet").alias("petroleo_m3"),
            F.sum("prod_gas").alias("gas_mm3"),
            F.sum("prod_agua").alias("agua_m3"),
            F.sum("boe").alias("boe"),
            count("*").alias("pozos_activos"),
        )
        new_df = totals_df.select(
            month_index_to_label(col("month")).alias("anio_mes"), "*"
        ).drop("month")
        month_labels = [f"{month // 12:04d}-{month % 12 + 1:02d}" for month in months]
        old_df = self.output.read(batch_id - 1).filter(
            build_period_filter("anio_mes", month_labels)
        )
        self.output.revise(old_df, new_df, batch_id)


class WaterAlertStream(_WellMonthStream):
    """Maintains an alert for every run of three or more consecutive months with a high water cut.

    A late report can create, extend, merge, split or delete a well's alerts. Runs without an alert
    are shorter than the minimum length, so a batch reads only a window around each changed month,
    plus all months of any alert containing one. Alerts that are only adjacent to a changed month
    are expanded into months without rereading their full range from the ledger.
    """

    @cached_property
    def output(self) -> KeyedTable:
        schema = (
            "idpozo bigint, desde date, hasta date, meses int, water_cut_max double"
        )
        partitioning = self.by_hash_of("idpozo")
        return self.table(
            "alerts", ["idpozo", "desde"], schema, partition_by=partitioning
        )

    @cached_property
    def _ledger(self) -> KeyedTable:
        return self._ledger_table(partition_by=self.by_hash_of("idpozo"))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = self._ledger.buckets_of(batch_df)
        changes_by_well = self._record(
            self._ledger, batch_df, batch_id, buckets
        ).groupBy("idpozo")
        changed_df = materialize(
            changes_by_well.agg(collect_set("month").alias("changed"))
        )

        start_month = date_to_month_index(col("desde"))
        end_month = date_to_month_index(col("hasta"))
        existing_alerts_df = self.output.read(batch_id - 1, buckets)
        is_affected = exists(
            "changed", lambda month: month.between(start_month - 1, end_month + 1)
        )
        affected_alerts_df = materialize(
            existing_alerts_df.join(changed_df, "idpozo").filter(is_affected)
        )
        alert_months_df = affected_alerts_df.withColumn(
            "month", explode(sequence(start_month, end_month))
        )
        contains_change = exists(
            "changed", lambda month: month.between(start_month, end_month)
        )

        window_radius = MIN_HIGH_WATER_CUT_RUN - 1
        month_windows = transform(
            "changed",
            lambda month: sequence(month - window_radius, month + window_radius),
        )
        lookup_keys_df = alert_months_df.filter(contains_change).select(
            "idpozo", "month"
        )
        lookup_keys_df = lookup_keys_df.union(
            changed_df.select("idpozo", explode(flatten(month_windows)))
        )
        months = collect_distinct_periods(lookup_keys_df, "month")
        ledger_df = self._ledger.read(buckets=buckets).filter(_in_months(months))
        high_cut_df = high_water_cut_months(
            ledger_df.join(lookup_keys_df, ["idpozo", "month"], "semi"), self.settings
        ).union(
            alert_months_df.filter(~contains_change).select(
                "idpozo", "month", "water_cut_max"
            )
        )
        new_alerts_df = high_water_cut_runs(
            high_cut_df.groupBy("idpozo", "month").agg(F.max("cut").alias("cut"))
        )
        self.output.revise(
            affected_alerts_df.select(*existing_alerts_df.columns),
            new_alerts_df,
            batch_id,
        )


class WellStateStream(StreamJob):
    """Maintains each well's reporting date range, latest oil volume and cumulative volumes.

    Corrections take precedence in this job: the most recently entered report is used for each
    month. Subtotals per well and year avoid rereading years that a batch does not affect.
    """

    reads = (*_FILING_COLUMNS, "fechaingreso", "prod_pet", "prod_gas")

    @cached_property
    def output(self) -> KeyedTable:
        schema = (
            "idpozo bigint, primer_mes date, ultimo_mes date, meses bigint, informes bigint, "
            "petroleo_total_m3 double, gas_total_mm3 double, petroleo_ultimo_m3 double"
        )
        return self.table(
            "wells", ["idpozo"], schema, partition_by=self.by_hash_of("idpozo")
        )

    @cached_property
    def _years(self) -> KeyedTable:
        schema = (
            "idpozo bigint, anio int, first int, last int, months bigint, reports bigint, "
            "oil double, gas double, last_oil double"
        )
        partitioning = self.by_hash_of("idpozo")
        return self.table(
            "well_years", ["idpozo", "anio"], schema, partition_by=partitioning
        )

    @cached_property
    def _ledger(self) -> KeyedTable:
        schema = (
            "idpozo bigint, month int, anio int, reports bigint, "
            "latest struct<entered:bigint, row_ord:bigint, prod_pet:double, prod_gas:double>"
        )
        layout = {"partition_by": self.by_hash_of("idpozo"), "sort_by": ["month"]}
        return self.table("well_months", ["idpozo", "anio", "month"], schema, **layout)

    def prepare(self, history_df: DataFrame) -> DataFrame:
        entered_micros = unix_micros("fechaingreso").alias("entered")
        return filings(history_df, self.settings).select(
            "idpozo",
            "month",
            "anio",
            lit(1).cast("bigint").alias("reports"),
            struct(entered_micros, "row_ord", "prod_pet", "prod_gas").alias("latest"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_reports(df: DataFrame) -> DataFrame:
            return df.groupBy("idpozo", "month", "anio").agg(
                F.sum("reports").alias("reports"), F.max("latest").alias("latest")
            )

        buckets = self._ledger.buckets_of(batch_df)
        months = collect_distinct_periods(batch_df, "month")
        existing_df = self._ledger.read(batch_id - 1, buckets).filter(
            _in_months(months)
        )
        matched_df = _semi_join(existing_df, batch_df, "idpozo", "month")
        self._ledger.upsert(
            aggregate_reports(matched_df.unionByName(batch_df)), batch_id
        )

        changed_df = self._ledger.changes_since(batch_id - 1)
        affected_years_df = self._ledger.read(buckets=buckets).filter(
            _build_ledger_year_filter(months)
        )
        subtotals_df = (
            _semi_join(affected_years_df, changed_df, "idpozo", "anio")
            .groupBy("idpozo", "anio")
            .agg(
                F.min("month").alias("first"),
                F.max("month").alias("last"),
                count("*").alias("months"),
                F.sum("reports").alias("reports"),
                F.sum("latest.prod_pet").alias("oil"),
                F.sum("latest.prod_gas").alias("gas"),
                max_by("latest.prod_pet", "month").alias("last_oil"),
            )
        )
        self._years.upsert(subtotals_df, batch_id)

        well_states_df = (
            _semi_join(self._years.read(buckets=buckets), changed_df, "idpozo")
            .groupBy("idpozo")
            .agg(
                month_index_to_date(F.min("first")).alias("primer_mes"),
                month_index_to_date(F.max("last")).alias("ultimo_mes"),
                F.sum("months").alias("meses"),
                F.sum("reports").alias("informes"),
                F.sum("oil").alias("petroleo_total_m3"),
                F.sum("gas").alias("gas_total_mm3"),
                max_by("last_oil", "last").alias("petroleo_ultimo_m3"),
            )
        )
        self.output.upsert(well_states_df, batch_id)


class NewWellsStream(StreamJob):
    """Maintains the number of new wells per start month and company group.

    A late report can give a well an earlier start month or a different group, in which case the
    well is counted under the new key instead.
    """

    reads = (*_FILING_COLUMNS, "empresa")

    @cached_property
    def output(self) -> KeyedTable:
        schema = "anio_mes_inicio string, empresa_grupo string, pozos_nuevos bigint"
        key = ["anio_mes_inicio", "empresa_grupo"]
        partitioning = self.by_hash_of("empresa_grupo")
        return self.table("new_wells", key, schema, partition_by=partitioning)

    @cached_property
    def _wells(self) -> KeyedTable:
        schema = "idpozo bigint, month int, row_ord bigint, empresa string"
        return self.table(
            "wells", ["idpozo"], schema, partition_by=self.by_hash_of("idpozo")
        )

    def prepare(self, history_df: DataFrame) -> DataFrame:
        return filings(history_df, self.settings).select(
            "idpozo", "month", "row_ord", "empresa"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._wells.read(batch_id - 1, self._wells.buckets_of(batch_df))
        matched_df = existing_df.join(
            batch_df.select("idpozo").distinct(), "idpozo", "semi"
        )
        well_starts_df = (
            matched_df.union(batch_df)
            .groupBy("idpozo")
            .agg(
                F.min("month").alias("month"),
                F.min("row_ord").alias("row_ord"),
                min_by("empresa", "row_ord").alias("empresa"),
            )
        )
        self._wells.revise(matched_df, well_starts_df, batch_id)

        changed_df = self._wells.changes_since(batch_id - 1)
        superseded_df = existing_df.join(changed_df, "idpozo", "semi")
        deltas_df = materialize(
            self._tally(changed_df, +1).union(self._tally(superseded_df, -1))
        )
        key = self.output.key
        old_df = _semi_join(
            self.output.read(batch_id - 1, self.output.buckets_of(deltas_df)),
            deltas_df,
            *key,
        )
        counts_df = (
            old_df.union(deltas_df)
            .groupBy(*key)
            .agg(F.sum("pozos_nuevos").alias("pozos_nuevos"))
        )
        self.output.revise(old_df, counts_df.filter(col("pozos_nuevos") > 0), batch_id)

    def _tally(self, wells_df: DataFrame, weight: int) -> DataFrame:
        with_group_df = with_parent_group(wells_df, self.settings)
        deltas_df = with_group_df.select(
            month_index_to_label(col("month")), "empresa_grupo", lit(weight)
        )
        return deltas_df.toDF(*self.output.key, "pozos_nuevos")


def _semi_join(left_df: DataFrame, right_df: DataFrame, *key: str) -> DataFrame:
    """Return the rows of ``left_df`` whose join key exists in ``right_df``."""
    return left_df.join(right_df.select(*key).distinct(), list(key), "semi")


def _build_ledger_year_filter(months: list[int]) -> Column:
    """Build a ledger filter for the years containing the given month indexes."""
    return build_period_filter("anio", sorted({month // 12 for month in months}))


def _in_months(months: list[int]) -> Column:
    """Build a ledger filter for the given month indexes, with a year predicate for pruning."""
    return _build_ledger_year_filter(months) & build_period_filter("month", months)
