"""Read and compare run manifests, which record coverage and outputs for dashboards and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_concat,
    map_from_arrays,
)

from wellbook.functions.numbers import percentage
from wellbook.publishing.edition import MANIFEST_FILE, get_archive_path
from wellbook.storage.files import join, literal

MANIFEST_SCHEMA = (
    "ejecutado_utc string, periodo_desde string, periodo_hasta string, registros bigint, "
    "pozos bigint, empresas bigint, yacimientos bigint, tablas map<string,bigint>, fuente string"
)

_TOTAL_COLUMNS = ("registros", "pozos", "empresas", "yacimientos")


def read_manifest(
    spark: SparkSession, folder: str, archived_number: int | None = None
) -> DataFrame:
    """Read the current manifest in ``folder``, or an archived edition's, as a single row."""
    path = (
        join(folder, MANIFEST_FILE)
        if archived_number is None
        else get_archive_path(folder, archived_number)
    )
    return spark.read.schema(MANIFEST_SCHEMA).json(
        literal(path), multiLine=True, mode="FAILFAST"
    )


def compare_manifests(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare the totals and table row counts of two manifests, and flag decreases.

    A table missing from the new manifest counts as a decrease.
    """

    def unpivot_metrics(manifest: DataFrame, value_col: str) -> DataFrame:
        totals = map_from_arrays(lit(list(_TOTAL_COLUMNS)), array(*_TOTAL_COLUMNS))
        return manifest.select(
            explode(map_concat(totals, "tablas")).alias("medida", value_col)
        )

    before, after = col("antes"), col("despues")
    joined_df = unpivot_metrics(old_df, "antes").join(
        unpivot_metrics(new_df, "despues"), "medida", "full"
    )
    return joined_df.select(
        "*",
        (after - before).alias("diferencia"),
        percentage(after - before, before).alias("cambio_pct"),
        coalesce(after < before, before.isNotNull()).alias("disminuye"),
    )
