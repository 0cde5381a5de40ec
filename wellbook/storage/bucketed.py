"""Bucketed Parquet folders that preserve hash partitioning across Spark applications.

Spark reads bucketing metadata only from its catalog, so each folder is registered as an external
table just long enough to plan a write or a scan. Dropping the table leaves its files in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from wellbook.columns import BUCKET

# Spark's limit on the number of buckets per table.
MAX_BUCKETS = 100_000

# Spark treats a table's path as a glob pattern unless this option is disabled.
_NO_GLOB_OPTIONS = {"__globPaths__": "false"}


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write a new folder with one file per bucket, shuffling only if the partitioning differs."""
    partitioned_df = df.withColumnRenamed(key, BUCKET).repartition(num_buckets, BUCKET)
    with _temp_table_name(df.sparkSession) as table_name:
        writer = partitioned_df.write.bucketBy(num_buckets, BUCKET)
        writer.saveAsTable(
            table_name, "parquet", path=path, compression="zstd", **_NO_GLOB_OPTIONS
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    num_buckets: int,
    options: Mapping[str, str],
) -> DataFrame:
    """Read a bucketed folder so that grouping or joining on ``key`` needs no shuffle.

    Unions of these scans also avoid a shuffle. This is why the key is stored under a common name:
    Spark treats bucket columns named differently across tables as different partitionings.
    """
    option_items = {**options, **_NO_GLOB_OPTIONS, "path": path}.items()
    options_sql = ", ".join(
        f"{_quote_sql_string(option)} {_quote_sql_string(value)}"
        for option, value in option_items
    )
    stored_fields = [
        StructField(BUCKET if f.name == key else f.name, f.dataType) for f in schema
    ]
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({StructType(stored_fields).toDDL()}) USING parquet "
            f"CLUSTERED BY ({BUCKET}) INTO {num_buckets} BUCKETS OPTIONS ({options_sql})"
        )
        return spark.table(table_name).withColumnRenamed(BUCKET, key)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"wellbook_bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
