"""Replay stored data through a streaming job, to backfill or simulate late and out-of-order data.

Data is delivered in waves. The job stops after each wave and resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from wellbook.errors import WellbookError
from wellbook.sources.delivery import Delivery
from wellbook.sources.landing import restore_delivery
from wellbook.storage.files import HadoopFileSystem, join, literal
from wellbook.streaming.job import StreamJob
from wellbook.streaming.landing import LandingStream


def replay_tables(job: StreamJob, *dfs: DataFrame, num_waves: int = 3) -> DataFrame:
    """Stream all rows of ``dfs`` through a new job, out of order, and return its output.

    Rows are assigned to waves by a hash of ``row_ord``, so corrections can precede the originals.
    """
    fs = HadoopFileSystem(job.spark)
    work_folder = _create_work_folder(job)
    streams = []
    for index, df in enumerate(dfs):
        waves_df = df.select(
            *job.reads, pmod(xxhash64("row_ord"), lit(num_waves)).alias("wave")
        )
        waves_df.write.partitionBy("wave").parquet(
            join(work_folder, f"waiting-{index}"), compression="zstd"
        )
        input_folder = join(work_folder, f"inbox-{index}")
        fs.make_folder(input_folder)
        reader = job.spark.readStream.schema(waves_df.drop("wave").schema)
        streams.append(reader.parquet(literal(input_folder), recursiveFileLookup=True))

    for wave in range(num_waves):
        for index in range(len(dfs)):
            staging_folder = join(work_folder, f"waiting-{index}", f"wave={wave}")
            if fs.exists(staging_folder):
                fs.move(
                    staging_folder, join(work_folder, f"inbox-{index}", f"wave-{wave}")
                )
        job.catch_up(*streams)
    return job.output.read()


def replay_delivery(
    job: LandingStream, delivery: Delivery, num_waves: int = 2
) -> DataFrame:
    """Restore an archived delivery to the landing folder in waves and return the job's output."""
    fs = HadoopFileSystem(job.spark)
    staging_folder = join(_create_work_folder(job), "waiting")
    restore_delivery(delivery, staging_folder)
    file_names = fs.names(staging_folder)
    fs.make_folder(job.landing_folder)
    for wave in range(num_waves):
        for name in file_names[wave::num_waves]:
            fs.move(join(staging_folder, name), join(job.landing_folder, name))
        job.catch_up()
    return job.output.read()


def _create_work_folder(job: StreamJob) -> str:
    if job.has_started:
        raise WellbookError(
            f"{job.folder} is in use; a replay would deliver its rows again"
        )
    return HadoopFileSystem(job.spark).make_transient_folder(job.folder).path
