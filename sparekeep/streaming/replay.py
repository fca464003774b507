"""Replay a stored table through a streaming job to test the job before deployment."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.sources.scratch import create_scratch_folder
from sparekeep.sources.warehouse import Warehouse
from sparekeep.streaming.job import StreamJob, read_file_stream


def replay(
    df: DataFrame,
    job_factory: Callable[[DataFrame, Warehouse], StreamJob],
    warehouse: Warehouse,
    num_batches: int = 3,
) -> DataFrame:
    """Stream `df` as files in several out-of-order micro-batches and return the job's output.

    Halfway through, the job is stopped and restarted from its checkpoint.
    """
    spark = df.sparkSession
    staging_dir = create_scratch_folder(spark)
    input_dir = create_scratch_folder(spark)
    batched_df = df.withColumn(
        "delivery", F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    )
    batched_df.write.parquet(staging_dir.uri, mode="append", partitionBy="delivery")
    partitions = staging_dir.names()
    files_per_batch = max(
        (len((staging_dir / name).names()) for name in partitions), default=1
    )

    midpoint = (len(partitions) + 1) // 2
    for run_partitions in (partitions[:midpoint], partitions[midpoint:]):
        for name in run_partitions:
            (staging_dir / name).move_to(input_dir / name)
        job = job_factory(
            read_file_stream(spark, input_dir, df.schema, files_per_batch), warehouse
        )
        job.catch_up()
    return job.output.read()
