"""Helpers for sizing partitions and running Spark jobs concurrently."""

import math
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Sorting this many narrow rows takes about 100 MB of memory.
ROWS_PER_TASK = 750_000

Result = TypeVar("Result")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count that uses every core, with at most `ROWS_PER_TASK` rows per task.

    Spark sizes partitions by compressed bytes, which are very small for narrow rows, and never
    exceeds the session's partition count. This triggers a count, so pass a plain scan.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(df.count() / ROWS_PER_TASK))


def repartition_for_expansion(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` across all shuffle partitions, ahead of a step that multiplies rows.

    Without an explicit count, AQE would coalesce partitions based on their pre-expansion size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)


@contextmanager
def alongside(
    spark: SparkSession, work: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run `work` in a background thread during the `with` block, in the same scratch scope.

    If the block exits first, for example on failure, the background Spark jobs are cancelled.
    """
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex

    @inheritable_thread_target(spark)
    def run_with_job_tag() -> Result:
        sc.addJobTag(job_tag)
        return work()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(copy_context().run, run_with_job_tag)
        try:
            yield future
        finally:
            while not future.done():
                sc.cancelJobsWithTag(job_tag)
                wait([future], timeout=0.2)
