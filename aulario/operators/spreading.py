"""Helpers for parallelizing work whose cost is not reflected in its input size."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

COPIES_PER_RUN = 100_000
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique key if it has fewer partitions than there are cores.

    Useful before expensive per-row work. Large inputs are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def repeat_rows(
    df: DataFrame, num_copies: Column, run: int = COPIES_PER_RUN
) -> DataFrame:
    """Repeat each row ``num_copies`` times, in chunks of up to ``run`` spread across tasks."""
    chunks = (
        df.withColumn("_times", num_copies)
        .filter(col("_times") > 0)
        .withColumn("_made", explode(sequence(lit(0), col("_times") - 1, lit(run))))
    )
    chunk_size = least(col("_times") - col("_made"), lit(run)).cast("int")
    return (
        chunks.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
        )
        .withColumn("_copy", explode(array_repeat(lit(0), chunk_size)))
        .select(*df.columns)
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently to keep the cluster busy.

    Jobs inherit the caller's job group and tags. Errors are raised only after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
