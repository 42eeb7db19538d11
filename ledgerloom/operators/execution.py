"""Helpers for materialization, caching, repartitioning and concurrent Spark actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_scratch_path

Result = TypeVar("Result")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read them back.

    The result survives executor loss. Spark also gets accurate size statistics, so a later join
    broadcasts it only if it really is small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_task_count(df: DataFrame) -> int:
    """Return the number of input partitions or the default parallelism, whichever is larger."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def spread(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan across all cores, for rows that are expensive to decode.

    Compressed payloads produce few file splits. A scan with more partitions than cores is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if estimate_task_count(df) > parallelism
        else df.repartition(parallelism, unique_column)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all of them before raising the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
