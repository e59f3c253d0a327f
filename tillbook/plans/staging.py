"""Materialising intermediate results in the cluster's shared folder, and
running independent jobs side by side.

A reliable `checkpoint()` computes its input twice (once for the action, once
to save it) unless it is cached.  Writing the result once as Parquet and
reading it back cuts the lineage the same way, survives lost executors, and
costs one computation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to `folder` (which must not exist) and read it back."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_together(spark: SparkSession, jobs: Iterable[Callable[[], T]], width: int) -> list[T]:
    """Run independent jobs in up to `width` threads and return their results
    in order, so that short Spark jobs fill executors that others leave idle.

    After one fails no other is started; its error is raised once those under
    way have ended."""
    failed = Event()

    def run(job: Callable[[], T]) -> T | None:
        if failed.is_set():
            return None
        try:
            return job()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(width) as pool:
        # Each thread gets its own copy of the caller's local properties.
        running = [pool.submit(inheritable_thread_target(spark)(partial(run, job))) for job in jobs]
    return [job.result() for job in running]
