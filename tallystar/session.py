"""Helpers for creating a Spark session and sharing it between the steps of a job."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates several hundred classes, which a stream reuses in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session: local if `local_cores` is set, else on the spark-submit master."""
    builder = SparkSession.builder.appName("tallystar").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.driver.host": "127.0.0.1",
                "spark.driver.bindAddress": "127.0.0.1",
                "spark.driver.memory": "4g",
                "spark.log.level": "ERROR",
                "spark.sql.shuffle.partitions": local_cores,
            }
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH, e.g. when running from a source checkout.

    Executors on other machines need it installed or shipped with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parents[1])
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    steps = list(steps)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
