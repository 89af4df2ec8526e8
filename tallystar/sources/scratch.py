"""Working space in the folder that the cluster shares, `spark.checkpoint.dir`."""

from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_FREE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    scratch_root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        scratch_root = _create_local_temp_dir().name
    return f"{scratch_root.rstrip('/')}/tallystar/{label}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame backed by the written files.

    The result survives executor loss, returns the same values on every read, and gives Spark
    accurate size statistics for choosing a join strategy.
    """
    return _write_and_reopen(rows, new_folder(rows.sparkSession, "step"))


class Workspace:
    """Context manager for a temporary folder of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder = new_folder(spark, "work")

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`. The result is readable until the workspace is closed."""
        return _write_and_reopen(rows, f"{self._own_folder}/{uuid4().hex}")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        """Delete the folder. Its name is unique, so it contains only this workspace's data."""
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._own_folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_reopen(rows: DataFrame, path: str) -> DataFrame:
    """Write Parquet and read it back, letting Spark clean up shuffle files it no longer needs."""
    spark = rows.sparkSession
    cleanup_was_disabled = spark.conf.get(_FREE_SHUFFLES_SETTING) == "false"
    if cleanup_was_disabled:
        spark.conf.set(_FREE_SHUFFLES_SETTING, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_FREE_SHUFFLES_SETTING, "false")
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _create_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tallystar-", ignore_cleanup_errors=True)
