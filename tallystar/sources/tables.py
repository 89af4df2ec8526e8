"""Read input tables with their declared schemas."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamReader

from tallystar.schemas import Table, require_columns
from tallystar.sources.columns import (
    SUSPECT_FILE,
    require_columns_in_all_files,
    require_columns_in_file,
    build_sentinel_schema,
    has_sentinel_value,
)
from tallystar.sources.store import Store

_BYTES_PER_BATCH = 64 << 30


class Source:
    """A folder of input tables.

    Each table is either published by another job or stored as a `<name>.parquet` file or folder.
    Its files are listed once, so all reads from the same Source see the same rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.published = Store(spark, root)
        self.folder = self.published.folder
        self._opened: dict[Table, DataFrame] = {}
        self._verified: set[tuple[Table, str]] = set()

    def has(self, table: Table) -> bool:
        return self.published.has(table.name) or self.folder.exists(_file_name(table))

    def read(self, table: Table, *columns: str) -> DataFrame:
        """Read the given columns (all by default), raising if any file is missing one."""
        if table not in self._opened:
            self._opened.setdefault(table, self._open(table))
        required = columns or table.columns
        if unverified := [
            name for name in required if (table, name) not in self._verified
        ]:
            self._verified.update(
                (table, name) for name in self._verify(table, unverified)
            )
        return self._opened[table].selectExpr(*required)

    def stream(
        self, table: Table, *columns: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream columns from a table's new files. Check batches with `validate_batch_columns`."""
        required = columns or table.columns
        if self.published.has(table.name):
            self.read(table, *required)
            folders = self.published.folders(table.name) or [_file_name(table)]
        else:
            folders = [self._existing(table)]
        reader = create_stream_reader(self.spark, files_per_batch).schema(
            build_sentinel_schema(table)
        )
        # The file stream source rejects a single file or multiple folders unless given as a glob.
        df = reader.parquet(self.folder.path("{" + ",".join(folders) + "}"))
        suspect_path = when(
            has_sentinel_value(table, required), col("_metadata.file_path")
        )
        return df.select(
            *required,
            suspect_path.alias(SUSPECT_FILE, metadata={"needed": list(required)}),
        )

    def _open(self, table: Table) -> DataFrame:
        if self.published.has(table.name):
            return self.published.read(table.name)
        return self.spark.read.schema(table.ddl).parquet(
            self.folder.path(self._existing(table))
        )

    def _existing(self, table: Table) -> str:
        if not self.folder.exists(_file_name(table)):
            raise FileNotFoundError(
                f"{self.folder.path(_file_name(table))} does not exist"
            )
        return _file_name(table)

    def _verify(self, table: Table, required: Sequence[str]) -> Sequence[str]:
        """Return the columns confirmed in every file, raising if a required one is missing."""
        df = self._opened[table]
        if self.published.has(table.name):
            require_columns(table.name, df.columns, required)
            return df.columns
        files = df._jdf.inputFiles()
        if len(files) == 1:
            return require_columns_in_file(self.spark, files[0], required)
        require_columns_in_all_files(
            self.spark, table, self.folder.path(_file_name(table)), required
        )
        return required


def get_table_fingerprint(store: Store, table: Table) -> str | None:
    """Return a change-detection fingerprint for an input table, or None if it does not exist."""
    if store.has(table.name):
        return sha256(" ".join(store.folders(table.name)).encode()).hexdigest()
    if store.folder.exists(_file_name(table)):
        name = _file_name(table)
        return (
            f"{store.folder.size(name)} bytes at {store.folder.modification_time(name)}"
        )
    return None


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader with bounded batches, overriding `maxFileAge` so no old file is skipped."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)


def _file_name(table: Table) -> str:
    return f"{table.name}.parquet"
