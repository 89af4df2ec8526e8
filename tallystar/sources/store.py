"""Publish tables atomically so that an interrupted job never exposes partial results.

Every write goes to a new folder. A small JSON manifest, the release, lists the folders that make up
each table, and a job's writes become visible together when it commits the next release. No data is
overwritten or deleted, so a job can read the table it is replacing and concurrent readers keep
their snapshot. For external tools, `current/<table>` lists a table's folders at a stable path.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallystar.sources.files import Folder
from tallystar.sources.scratch import new_folder

log = logging.getLogger(__name__)

MAX_FOLDERS = 16

_RELEASES = "_releases"
_RELEASE_FILE = "release.json"
_CURRENT = "current"
_DATA = "data"
_PART = "part"
_COMMIT_ATTEMPTS = 50


class ConcurrentUpdateError(RuntimeError):
    """Raised when a commit conflicts with another job's concurrent commit."""


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


class Store:
    """A snapshot of a folder's published tables, taken on open, plus this job's own writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        _, release = self._latest_release()
        self.progress: dict = release["progress"]
        self._opened: dict[str, dict] = release["tables"]
        self._tables = dict(self._opened)
        self._notes: dict[str, object] = {}

    def names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def is_partitioned(self, name: str) -> bool:
        return any(map(_get_partition_value, self.folders(name)))

    def folders(self, name: str, parts: Collection | None = None) -> list[str]:
        """Return a table's relative folder paths, optionally only those that may hold `parts`."""
        folders = self._table(name)["folders"] if self.has(name) else []
        if parts is None:
            return folders
        partition_values = {None, *map(str, parts)}
        return [
            folder
            for folder in folders
            if _get_partition_value(folder) in partition_values
        ]

    def paths(self, name: str) -> list[str]:
        """Return the full paths of a table's data folders, for external readers."""
        return [self.folder.path(folder) for folder in self._table(name)["folders"]]

    def read(self, name: str, parts: Collection | None = None) -> DataFrame:
        """Read a table, optionally pruned to the folders that may hold the given partitions."""
        return self._load(name, self.folders(name, parts))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        partition: Column | None = None,
        parts: Collection | None = None,
        file_format: FileFormat = PARQUET,
        schema: StructType | None = None,
    ) -> None:
        """Replace the data in `read(name, parts)` with `rows`; `schema` sets the read schema."""
        replaced_folders = set(self.folders(name, parts))
        retained_folders = [
            folder for folder in self.folders(name) if folder not in replaced_folders
        ]
        new_folders = self._write(name, rows, partition, file_format)
        self._record(
            name, schema or rows.schema, retained_folders + new_folders, file_format
        )

    def append(
        self, name: str, rows: DataFrame, *, partition: Column | None = None
    ) -> DataFrame:
        """Append `rows` to a table, creating it if needed, and return the written rows."""
        new_folders = self._write(name, rows, partition)
        appended_rows = self.spark.read.load(
            list(map(self.folder.path, new_folders)), "parquet", rows.schema
        )
        if partition is None and appended_rows.isEmpty():
            new_folders = []
        if new_folders or not self.has(name):
            self._record(
                name, rows.schema, self._compacted(name, partition) + new_folders
            )
        return appended_rows

    def distribute(
        self,
        rows: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        *,
        append: bool = False,
    ) -> dict[str, DataFrame]:
        """Write several tables in one pass, routing each row to the table named by `destination`.

        `columns_by_table` lists each table's columns. Returns the written rows by table name.
        """
        new_folders = self._write("-".join(columns_by_table), rows, destination)
        rows_by_table = {}
        for name, table_columns in columns_by_table.items():
            retained_folders = self._compacted(name, lit(name)) if append else []
            table_folders = [
                folder for folder in new_folders if _get_partition_value(folder) == name
            ]
            schema = StructType([rows.schema[column] for column in table_columns])
            self._record(name, schema, retained_folders + table_folders)
            rows_by_table[name] = self._load(name, table_folders)
        return rows_by_table

    def start_over(self, name: str) -> None:
        """Drop a table from this snapshot. Other readers still see it until the next commit."""
        self._tables.pop(name, None)

    def note(self, key: str, value: object) -> None:
        """Set a job's `progress` marker, to be committed atomically with its writes."""
        self.progress[key] = self._notes[key] = value

    def commit(self) -> None:
        """Atomically publish all pending writes and progress markers."""
        all_tables = self._opened | self._tables
        changed_tables = [
            name
            for name in all_tables
            if self._tables.get(name) is not self._opened.get(name)
        ]
        for _ in range(_COMMIT_ATTEMPTS):
            version, release = self._latest_release()
            for name in changed_tables:
                if release["tables"].pop(name, None) != self._opened.get(name):
                    raise ConcurrentUpdateError(
                        f"{name} changed in {self.folder.root}; run again"
                    )
                if self.has(name):
                    release["tables"][name] = self._tables[name]
            release["progress"].update(self._notes)
            next_release = f"{_RELEASES}/{version + 1:010}"
            if self.folder.claim(next_release, _RELEASE_FILE, json.dumps(release)):
                for name in filter(self.has, changed_tables):
                    listing = "".join(f"{path}\n" for path in self.paths(name))
                    self.folder.write_text(f"{_CURRENT}/{name}", listing)
                log.info(
                    "published %s in %s", ", ".join(changed_tables), self.folder.root
                )
                self._opened, self._notes = dict(self._tables), {}
                return
        raise ConcurrentUpdateError(f"could not add a release to {self.folder.root}")

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table, commit, and return the table as written."""
        self.replace(name, rows)
        self.commit()
        return self.read(name)

    def unused_paths(self) -> list[str]:
        """Return folders that no current table references, safe to delete once no job is running."""
        referenced_folders = {
            folder for name in self._tables for folder in self.folders(name)
        }
        return [
            self.folder.path(folder)
            for name in self.folder.names(_DATA)
            for folder in self._partitions(f"{_DATA}/{name}") or [f"{_DATA}/{name}"]
            if folder not in referenced_folders
        ]

    def _table(self, name: str) -> dict:
        if not self.has(name):
            raise FileNotFoundError(f"{name} is not published in {self.folder.root}")
        return self._tables[name]

    def _compacted(self, name: str, partition: Column | None) -> list[str]:
        """Compact partitions with at least MAX_FOLDERS folders and return the table's folders.

        Only the smaller half of the folders is merged, which limits write amplification.
        """
        folders_by_partition = defaultdict(list)
        for folder in self.folders(name):
            folders_by_partition[_get_partition_value(folder)].append(folder)
        small_folders = [
            folder
            for folders in folders_by_partition.values()
            if len(folders) >= MAX_FOLDERS
            for folder in sorted(folders, key=self.folder.size)[: len(folders) // 2 + 1]
        ]
        compacted_folders = (
            self._write(name, self._load(name, small_folders), partition)
            if small_folders
            else []
        )
        replaced_folders = set(small_folders)
        return [
            folder for folder in self.folders(name) if folder not in replaced_folders
        ] + compacted_folders

    def _load(self, name: str, folders: list[str]) -> DataFrame:
        table = self._table(name)
        paths = [self.folder.path(folder) for folder in folders]
        schema = StructType.fromJson(table["schema"])
        return self.spark.read.load(paths, table["format"], schema, **table["options"])

    def _write(
        self,
        prefix: str,
        rows: DataFrame,
        partition: Column | None,
        file_format: FileFormat = PARQUET,
    ) -> list[str]:
        folder = f"{_DATA}/{prefix}-{uuid4().hex}"
        if partition is None:
            writer = rows.write
        else:
            writer = rows.withColumn(_PART, partition).write.partitionBy(_PART)
        writer.save(
            self.folder.path(folder), file_format.name, **file_format.write_options
        )
        return [folder] if partition is None else self._partitions(folder)

    def _partitions(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self.folder.names(folder)
            if _get_partition_value(name)
        ]

    def _record(
        self,
        name: str,
        schema: StructType,
        folders: list[str],
        file_format: FileFormat = PARQUET,
    ) -> None:
        self._tables[name] = {
            "format": file_format.name,
            "options": dict(file_format.read_options),
            "schema": schema.jsonValue(),
            "folders": folders,
        }

    def _latest_release(self) -> tuple[int, dict]:
        versions = self.folder.names(_RELEASES)
        if not versions:
            return 0, {"tables": {}, "progress": {}}
        release_json = self.folder.read_text(
            f"{_RELEASES}/{versions[-1]}/{_RELEASE_FILE}"
        )
        return int(versions[-1]), json.loads(release_json)


def open_target(spark: SparkSession, target: str | None, job_name: str) -> Store:
    """Open a job's output store, defaulting to a new scratch folder if no target is given."""
    return Store(spark, target or new_folder(spark, job_name))


def _get_partition_value(folder: str) -> str | None:
    """Return a folder's partition value, or None if it is unpartitioned and may hold any rows."""
    column, _, value = folder.rpartition("/")[2].partition("=")
    return value if column == _PART else None
