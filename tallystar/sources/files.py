"""Hadoop FileSystem helpers for file operations that Spark's DataFrame API does not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on the cluster's file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, rel_path: str) -> str:
        return f"{self.root}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        return self._fs.exists(self._at(rel_path))

    def names(self, rel_path: str) -> list[str]:
        """Return a subfolder's sorted, non-hidden entry names, or [] if it does not exist."""
        if not self.exists(rel_path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._at(rel_path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file directly in this folder."""
        entries = (
            entry for entry in self._fs.listStatus(self._at("")) if entry.isFile()
        )
        sizes = {entry.getPath().getName(): entry.getLen() for entry in entries}
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def size(self, rel_path: str) -> int:
        """Return the total size in bytes of all files at or under a path."""
        return self._fs.getContentSummary(self._at(rel_path)).getLength()

    def modification_time(self, rel_path: str) -> int:
        return self._fs.getFileStatus(self._at(rel_path)).getModificationTime()

    def read_text(self, rel_path: str) -> str:
        stream = self._fs.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str) -> None:
        stream = self._fs.create(self._at(rel_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, folder: str, file_name: str, text: str) -> bool:
        """Atomically create a subfolder with the given file; return False if another writer won.

        A local file rename would silently overwrite another writer's file. A folder rename cannot
        replace a non-empty folder, locally or on HDFS, so exactly one concurrent writer succeeds.
        """
        parent, _, name = folder.rpartition("/")
        token = uuid4().hex
        staging_folder = f"{parent}/_{name}.{token}"
        self.write_text(f"{staging_folder}/{file_name}", text)
        self.write_text(f"{staging_folder}/_{token}", "")
        if not self.exists(folder):
            self._fs.rename(self._at(staging_folder), self._at(folder))
        return self.exists(f"{folder}/_{token}")

    def _at(self, rel_path: str):
        return self._path_class(self.path(rel_path))


def read_parquet_columns(spark: SparkSession, uri: str) -> list[str]:
    """Return a Parquet file's column names, plus the `name=value` partition columns in its path."""
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    reader_class = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    reader = reader_class.open(spark._jsc.hadoopConfiguration(), path)
    try:
        schema = reader.getFileMetaData().getSchema()
        data_columns = [
            schema.getFieldName(index) for index in range(schema.getFieldCount())
        ]
    finally:
        reader.close()
    return data_columns + [
        segment.partition("=")[0] for segment in uri.split("/") if "=" in segment
    ]
