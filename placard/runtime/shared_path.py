"""Lightweight metadata operations through the Hadoop FileSystem API, using Spark's configuration."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a local disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_empty(self) -> bool:
        """Return whether the folder is missing or empty."""
        return (
            not self.exists()
            or not self._files.listStatusIterator(self._path).hasNext()
        )

    def entry_names(self) -> list[str]:
        """Return the sorted names of the folder's direct children. Intended for small folders only."""
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str, staging_path: "SharedPath") -> None:
        """Create this file atomically by writing and renaming ``staging_path``. The file must not already exist."""
        stream = self._files.create(staging_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._files.mkdirs(self._path.getParent())
        if self.exists() or not self._files.rename(staging_path._path, self._path):
            raise FileExistsError(f"{self.qualified()} was written by another job")

    def remove_tree(self) -> None:
        self._files.delete(self._path, True)
