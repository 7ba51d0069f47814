"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves consistently throughout Spark."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def matches(self) -> list[str]:
        """Return the paths matching this glob pattern, in lexicographic order."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def last_match(self) -> str | None:
        """Return the last path in :meth:`matches` without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_whole(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file; fail if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self._path.toString()} already exists")

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)
