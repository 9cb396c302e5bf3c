"""File utilities for any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed via the session's Hadoop configuration, so schemes like ``s3a://`` work."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def create(self) -> str:
        """Create the folder if it does not exist and return its fully qualified path."""
        self._files.mkdirs(self._path)
        return self._files.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with the given name exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names in the folder that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern))
        ]

    def stamp(self, name: str) -> str:
        """Fingerprint a file or subfolder by path, modification time, byte size and file count."""
        status = self._files.getFileStatus(self._child(name))
        summary = self._files.getContentSummary(self._child(name))
        metadata = (
            status.getModificationTime(),
            summary.getLength(),
            summary.getFileCount(),
        )
        return f"{status.getPath().toString()} {metadata}"

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(str(self._child(name)))
