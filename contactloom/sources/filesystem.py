"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    path: str
    size: int
    modified_ms: int


class Location:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def require_unused(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        self.require_unused()
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this path. Use only on folders created by the current run."""
        self._fs.delete(self._path, True)

    def uri(self) -> str:
        """Return the URI in the form Spark reports as the source path of the rows it reads."""
        return self._spark._jvm.org.apache.hadoop.fs.Path(str(self)).toUri().toString()

    def files(self) -> Iterator[FileEntry]:
        """Recursively list the files at this path, including hidden and empty ones."""
        pending = [self._fs.getFileStatus(self._path)]
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending += self._fs.listStatus(status.getPath())
            else:
                path = status.getPath().toString()
                yield FileEntry(path, status.getLen(), status.getModificationTime())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def copy_to(self, target: "Location") -> None:
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(self._fs, self._path, target._fs, target._path, False, self._fs.getConf())

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self} already exists")
