"""Small-file I/O for a directory on any Hadoop-compatible file system."""

import threading
import uuid
from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

# Some file systems let a rename overwrite an existing file, so lock around the check and rename.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory wrapper that contains all of the library's direct Hadoop FileSystem calls."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        parts = urlsplit(self._files.makeQualified(self._path).toUri().toString())
        self.uri = f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"

    def create_temporary(self) -> Callable[[], object]:
        """Create the directory, which must not exist, and delete it when the application exits.

        Returns a callback that deletes it early. This class cannot delete any other directory.
        """
        if self._files.exists(self._path):
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        return lambda: self._files.delete(self._path, True)

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._child(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            if self._files.exists(target_path) or not self._files.rename(
                temp_path, target_path
            ):
                raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._path_type(self._path, name)
