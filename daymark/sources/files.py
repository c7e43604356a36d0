"""Access to small files through the Hadoop FileSystem that Spark uses for a path, such as HDFS or an object store."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """Lists, reads and creates files under ``root``. Existing files are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._new_path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._file_system.makeQualified(self._new_path(root)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and folders that match a glob pattern."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        with closing(self._file_system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"Another writer has already published {self.root}/{name}"
            )

    def _path(self, name: str):
        return self._new_path(f"{self.root}/{name}")

    def _matches(self, pattern: str):
        return self._file_system.globStatus(self._path(pattern)) or []
