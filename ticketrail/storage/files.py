"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wraps the Hadoop file system for ``location``, using the same configuration as the session's readers."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the full paths that match ``pattern`` under ``folder``."""
        matches = self._system.globStatus(
            self._path(f"{escape_glob(folder)}/{pattern}")
        )
        return [match.getPath().toString() for match in matches or ()]

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of the file or directory at ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def move_into(self, path: str, folder: str) -> None:
        """Move ``path`` into ``folder``, keeping its base name."""
        source = self._path(path)
        self._system.mkdirs(self._path(folder))
        if not self._system.rename(source, self._path(f"{folder}/{source.getName()}")):
            raise OSError(f"Could not move {path} into {folder}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)
