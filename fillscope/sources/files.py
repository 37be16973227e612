"""File operations used by tables, for any Hadoop-compatible file system."""

import uuid
from os import PathLike

from pyspark.sql import SparkSession


class Folder:
    """A folder on one of the session's Hadoop file systems. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(hadoop_path).toString()

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def names(self, subfolder: str) -> list[str]:
        """Return a subfolder's sorted, non-hidden entry names, or ``[]`` if it does not exist."""
        path = self._resolve(subfolder)
        if not self._system.exists(path):
            return []
        # Concatenate the paths in the JVM to avoid one Py4J round trip per entry.
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        entries = file_util.stat2Paths(self._system.listStatus(path))
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(entries).mkString("\n")
        )
        names = (line.rpartition("/")[2] for line in listing.splitlines())
        return sorted(name for name in names if not name.startswith("."))

    def create(self, name: str, content: str | bytes = "") -> None:
        """Atomically create a small file, or raise ``FileExistsError`` if it already exists.

        Writes a hidden temporary file and renames it, as Spark's own streaming logs do. Only one
        writer can succeed on HDFS and other file systems with atomic renames.
        """
        target_path = self._resolve(name)
        temp_path = self._path_class(target_path.getParent(), f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def read(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._resolve(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()
