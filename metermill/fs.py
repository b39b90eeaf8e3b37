"""Folder operations on the cluster's file system (HDFS, object stores, local).

Only metadata calls run on the driver: existence checks, listings, renames
and markers. Data always moves through Spark readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem calls for paths of one session."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        # Looked up once: each part of a Java name costs a search through the whole class path.
        self._new_path = self._jvm.org.apache.hadoop.fs.Path

    def _path(self, path: str):
        return self._new_path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        """Move ``src`` to ``dst``; the parent of ``dst`` is created; ``dst`` must not exist."""
        fs = self._fs(src)
        target = self._path(dst)
        if fs.exists(target):
            raise FileExistsError(dst)
        fs.mkdirs(target.getParent())
        if not fs.rename(self._path(src), target):
            raise OSError(f"could not move {src} to {dst}")

    def try_rename(self, src: str, dst: str) -> bool:
        """Move ``src`` to ``dst``; False if someone else moved it first."""
        try:
            self.rename(src, dst)
        except Exception:
            if self.exists(src):
                raise
            return False
        return True

    def list_names(self, path: str, dirs_only: bool = False) -> list[str]:
        """Names of the entries directly under ``path``; empty if it does not exist."""
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            if dirs_only and not status.isDirectory():
                continue
            out.append(status.getPath().getName())
        return sorted(out)

    def write_text(self, path: str, text: str) -> None:
        """Create or replace a small marker file."""
        fs = self._fs(path)
        stream = fs.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a small file; False if it is there already."""
        fs = self._fs(path)
        if fs.exists(self._path(path)):
            return False
        try:
            stream = fs.create(self._path(path), False)
        except Exception:
            if fs.exists(self._path(path)):
                return False
            raise
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        return True

    def read_text(self, path: str) -> str | None:
        """The content of a small file; None if it does not exist."""
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return None
        try:
            stream = fs.open(p)
        except Exception:
            # Another run may just have removed the file, or put a new one in its place.
            if not fs.exists(p):
                return None
            stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete_own(self, path: str) -> None:
        """Remove a folder this run created itself (staging space); never user data."""
        self._fs(path).delete(self._path(path), True)

    def qualify(self, path: str) -> str:
        """The fully qualified URI of ``path``."""
        fs = self._fs(path)
        return str(fs.makeQualified(self._path(path)).toString())
