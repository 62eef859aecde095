"""Commit files: small files that make a table's new state visible all at once."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

COMMITS = "_commits"


class FileStore:
    """Thin access to the Hadoop file system of a path, so tables work on any cluster store."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._text = jvm.org.apache.commons.io.IOUtils.toString
        self.root = root
        self.fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        return self._Path("/".join([self.root.rstrip("/"), *parts]))

    def address(self) -> str:
        """The full address of the root, whatever the working directory."""
        return self.fs.makeQualified(self._Path(self.root)).toString()

    def commits(self) -> list[str]:
        folder = self.path(COMMITS)
        if not self.fs.exists(folder):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(folder) if s.getPath().getName().endswith(".json"))

    def read(self, *parts: str) -> str:
        """The text of a small file."""
        stream = self.fs.open(self.path(*parts))
        try:
            return self._text(stream, "UTF-8")
        finally:
            stream.close()

    def write_new(self, text: str, *parts: str) -> None:
        """Create a file that must not exist yet: write a temporary file, then rename it into place."""
        final = self.path(*parts)
        tmp = self.path(COMMITS, f".tmp-{uuid.uuid4().hex}")
        out = self.fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(tmp, final):
            self.fs.delete(tmp, False)
            raise RuntimeError(f"could not commit {final}")
