"""Hadoop FileSystem wrapper for small JSON files and renames on any file system that Spark can write to."""

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._spark, sc = spark, spark.sparkContext
        self._path_class = sc._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._path_class(self._root, posixpath.normpath(name))

    def split(self) -> tuple["Folder", str]:
        """Return the parent directory and this directory's base name."""
        qualified_path = self._files.makeQualified(self._root)
        return (
            Folder(self._spark, qualified_path.getParent().toString()),
            qualified_path.getName(),
        )

    def url(self, name: str) -> str:
        return self._path(name).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path(name)) if self.exists(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make(self, name: str) -> None:
        if not self.exists(name):
            self._files.mkdirs(self._path(name))

    def rename(self, source: str, destination: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        self.make(posixpath.dirname(posixpath.normpath(destination)))
        if self.exists(destination) or not self._files.rename(
            self._path(source), self._path(destination)
        ):
            raise FileExistsError(
                f"another writer created {self.url(destination)} first"
            )

    def read(self, name: str) -> Any:
        stream = self._files.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create(self, name: str, record: Any) -> None:
        """Atomically write ``record`` to a new JSON file, failing if the file already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
