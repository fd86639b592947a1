"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from ordermill.errors import InvalidInputError


class HadoopPath:
    """A file or folder path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def arrow_address(self) -> str:
        """Return a URI that executors can open with `pyarrow.fs.FileSystem.from_uri`."""
        return quote(re.sub(r"\As3a:", "s3:", str(self)), safe="/:@")

    def child(self, name: str) -> HadoopPath:
        child_path = copy.copy(self)
        child_path._path = self._new_path(self._path, name)
        return child_path

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def make_folder(self) -> None:
        try:
            folder_exists = self.is_folder() or self._fs.mkdirs(self._path)
        except Py4JJavaError as error:
            raise InvalidInputError(
                f"{self} cannot be used as a folder: {error.java_exception.getMessage()}"
            ) from error
        if not folder_exists:
            raise InvalidInputError(f"{self} cannot be used as a folder")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(self, text: str) -> bool:
        """Atomically create a small file. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists() and self._fs.rename(temp_path, self._path)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder. Only that subfolder is deleted when the Spark application exits."""
        folder = self.child(f"{prefix}-{uuid.uuid4().hex}")
        folder.make_folder()
        self._fs.deleteOnExit(folder._path)
        return str(folder)

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder. Only that subfolder is deleted when the context exits."""
        folder = self.child(f"{prefix}-{uuid.uuid4().hex}")
        folder.make_folder()
        try:
            yield str(folder)
        finally:
            self._fs.delete(folder._path, True)
