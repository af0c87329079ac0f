"""File system operations that Spark's readers and writers do not provide.

All access goes through the session's Hadoop FileSystem API, so HDFS and object stores work like
local directories. This module reads only file metadata and single lines, never table data.
"""

from __future__ import annotations

import hashlib
import re
from itertools import islice

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class StoragePath:
    """A path to a file or directory that may not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(self._conf)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def child_names(self) -> list[str]:
        """List the names of this directory's immediate children."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def has_several_files(self) -> bool:
        return len(list(islice(self._data_files(), 2))) > 1

    def first_line(self) -> str | None:
        """Return the first non-blank line of this file, or of a data file in this directory."""
        for status in self._data_files():
            reader = self._open_text(status.getPath())
            try:
                while (line := reader.readLine()) is not None:
                    if (line := line.removeprefix("\ufeff")).strip():
                        return line
            finally:
                reader.close()
        return None

    def write_line(self, line: str) -> None:
        """Overwrite this file with a single line of text."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()

    def signature(self) -> str | None:
        """Hash the path, size and mtime of all data files; return None if this path is missing."""
        if not self.exists():
            return None
        file_stats = sorted(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in self._data_files()
        )
        return hashlib.sha256(repr(file_stats).encode()).hexdigest()

    def _data_files(self, folder=None):
        """Recursively yield file statuses at this path, skipping hidden files and directories."""
        if folder is None and not self.exists():
            return
        statuses = self._fs.listStatusIterator(self._path if folder is None else folder)
        while statuses.hasNext():
            status = statuses.next()
            path = status.getPath()
            if not path.getName().startswith(("_", ".")):
                yield from [status] if status.isFile() else self._data_files(path)

    def _open_text(self, path):
        stream = self._fs.open(path)
        if not path.getName().endswith((".csv", ".json")):
            codecs = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
                self._conf
            )
            if (codec := codecs.getCodec(path)) is not None:
                stream = codec.createInputStream(stream)
        stream_reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        return getattr(self._jvm, "java.io.BufferedReader")(stream_reader)
