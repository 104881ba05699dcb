"""Read and write small metadata files on any file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Folder:
    """A directory whose files are written atomically.

    PySpark has no file system API, so all calls to the Hadoop API are isolated here.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._hadoop_path(path)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._folder).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists."""
        return self._fs.exists(self._hadoop_path(self._folder, name))

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._folder)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._hadoop_path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it."""
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._fs.create(self._hadoop_path(self._folder, temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or subdirectory to ``name``, failing if the target exists."""
        target = self._hadoop_path(self._folder, name)
        if self._fs.exists(target) or not self._fs.rename(
            self._hadoop_path(self._folder, temp_name), target
        ):
            raise FileExistsError(f"{target.toString()} was written by someone else")

    def concatenate(self, name: str, header: str, source_paths: Iterable[str]) -> None:
        """Stream a header line and the source files into ``name``, atomically replacing any existing file."""
        hadoop = self._spark._jvm.org.apache.hadoop
        conf = self._spark._jsc.hadoopConfiguration()
        # Use the raw file system for local paths to avoid writing a checksum sidecar file.
        raw_fs = (
            self._fs.getRawFileSystem() if self.uri.startswith("file:") else self._fs
        )
        temp_path = self._hadoop_path(self._folder, f".{uuid.uuid4().hex}")
        output_stream = raw_fs.create(temp_path, False)
        try:
            output_stream.write(bytearray(f"{header}\n".encode()))
            for source_path in map(self._hadoop_path, source_paths):
                input_stream = source_path.getFileSystem(conf).open(source_path)
                try:
                    input_stream.transferTo(output_stream)
                finally:
                    input_stream.close()
        finally:
            output_stream.close()
        options = self._spark.sparkContext._gateway.new_array(
            hadoop.fs.Options.Rename, 1
        )
        options[0] = hadoop.fs.Options.Rename.OVERWRITE
        context = hadoop.fs.FileContext.getFileContext(self._fs.getUri(), conf)
        context.rename(temp_path, self._hadoop_path(self._folder, name), options)
