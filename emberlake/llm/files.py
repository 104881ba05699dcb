"""Streaming I/O between tasks and shared storage for file formats that Spark doesn't support."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from emberlake.sources.files import Folder

_SCHEME_AND_PATH = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_new_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which must not exist: stale files would mix with new output."""
    folder = Folder(spark, str(path))
    if folder.has("."):
        raise FileExistsError(f"{folder.uri} exists already")
    return folder.uri


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark URI to an Arrow file system and path."""
    scheme, host, path = _SCHEME_AND_PATH.fullmatch(uri).groups("")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success.

    A lost executor leaves at most a hidden temporary file, and a retried task overwrites its own output.
    """
    file_system, path = locate(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")
