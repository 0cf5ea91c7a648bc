"""Read and write files in the cluster's shared storage from Spark tasks.

Paths are fully qualified Hadoop paths. Mounted directories, HDFS and PyArrow-compatible object
stores are supported.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _locate(path: str) -> tuple[FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    fs, fs_path = _locate(path)
    return fs.open_input_stream(fs_path, compression=None)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so a failed task leaves no partial output."""
    fs, fs_path = _locate(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def memory_map_file(path: str) -> pa.Buffer:
    """Memory-map an immutable file and return its contents.

    Remote files are first cached in the executor's `SparkFiles` directory, which all of its workers
    share. If an executor is lost, its replacement downloads the file again.
    """
    fs, fs_path = _locate(path)
    if not isinstance(fs, LocalFileSystem):
        cache_key = hashlib.sha256(path.encode()).hexdigest()
        fs_path = os.path.abspath(SparkFiles.get(cache_key))
        if not os.path.exists(fs_path):
            with open_file(path) as source, create_file(f"file:{fs_path}") as target:
                shutil.copyfileobj(source, target)
    with pa.memory_map(fs_path) as mapped:
        return mapped.read_buffer()
