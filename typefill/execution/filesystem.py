"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_subpath(spark: SparkSession, path: str, directory: str) -> bool:
    """Return whether `path` is at or under `directory`, comparing fully qualified paths."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, directory)}/"
    )


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or `[]` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
