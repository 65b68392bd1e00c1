"""Helpers for small metadata files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _list_status(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``path``."""
    return sorted(
        status.getPath().getName()
        for status in _list_status(spark, path)
        if status.isDirectory()
    )


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, draft
    ), _resolve_hadoop_path(spark, path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file as UTF-8 text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new text file atomically."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(bytearray(text.encode()))
    publish(spark, temp_path, path)


def read_or_create_text(
    spark: SparkSession, path: str, first_value: Callable[[], str]
) -> str:
    """Read the text file at ``path``, initializing it with ``first_value()`` if it does not exist."""
    if not exists(spark, path):
        write_text(spark, path, first_value())
    return read_text(spark, path)


def add_note(spark: SparkSession, folder: str, text: str) -> None:
    """Write ``text`` to the next sequentially numbered file in ``folder``."""
    write_text(spark, f"{folder}/{len(_list_status(spark, folder)):012d}.txt", text)


def read_notes(spark: SparkSession, folder: str) -> list[str]:
    """Return the contents of the numbered text files in ``folder``, oldest first."""
    file_names = sorted(
        status.getPath().getName() for status in _list_status(spark, folder)
    )
    return [
        read_text(spark, f"{folder}/{name}")
        for name in file_names
        if name.endswith(".txt")
    ]
