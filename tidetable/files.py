"""Hadoop FileSystem helpers that work on any file system Spark supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local disk or mounted share rather than remote storage."""
    fs, _ = _resolve(spark, path)
    return fs.getUri().getScheme() == "file"


def to_local_path(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an operating system path. It must satisfy ``is_local``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def is_smaller_than(spark: SparkSession, path: str, limit_bytes: int) -> bool:
    """Return whether ``path`` totals less than ``limit_bytes``; false if it has subfolders."""
    fs, hadoop_path = _resolve(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while limit_bytes > 0 and entries.hasNext():
        entry = entries.next()
        limit_bytes -= entry.getLen() if entry.isFile() else limit_bytes
    return limit_bytes > 0


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first non-hidden file under ``path``, avoiding a full listing."""
    fs, hadoop_path = _resolve(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if file_name := (
            name if entry.isFile() else find_data_file(spark, f"{path}/{name}")
        ):
            return file_name
    return None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into memory."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    with staged(spark, path) as staging_path:
        fs, hadoop_path = _resolve(spark, staging_path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically replace ``target`` with the ``source`` file. Fails if ``target`` is a folder."""
    fs, hadoop_path = _resolve(spark, source)
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(hadoop_path, _resolve(spark, target)[1], rename_options)


@contextmanager
def temporary_sibling(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary sibling of ``path`` that Spark readers ignore, and delete it on exit."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_staging-{uuid.uuid4().hex}")
    try:
        yield temp_path
    finally:
        remove_created_path(spark, temp_path)


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path and commit it to ``target`` with a single rename on success."""
    fs, hadoop_path = _resolve(spark, target)
    with temporary_sibling(spark, target) as staging_path:
        yield staging_path
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(_resolve(spark, staging_path)[1], hadoop_path):
            raise OSError(f"could not move {staging_path} to {target}")


def remove_created_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``. Use only for paths the caller created during this run."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
