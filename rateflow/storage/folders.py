"""Directory and marker file operations, using the same Hadoop file systems as Spark."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that fully match the regex, or an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    return sorted(name for name in names if re.fullmatch(pattern, name))


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Fails if the path already exists."""
    file_system, hadoop_path = _make_new_folder(spark, path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def removed_on_success(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a directory and delete it if the block exits without an error. Fails if the path already exists."""
    file_system, hadoop_path = _make_new_folder(spark, path)
    yield
    file_system.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | list | None:
    """Parse a small JSON file. Return None if it is missing or malformed, e.g. truncated."""
    try:
        return json.loads(read_text(spark, path)) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see partial content."""
    write_text(spark, f"{path}.draft", text)
    rename(spark, f"{path}.draft", path)


def rename(spark: SparkSession, source_path: str, path: str) -> None:
    """Rename a file or directory to ``path``, which must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    if not file_system.rename(_resolve_hadoop_path(spark, source_path)[1], hadoop_path):
        raise OSError(f"Could not rename {source_path} to {path}")


def _make_new_folder(spark: SparkSession, path: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return file_system, hadoop_path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
