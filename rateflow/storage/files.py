"""Write, list and read individual files on the executors.

Spark's writers generate their own file names, and its readers skip zero-byte files and collect all paths on the
driver. These helpers use Arrow file systems inside tasks instead. The directory must be accessible to every executor.
"""

import math
import posixpath
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.session import register_pickle_by_value
from rateflow.storage import folders
from rateflow.storage.scratch import materialize_with_metrics

register_pickle_by_value(__name__)

ENTRIES_PER_BATCH = 10_000
CONTENT_BYTES_PER_BATCH = 8 * 1024 * 1024

_ARROW_SCHEMES = {"s3a": "s3"}
_ENTRY_SCHEMA = (
    "name string, size_bytes bigint, modified_at timestamp, is_folder boolean"
)
_ENTRY_TYPES = (pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.bool_())


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as UTF-8 to ``<folder>/<name>``, overwriting any existing file.

    Each file is written to a hidden temporary path and then renamed, so readers never see a partial file and tasks
    are safe to retry.
    """
    root_uri = folders.qualify_path(files.sparkSession, folder)
    folders.make_folder(files.sparkSession, root_uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _resolve_file_system(root_uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                target_path = f"{base_path}/{name}"
                temp_path = f"{posixpath.dirname(target_path)}/.{uuid4().hex}"
                file_system.create_dir(posixpath.dirname(target_path))
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, target_path)
            yield batch.select(["name"])

    files.select("name", "content").mapInArrow(
        write_partition, "name string"
    ).write.format("noop").mode("append").save()


def get_file_task_count(spark: SparkSession, entry_count: int) -> int:
    """Return the number of tasks to use for listing or reading ``entry_count`` directories or files."""
    return max(
        min(entry_count, 2 * spark.sparkContext.defaultParallelism),
        math.ceil(entry_count / ENTRIES_PER_BATCH),
        1,
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``name``, ``size_bytes`` and ``modified_at`` of every file under ``folder``.

    The traversal is breadth-first and repartitions the directories across executors at each level, so a large
    subtree does not cause skew.
    """
    root_uri = folders.qualify_path(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _resolve_file_system(root_uri)
        for batch in batches:
            for name in batch["name"].to_pylist():
                file_infos = file_system.get_file_info(
                    fs.FileSelector(
                        f"{base_path}/{name}".rstrip("/"), allow_not_found=True
                    )
                )
                for start in range(0, len(file_infos), ENTRIES_PER_BATCH):
                    yield _to_record_batch(
                        file_infos[start : start + ENTRIES_PER_BATCH], base_path
                    )

    files_by_level = []
    pending_folders = spark.sql("SELECT '' AS name")
    folder_count = 1
    while folder_count:
        repartitioned = pending_folders.repartition(
            get_file_task_count(spark, folder_count), "name"
        )
        entries = repartitioned.mapInArrow(list_entries, _ENTRY_SCHEMA)
        entries, folder_count = materialize_with_metrics(
            entries, F.count_if("is_folder")
        )
        files_by_level.append(entries.filter("NOT is_folder").drop("is_folder"))
        pending_folders = entries.filter("is_folder").select("name")
    return reduce(DataFrame.union, files_by_level)


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Add the bytes of ``<folder>/<name>`` to a batch or streaming DataFrame as ``content`` (null if missing)."""
    root_uri = folders.qualify_path(files.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _resolve_file_system(root_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["name"].to_pylist(), 1):
                contents.append(_read_bytes(file_system, f"{base_path}/{name}"))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= CONTENT_BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return files.mapInArrow(
        read_partition, files.withColumn("content", F.lit(None).cast("binary")).schema
    )


def _read_bytes(file_system: fs.FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None


def _resolve_file_system(root_uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = root_uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def _to_record_batch(file_infos: list[fs.FileInfo], base_path: str) -> pa.RecordBatch:
    columns = {
        "name": [entry.path[len(base_path) + 1 :] for entry in file_infos],
        "size_bytes": [entry.size for entry in file_infos],
        "modified_at": [entry.mtime for entry in file_infos],
        "is_folder": [entry.type == fs.FileType.Directory for entry in file_infos],
    }
    return pa.record_batch(columns, schema=pa.schema(zip(columns, _ENTRY_TYPES)))
