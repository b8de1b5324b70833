"""Read and write the landing folder, laid out as ``<folder>/<market_id>/<file_path>``.

Files outside a numeric subfolder are assigned to `DEFAULT_MARKET`, so a single pair of series needs no subfolder.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.functions.paths import (
    from_storage_name,
    is_data_path,
    percent_decode,
    to_storage_name,
)
from rateflow.functions.payloads import payload_records
from rateflow.operators.joins import lookup_join
from rateflow.schemas import DATE_FIELD, RECORD_SCHEMA, VALUE_FIELD
from rateflow.session import TUNING_SETTINGS, temporary_settings, get_unset_settings
from rateflow.storage import folders
from rateflow.storage.files import (
    get_file_task_count,
    list_files,
    read_files,
    write_files,
)
from rateflow.storage.parquet import read_parquet
from rateflow.storage.scratch import materialize_with_metrics

DEFAULT_MARKET = 0
UPLOAD_KEY = ("market_id", "file_path")
UPLOAD_ORDER = ("uploaded_at", "upload_id")

_INDEX_FOLDER = "landed"
_INDEX_SCHEMA = "name string, modified_at timestamp"
_MARKET_FOLDER_PATTERN = r"\A(-?[0-9]+)/"


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each market and path, i.e. the current state of the landing folder."""
    return _flag_selected_uploads(uploads, F.max).filter("is_chosen").drop("is_chosen")


def get_earliest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the earliest upload for each market and path."""
    return _flag_selected_uploads(uploads, F.min).filter("is_chosen").drop("is_chosen")


def get_overwriting_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that overwrite an earlier upload with the same market and path."""
    return (
        _flag_selected_uploads(uploads, F.min).filter("NOT is_chosen").drop("is_chosen")
    )


def get_data_files(uploads: DataFrame) -> DataFrame:
    """Return the files to ingest: the latest uploads, excluding non-data files."""
    return get_latest_uploads(uploads.filter(is_data_path(F.col("file_path"))))


def write_landing_files(uploads: DataFrame, folder: str) -> None:
    """Write the latest upload for each market and path as a file in the landing folder."""
    name = F.concat_ws("/", "market_id", to_storage_name(F.col("file_path")))
    write_files(
        get_latest_uploads(uploads).select(name.alias("name"), "content"), folder
    )


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """List the market, path, size and modification time of every data file, including zero-byte files."""
    return _list_visible_files(spark, folder).select(
        *_parse_upload_key(F.col("name")), "size_bytes", "modified_at"
    )


def small_file_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily tune Spark for small files. The defaults use one listing task per file and read 32 files per task."""
    listing_tasks = str(2 * spark.sparkContext.defaultParallelism)
    settings = TUNING_SETTINGS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks
    }
    return temporary_settings(spark, get_unset_settings(spark, settings))


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's data files into the upload log schema, using modification times as upload times."""
    with small_file_settings(spark):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
    return _files_to_uploads(files, folder)


def has_file_index(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether `file_stream` has indexed any files under ``checkpoint``."""
    return bool(folders.list_names(spark, f"{checkpoint}/{_INDEX_FOLDER}", "part-.+"))


def file_stream(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    skip_keys: DataFrame | None = None,
) -> DataFrame:
    """Return a streaming version of `read_landing` that emits each path once, even if the file is overwritten.

    Each call appends newly landed files to a Parquet index, which is the streaming source. This keeps file listing,
    comparison and reading on the executors. The query must use the same ``checkpoint``. Files whose `UPLOAD_KEY`
    is in ``skip_keys`` are not opened.
    """
    folders.make_folder(spark, folder)
    index_path = f"{checkpoint}/{_INDEX_FOLDER}"
    name = F.col("name")
    folders.make_folder(spark, index_path)
    # Hadoop tools add this suffix while a copy is in progress.
    landed_files = _list_visible_files(spark, folder).filter(
        ~name.endswith("._COPYING_")
    )
    unindexed = landed_files.join(
        read_parquet(spark, _INDEX_SCHEMA, [index_path]).hint("merge"),
        "name",
        "left_anti",
    )
    new_files, new_count = materialize_with_metrics(
        unindexed.drop("size_bytes"), F.count("*")
    )
    if new_count:
        # A partial commit is safe: the next call rediscovers the remaining files.
        new_files.write.mode("append").parquet(index_path)

    files = (
        spark.readStream.schema(_INDEX_SCHEMA)
        .parquet(index_path, recursiveFileLookup=True)
        .select("*", *_parse_upload_key(name))
    )
    if skip_keys is not None:
        files = files.join(skip_keys.hint("merge"), list(UPLOAD_KEY), "left_anti")
    # An interrupted run may have left a backlog, so use at least one task per core even if there are no new files.
    repartitioned = files.repartition(
        max(
            get_file_task_count(spark, new_count), spark.sparkContext.defaultParallelism
        ),
        "name",
    )
    return _select_upload_columns(
        read_files(repartitioned, folder).filter(F.length("content") > 0),
        name,
        "modified_at",
    )


def parse_file_records(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one untyped row per record, with the file path as ``source_file``."""
    records = files.select("*", F.inline(payload_records(F.col("content")))).drop(
        "content"
    )
    return records.withColumnsRenamed(
        {DATE_FIELD: "raw_date", VALUE_FIELD: "raw_value", "file_path": "source_file"}
    )


def json_scan(
    spark: SparkSession, path: str, schema: str = RECORD_SCHEMA, multiline: bool = True
) -> DataFrame:
    """Read files of one known format with Spark's JSON reader: JSON arrays if ``multiline``, otherwise JSON Lines.

    Use this for trusted files too large to load as a single value. JSON Lines files are split across tasks.
    """
    with small_file_settings(spark):
        return spark.read.schema(schema).json(
            path, multiLine=multiline, recursiveFileLookup=True
        )


def _flag_selected_uploads(
    uploads: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Flag one upload per key. Selection shuffles only keys and timestamps, and only duplicate keys are looked up."""
    chosen_id = agg_func(F.struct(*UPLOAD_ORDER))["upload_id"].alias("chosen_id")
    duplicate_keys = (
        uploads.groupBy(*UPLOAD_KEY)
        .agg(chosen_id, F.count("*").alias("count"))
        .filter("count > 1")
    )
    is_chosen = F.coalesce("chosen_id", "upload_id") == F.col("upload_id")
    return lookup_join(uploads, duplicate_keys, UPLOAD_KEY, "left").select(
        *uploads.columns, is_chosen.alias("is_chosen")
    )


def _list_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    name = F.col("name")
    is_hidden = name.startswith(".") | name.contains("/.")
    return list_files(spark, folder).filter(is_data_path(name) & ~is_hidden)


def _files_to_uploads(files: DataFrame, folder: str) -> DataFrame:
    # Strip the prefix by path depth, since its escaping and URI scheme vary between sources.
    depth = len(
        [
            part
            for part in folders.qualify_path(files.sparkSession, folder).split("/")
            if part
        ]
    )
    relative_path = percent_decode(
        F.regexp_replace("_metadata.file_path", rf"\A(?:[^/]+/+){{{depth}}}", "")
    )
    # Spark ignores most files that start with an underscore, but not Parquet metadata files.
    return _select_upload_columns(
        files.filter(is_data_path(relative_path)), relative_path, "modificationTime"
    )


def _select_upload_columns(
    files: DataFrame, relative_path: Column, modified_at_col: str
) -> DataFrame:
    return files.select(
        F.xxhash64(relative_path).alias("upload_id"),
        *_parse_upload_key(relative_path),
        F.col(modified_at_col).alias("uploaded_at"),
        F.col("content").cast("string").alias("content"),
    )


def _parse_upload_key(path: Column) -> tuple[Column, Column]:
    market_id = F.regexp_extract(path, _MARKET_FOLDER_PATTERN, 1).try_cast("bigint")
    file_path = F.when(market_id.isNull(), path).otherwise(
        F.regexp_replace(path, _MARKET_FOLDER_PATTERN, "")
    )
    return (
        F.coalesce(market_id, F.lit(DEFAULT_MARKET)).alias("market_id"),
        from_storage_name(file_path).alias("file_path"),
    )
