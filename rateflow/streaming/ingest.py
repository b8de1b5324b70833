"""Stream files from the landing zone into the raw log, ingesting each path exactly once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from rateflow.operators.observations import with_ingest_time
from rateflow.schemas import FILE_KEY
from rateflow.sources.landing import (
    UPLOAD_KEY,
    file_stream,
    has_file_index,
    parse_file_records,
)
from rateflow.sources.raw_log import INGEST_PREFIX, RawLog
from rateflow.storage import folders
from rateflow.streaming.sinks import for_each_batch, require_consistent_checkpoint


def resume_ingest(
    landing: str,
    bronze: RawLog,
    checkpoint: str,
    labels: Mapping[str, Column] | None = None,
) -> None:
    """Append the records of every file not yet tracked by ``checkpoint``, with source path and ingestion time.

    Files already backfilled or bulk loaded into ``bronze`` are also skipped. ``labels`` are extra columns added to
    this run's rows and must be declared in the log's schema.
    """
    spark, load_tags = bronze.spark, bronze.loads()
    bulk_tags = [tag for tag in load_tags if not tag.startswith(INGEST_PREFIX)]
    require_consistent_checkpoint(
        spark, bronze.path, len(load_tags) > len(bulk_tags), checkpoint
    )
    bronze.register()
    # Checkpoints that predate the file index do not record which files were read, so fall back to the log.
    unindexed_tags = bulk_tags if has_file_index(spark, checkpoint) else load_tags
    files = file_stream(
        spark,
        landing,
        checkpoint,
        _get_ingested_files(bronze, unindexed_tags, checkpoint),
    )
    records = with_ingest_time(parse_file_records(files)).withColumns(
        dict(labels or {})
    )
    for_each_batch(
        records,
        checkpoint,
        lambda batch, tag: bronze.append(batch, f"{INGEST_PREFIX}{tag}"),
    )


def replay_ingest(landing: str, bronze: RawLog, checkpoint: str) -> None:
    """Re-ingest every landing file, including overwritten ones, into a new log with a new checkpoint.

    The old log and checkpoint are left untouched, so they can be compared with the new ones before cutover.
    """
    for path in (bronze.path, checkpoint):
        if folders.exists(bronze.spark, path):
            raise ValueError(
                f"A replay needs a new table and a new checkpoint, but {path} exists"
            )
    resume_ingest(landing, bronze, checkpoint)


def _get_ingested_files(
    bronze: RawLog, load_tags: list[str], checkpoint: str
) -> DataFrame | None:
    """Return the source files of ``load_tags`` and of previously scanned loads, or None if there are no such loads.

    Each load is scanned once, and its file list is cached next to the checkpoint.
    """
    file_cache = RawLog(
        bronze.spark, f"{checkpoint}-bulk-files", "market_id bigint, source_file string"
    )
    for tag in set(load_tags) - set(file_cache.loads()):
        file_cache.append(bronze.read([tag]).select(*FILE_KEY).distinct(), tag)
    scanned_tags = sorted(set(file_cache.loads()) & set(bronze.loads()))
    return file_cache.read(scanned_tags).toDF(*UPLOAD_KEY) if scanned_tags else None
