"""Streaming sinks that process all available data and then stop."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rateflow.storage import folders
from rateflow.storage.parquet import WRITE_OPTIONS, parquet_write_settings


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that arrived since ``checkpoint`` was last used, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def require_consistent_checkpoint(
    spark: SparkSession, target: str, target_has_batches: bool, checkpoint: str
) -> None:
    """Raise if only one of a stream's target and checkpoint was reset, which would silently skip or duplicate data."""
    if target_has_batches and not _has_batches(spark, f"{checkpoint}/offsets"):
        raise ValueError(
            f"{target} was written under another checkpoint than {checkpoint}; renew both together"
        )
    if not target_has_batches and _has_batches(spark, f"{checkpoint}/commits"):
        raise ValueError(
            f"{checkpoint} belongs to another table than {target}; renew both together"
        )


def append_sink(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append the pending rows exactly once to the Parquet folder ``target``, which is created on first use."""
    spark = stream.sparkSession
    require_consistent_checkpoint(
        spark, target, _has_batches(spark, f"{target}/_spark_metadata"), checkpoint
    )
    with parquet_write_settings(spark):
        run_available_now(
            stream.writeStream.format("parquet").options(path=target, **WRITE_OPTIONS),
            checkpoint,
        )


def for_each_batch(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, str], None]
) -> None:
    """Call ``handler(batch, tag)`` on each pending micro-batch.

    After a failure the last batch is retried with the same tag. Tags include the streaming query ID, so tags
    from a new checkpoint never collide with old ones.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            folders.read_text(batch.sparkSession, f"{checkpoint}/metadata")
        )["id"]
        handler(batch, f"{query_id}-{batch_id}")

    run_available_now(stream.writeStream.foreachBatch(process_batch), checkpoint)


def _has_batches(spark: SparkSession, log_dir: str) -> bool:
    return bool(folders.list_names(spark, log_dir, r"[0-9]+(\.compact)?"))
