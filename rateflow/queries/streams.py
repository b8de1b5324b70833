"""Streaming jobs, run by replaying all of bronze in several batches with a restart between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rateflow.sources.datasets import Dataset
from rateflow.sources.lakehouse import Lakehouse
from rateflow.streaming import layers, monitors, values
from rateflow.streaming.history import StreamingJob, replay_history


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each new micro-batch into silver."""
    return _run_streaming_job(spark, data_dir, layers.upsert_silver)


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep gold up to date, correcting earlier months when late or revised values arrive."""
    return _run_streaming_job(spark, data_dir, layers.maintain_gold)


def stream_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated downloads, emitting each observed value exactly once."""
    return _run_streaming_job(spark, data_dir, values.emit_distinct_values)


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for observations whose value has changed since it was first ingested."""
    return _run_streaming_job(spark, data_dir, values.alert_on_revisions)


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily row counts and parse failures per currency area."""
    return _run_streaming_job(
        spark,
        data_dir,
        partial(monitors.track_ingest_health, markets=Dataset(spark, data_dir).markets),
    )


def stream_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each market's loads into session windows with a 30-minute inactivity gap."""
    return _run_streaming_job(spark, data_dir, monitors.track_load_sessions)


def stream_series_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match interest and inflation loads that arrived within an hour of each other, keeping unmatched loads."""
    return _run_streaming_job(spark, data_dir, monitors.track_series_pairing)


def _run_streaming_job(
    spark: SparkSession, data_dir: str, job: StreamingJob
) -> DataFrame:
    return replay_history(
        Dataset(spark, data_dir).bronze, Lakehouse.scratch(spark), job
    ).read()
