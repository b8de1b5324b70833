"""Jobs that build and recover the bronze, silver and gold layers."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.analytics.real_rates import compute_monthly_real_rates
from rateflow.analytics.revisions import current_observations
from rateflow.plans.backfill import load_backfill
from rateflow.plans.bronze import compare_logs, ingest_bronze
from rateflow.plans.gold import rebuild_gold, refresh_gold
from rateflow.plans.medallion import run_medallion
from rateflow.plans.quarantine import quarantine_bad_rows, reprocess_bad_rows
from rateflow.plans.restart import get_run_journal, run_with_quarantine
from rateflow.plans.silver import upsert_silver
from rateflow.plans.tasks import LAYERS, bronze_task, gold_task, silver_task
from rateflow.quality.gates import GateError
from rateflow.schemas import (
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    OBSERVATION_SCHEMA,
    POOLED_GOLD_SCHEMA,
)
from rateflow.sources.datasets import Dataset
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.landing import (
    get_earliest_uploads,
    get_overwriting_uploads,
    write_landing_files,
)
from rateflow.sources.raw_log import RawLog
from rateflow.storage.metastore import scratch_namespace
from rateflow.storage.parquet import no_rows
from rateflow.storage.scratch import materialize, new_scratch_path
from rateflow.streaming.ingest import replay_ingest, resume_ingest

logger = logging.getLogger(__name__)

INGEST_STOP = datetime(2025, 2, 15, tzinfo=UTC)
BACKFILL_START = datetime(2025, 3, 1, tzinfo=UTC)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write uploads as landing files and stream them into a new bronze table, adding source file and ingestion time."""
    lake = Lakehouse.scratch(spark)
    write_landing_files(Dataset(spark, data_dir).uploads, lake.landing)
    ingest_bronze(lake)
    return lake.bronze.read()


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create silver from parsed bronze rows, excluding any market that has a null date."""
    lake = Lakehouse.scratch(spark)
    upsert_silver(lake, Dataset(spark, data_dir).bronze)
    return lake.silver.read()


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert parsed bronze rows into a copy of the existing silver table."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    lake.silver.overwrite(dataset.silver)
    upsert_silver(lake, dataset.bronze)
    return lake.silver.read()


def bad_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into clean and quarantine tables, and return the quarantined rows with their failure reasons."""
    _, quarantine = quarantine_bad_rows(
        Lakehouse.scratch(spark), Dataset(spark, data_dir).bronze
    )
    return quarantine.read()


def quarantine_reprocess_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix the formatting of quarantined rows, merge the valid ones into silver, and return each row's outcome."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    lake.silver.overwrite(dataset.silver)
    return reprocess_bad_rows(lake, dataset.bronze)


def gold_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold: each market's monthly interest, inflation, real rate and trailing 12-month inflation."""
    gold = Lakehouse.scratch(spark).gold
    rebuild_gold(gold, Dataset(spark, data_dir).silver)
    return gold.read()


def gold_monthly_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold with all markets pooled into one interest series and one inflation series."""
    gold = Lakehouse.scratch(spark).table("pooled_gold", POOLED_GOLD_SCHEMA)
    rebuild_gold(gold, Dataset(spark, data_dir).silver, keys=())
    return gold.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into silver, refresh gold incrementally, and return the changes to gold."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    lake.silver.overwrite(dataset.silver)
    lake.gold.overwrite(compute_monthly_real_rates(lake.silver.read()))
    merge_result = upsert_silver(lake, dataset.bronze)
    return refresh_gold(lake.gold, lake.silver, merge_result.changes)


def medallion_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load from landing files to gold, starting with no existing tables."""
    lake = Lakehouse.scratch(spark)
    write_landing_files(Dataset(spark, data_dir).uploads, lake.landing)
    run_medallion(lake)
    return lake.gold.read()


def medallion_scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages against the existing tables, then rerun them to confirm idempotency."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark, history=dataset.bronze)
    lake.silver.overwrite(dataset.silver)
    write_landing_files(dataset.uploads, lake.landing)
    return _run_twice(lake)


def medallion_restart_after_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine files that fail a quality gate, restart from the failed stage, and return the run journal."""
    lake = Lakehouse.scratch(spark, history=Dataset(spark, data_dir).bronze)
    run_name = "first_load"
    run_with_quarantine(lake, run_name)
    return get_run_journal(lake, run_name).read()


def backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current observations from the uploads for the requested date ranges, and rebuild gold."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark, history=dataset.bronze)
    current_table = lake.observations("current", OBSERVATION_SCHEMA)
    current_table.overwrite(current_observations(dataset.bronze))
    load_backfill(
        lake.bronze,
        current_table,
        "requested_ranges",
        dataset.uploads,
        dataset.requests,
    )
    rebuild_gold(lake.gold, current_table.read())
    return lake.gold.read()


def scheduled_run_after_backfill(
    spark: SparkSession, data_dir: str, cutoff: datetime = BACKFILL_START
) -> DataFrame:
    """Backfill from uploads before ``cutoff``, then run the pipeline twice on the rest; gold retains the backfill."""
    dataset = Dataset(spark, data_dir)
    before_cutoff = F.col("uploaded_at") < cutoff
    lake = Lakehouse.scratch(spark, history=dataset.bronze)
    lake.silver.overwrite(dataset.silver)
    load_backfill(
        lake.bronze,
        lake.backfilled,
        "requested_ranges",
        dataset.uploads.filter(before_cutoff),
        dataset.requests,
    )

    reopened_lake = Lakehouse(spark, lake.root, history=dataset.bronze)
    write_landing_files(dataset.uploads.filter(~before_cutoff), reopened_lake.landing)
    return _run_twice(reopened_lake)


def medallion_catalog_run(
    spark: SparkSession, data_dir: str, cutoff: datetime = INGEST_STOP
) -> DataFrame:
    """Run the stages as tasks that share only catalog table names, for uploads before ``cutoff`` and then the rest.

    Returns a snapshot of gold, read from the catalog, for each successful run.
    """
    uploads = Dataset(spark, data_dir).uploads
    root = new_scratch_path(spark, "tasks")
    landing_dir = f"{root}/landing"
    snapshots = no_rows(spark, f"run_no int, {GOLD_SCHEMA}")
    with scratch_namespace(spark) as namespace:
        table_names = {layer: f"{namespace}.{layer}" for layer in LAYERS}
        for run_no, upload_filter in enumerate(
            [F.col("uploaded_at") < cutoff, F.col("uploaded_at") >= cutoff], 1
        ):
            write_landing_files(uploads.filter(upload_filter), landing_dir)
            try:
                bronze_task(spark, table_names, f"{root}/bronze", landing_dir)
                silver_task(spark, table_names, f"{root}/silver")
                gold_task(spark, table_names, f"{root}/gold")
            except GateError as error:
                logger.warning("Run %d stopped: %s", run_no, error)
            else:
                gold = spark.table(table_names["gold"]).withColumn(
                    "run_no", F.lit(run_no)
                )
                snapshots = snapshots.union(
                    materialize(gold.select(*snapshots.columns))
                )
    return snapshots


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, cutoff: datetime = INGEST_STOP
) -> DataFrame:
    """Ingest uploads before ``cutoff``, resume from the checkpoint for the rest, and tag rows with their run number."""
    uploads = Dataset(spark, data_dir).uploads
    lake = Lakehouse.scratch(spark)
    bronze = RawLog(spark, lake.path("bronze"), f"{BRONZE_SCHEMA}, run_no int")

    def run_ingest(run_no: int) -> None:
        resume_ingest(
            lake.landing, bronze, lake.progress("bronze"), {"run_no": F.lit(run_no)}
        )

    write_landing_files(uploads.filter(F.col("uploaded_at") < cutoff), lake.landing)
    run_ingest(1)
    write_landing_files(uploads.filter(F.col("uploaded_at") >= cutoff), lake.landing)
    run_ingest(2)
    run_ingest(3)
    return bronze.read().select(
        "market_id", "source_file", "raw_date", "raw_value", "run_no"
    )


def ingest_replay_after_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing files into a new bronze table, and report per file the overwrites the original missed."""
    uploads = Dataset(spark, data_dir).uploads
    lake = Lakehouse.scratch(spark)
    write_landing_files(get_earliest_uploads(uploads), lake.landing)
    resume_ingest(lake.landing, lake.bronze, lake.progress("bronze"))
    write_landing_files(get_overwriting_uploads(uploads), lake.landing)
    replayed_bronze = RawLog(spark, lake.path("replayed_bronze"))
    replay_ingest(lake.landing, replayed_bronze, lake.progress("replayed_bronze"))
    return compare_logs(lake.bronze.read(), replayed_bronze.read())


def _run_twice(lake: Lakehouse) -> DataFrame:
    first_result = run_medallion(lake)
    second_result = run_medallion(lake)
    logger.info(
        "After the first run: %s. After the second: %s", first_result, second_result
    )
    return lake.gold.read()
