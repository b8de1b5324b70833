"""Bronze, silver and gold as standalone tasks that share only their catalog table names."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from rateflow.plans.bronze import ingest_bronze, verify_bronze
from rateflow.plans.gold import read_gold_source, rebuild_gold
from rateflow.plans.quarantine import accepted_rows
from rateflow.plans.silver import upsert_silver
from rateflow.sources.lakehouse import Lakehouse

LAYERS = ("bronze", "silver", "gold")


def bronze_task(
    spark: SparkSession, table_names: Mapping[str, str], work_dir: str, landing_dir: str
) -> int:
    """Stream new files from ``landing_dir`` into the bronze table and return its row count.

    In every task, ``table_names`` maps each of the `LAYERS` to its catalog name. ``work_dir`` is the task's own
    directory, which stores its progress and, if not already registered in the catalog, its table.
    """
    return ingest_bronze(
        Lakehouse(spark, work_dir, {"landing": landing_dir}, names=table_names)
    )


def silver_task(
    spark: SparkSession, table_names: Mapping[str, str], work_dir: str
) -> int:
    """Upsert all accepted bronze rows into the silver table and return its row count. Raise if bronze is empty."""
    lake = Lakehouse(spark, work_dir, names=table_names)
    verify_bronze(lake.bronze.read())
    return upsert_silver(lake, accepted_rows(lake)).rows


def gold_task(
    spark: SparkSession, table_names: Mapping[str, str], work_dir: str
) -> int:
    """Rebuild the gold table and return its row count. Raise if silver is empty."""
    lake = Lakehouse(spark, work_dir, names=table_names)
    return rebuild_gold(lake.gold, read_gold_source(lake))
