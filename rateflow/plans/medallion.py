"""End-to-end medallion pipeline, from landing files to the gold table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.plans.bronze import ingest_bronze
from rateflow.plans.gold import update_gold
from rateflow.plans.silver import upsert_silver_incremental
from rateflow.quality.gates import (
    require_payloads,
    require_rows,
    require_series_present,
)
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.landing import list_landing, read_landing
from rateflow.storage.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Row counts per layer and the number of rejected markets after a run."""

    bronze_rows: int
    silver_rows: int
    gold_rows: int
    refused_markets: int


def run_medallion(lake: Lakehouse, strict: bool = False) -> RunReport:
    """Append new files to bronze, merge bronze into silver and rebuild gold.

    Handles both initial and incremental loads, and is safe to retry after a failure. A failed quality gate raises
    `GateError` and leaves downstream layers unchanged. With ``strict``, any null date fails the gate.
    """
    bronze_rows = ingest_bronze(lake)
    silver_report = upsert_silver_incremental(lake, strict)
    gold_rows = update_gold(lake)
    report = RunReport(
        bronze_rows, silver_report.rows, gold_rows, silver_report.refused_markets
    )
    logger.info("Finished: %s", report)
    return report


def verify_landing(lake: Lakehouse, markets: DataFrame | None = None) -> None:
    """Run optional pre-ingestion checks: every landing file has records, and every market has both series.

    If ``markets`` is omitted, check every market with at least one landing file.
    """
    listing = materialize(list_landing(lake.spark, lake.landing))
    require_rows(listing, "landing")
    # Spark's readers skip zero-byte files, so add them from the listing.
    empty_files = listing.filter(F.col("size_bytes") == 0).withColumn(
        "content", F.lit("")
    )
    require_payloads(
        read_landing(lake.spark, lake.landing).unionByName(
            empty_files, allowMissingColumns=True
        )
    )
    if markets is None:
        markets = listing.select("market_id").distinct()
    require_series_present(
        listing.withColumnRenamed("file_path", "source_file"), markets
    )
