"""Restartable runs that stop at a failed quality gate, journal each stage's status and resume from the failure."""

import logging

import pyarrow as pa
from pyspark.sql import functions as F

from rateflow.plans.bronze import verify_bronze
from rateflow.plans.gold import update_gold
from rateflow.plans.quarantine import accepted_rows, quarantine_bad_files
from rateflow.plans.silver import upsert_silver
from rateflow.quality.gates import GateError
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.tables import Table

logger = logging.getLogger(__name__)

JOURNAL_SCHEMA = (
    "attempt int, stage string, status string, table_rows bigint, bad_rows bigint"
)


def get_run_journal(lake: Lakehouse, run_name: str) -> Table:
    """Return the run's journal table, which has one row per attempt and stage."""
    return lake.table(f"journals/{run_name}", JOURNAL_SCHEMA)


def attempt_run(lake: Lakehouse, run_name: str) -> bool:
    """Execute the run's incomplete stages, record the results in its journal and return whether all are complete.

    Any null date outside the quarantine fails the silver stage. A stage's status is 'ok', 'failed', 'blocked' (an
    upstream stage failed) or 'reused' (completed in an earlier attempt).
    """
    stages = (
        ("bronze", lake.bronze, lambda: verify_bronze(lake.bronze.read())),
        (
            "silver",
            lake.silver,
            lambda: upsert_silver(lake, accepted_rows(lake), strict=True).rows,
        ),
        ("gold", lake.gold, lambda: update_gold(lake)),
    )
    journal = get_run_journal(lake, run_name)
    completed_stage = F.when(F.col("status") == "ok", F.col("stage"))
    last_attempt, completed_stages = (
        journal.read().agg(F.max("attempt"), F.collect_set(completed_stage)).first()
    )

    entries, has_failed = [], False
    for stage, table, run_stage in stages:
        row_count, bad_row_count = None, 0
        if stage in completed_stages:
            status = "reused"
        elif has_failed:
            status = "blocked"
        else:
            try:
                status, row_count = "ok", run_stage()
            except GateError as exc:
                logger.warning("Stopped at %s: %s", stage, exc)
                status, bad_row_count, has_failed = "failed", exc.count, True
        entry = (
            (last_attempt or 0) + 1,
            stage,
            status,
            table.read().count() if row_count is None else row_count,
            bad_row_count,
        )
        entries.append(dict(zip(journal.columns, entry)))
    journal.append(lake.spark.createDataFrame(pa.Table.from_pylist(entries)))
    return not has_failed


def run_with_quarantine(lake: Lakehouse, run_name: str) -> bool:
    """Attempt a run, quarantine files with invalid dates, retry without them and return whether it completed."""
    attempt_run(lake, run_name)
    quarantine_bad_files(lake)
    return attempt_run(lake, run_name)
