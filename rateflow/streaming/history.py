"""Backfill a streaming job from a historical raw log."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.tables import Table

StreamingJob = Callable[[Lakehouse], Table]


def replay_history(
    history_df: DataFrame, lake: Lakehouse, job: StreamingJob, num_chunks: int = 3
) -> Table:
    """Load ``history_df`` into ``lake.bronze`` in ``num_chunks`` ingestion time ranges, running ``job`` after each.

    The job stops after each chunk and resumes from its checkpoint, so a failure loses at most one chunk of work and
    the call is safe to retry. Returns the job's output table.
    """
    start, end = history_df.agg(
        F.unix_micros(F.min("ingested_at")), F.unix_micros(F.max("ingested_at"))
    ).first()
    if start is None:
        return job(lake)
    bounds = [
        F.timestamp_micros(F.lit(start + (end + 1 - start) * i // num_chunks))
        for i in range(num_chunks + 1)
    ]
    for i in range(num_chunks):
        in_chunk = (F.col("ingested_at") >= bounds[i]) & (
            F.col("ingested_at") < bounds[i + 1]
        )
        lake.bronze.append(
            history_df.filter(in_chunk),
            tag=f"history-{start}-{end}-{i + 1}-of-{num_chunks}",
        )
        table = job(lake)
    return table
