"""Incrementally update silver and gold from the raw log. The result does not depend on how rows are batched."""

from pyspark.sql import DataFrame

from rateflow import schemas
from rateflow.operators.observations import deliveries, parse_valid_observations
from rateflow.plans.gold import refresh_gold
from rateflow.quality.layers import bad_rows
from rateflow.schemas import DELIVERY_ORDER, LOAD_ORDER, OBSERVATION_KEY, SILVER_KEY
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.merging import find_changes, merge_into
from rateflow.sources.tables import Table
from rateflow.streaming.sinks import for_each_batch


def undated_rows(lake: Lakehouse) -> Table:
    """Return the quarantine table used by `upsert_silver`."""
    return lake.table("undated_rows", schemas.QUARANTINE_SCHEMA, by_batch=True)


def upsert_silver(lake: Lakehouse) -> Table:
    """Upsert each new batch into a silver table, quarantining rows without a valid date in `undated_rows`.

    The table stores each row's ingestion time, so a late-arriving older row never overwrites a newer one.
    """
    silver = lake.observations("live_silver", schemas.TIMESTAMPED_SILVER_SCHEMA)

    def merge_batch(batch: DataFrame, tag: str) -> None:
        undated_rows(lake).write_batch(bad_rows(batch, ("obs_date",)), tag)
        merge_into(
            parse_valid_observations(batch),
            silver,
            SILVER_KEY,
            LOAD_ORDER,
            only_newer=True,
        )

    for_each_batch(lake.bronze.follow(), lake.progress("live_silver"), merge_batch)
    return silver


def maintain_gold(lake: Lakehouse) -> Table:
    """Upsert the latest delivery of each observation and refresh the affected gold months, regardless of age."""
    current = lake.observations("live_current", schemas.CURRENT_RATES_SCHEMA)
    gold = lake.months("live_gold")

    def refresh_batch(batch: DataFrame, _: str) -> None:
        changes = find_changes(
            deliveries(batch), current, OBSERVATION_KEY, DELIVERY_ORDER, only_newer=True
        )
        # Refresh gold first: once the deliveries are written, a retried batch detects no changes.
        if changes.partitions:
            refresh_gold(gold, current, changes.rows, pending=changes)
            changes.write()

    for_each_batch(lake.bronze.follow(), lake.progress("live_gold"), refresh_batch)
    return gold
