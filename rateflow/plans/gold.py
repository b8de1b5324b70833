"""Gold layer: full rebuilds and incremental refreshes of the monthly table."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.analytics.real_rates import (
    compute_gold_changes,
    compute_monthly_real_rates,
)
from rateflow.functions.dates import month_start
from rateflow.functions.day_sets import collect_days
from rateflow.operators.joins import (
    Lookup,
    fits_broadcast,
    lookup_join,
    estimate_row_bytes,
    sparse_join,
)
from rateflow.operators.observations import split_series
from rateflow.operators.windows import sort_latest_first
from rateflow.quality.gates import require_rows
from rateflow.schemas import GOLD_KEY, MARKET_KEY, SERIES_KEY
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.merging import Changes
from rateflow.sources.tables import Table
from rateflow.storage import folders
from rateflow.storage.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)


def rebuild_gold(
    gold: Table, observations: DataFrame, keys: Sequence[str] = MARKET_KEY
) -> int:
    """Overwrite ``gold`` and return its row count. Raise before writing if ``observations`` is empty."""
    require_rows(observations, "silver")
    row_count = gold.overwrite(
        sort_latest_first(compute_monthly_real_rates(observations, keys), keys)
    )
    logger.info("Gold holds %d months", row_count)
    return row_count


def read_gold_source(lake: Lakehouse) -> DataFrame:
    """Read silver, with backfilled rates overriding all rows for the same market, series and date."""
    if not lake.backfilled.exists():
        return lake.silver.read()
    backfilled = lake.backfilled.read()
    month = month_start("obs_date").alias("month")
    backfilled_days = backfilled.groupBy(*SERIES_KEY, month).agg(
        collect_days("obs_date").alias("days")
    )
    is_backfilled = F.bit_get("days", F.dayofmonth("obs_date") - 1) == 1
    silver = split_series(lake.silver.read()).select(*backfilled.columns, month)
    unmatched = sparse_join(
        silver, backfilled_days, (*SERIES_KEY, "month"), "left_anti", is_backfilled
    )
    return unmatched.select(*backfilled.columns).union(backfilled)


def update_gold(lake: Lakehouse) -> int:
    """Rebuild gold from `read_gold_source` and return its row count. Skip the rebuild if no table has changed."""

    def get_table_versions() -> list[str]:
        return [
            table.recovered().stamp()
            for table in (lake.silver, lake.backfilled, lake.gold)
        ]

    bookmark_path = lake.progress("gold.json")
    if get_table_versions() == folders.read_json(lake.spark, bookmark_path):
        return lake.gold.count()
    row_count = rebuild_gold(lake.gold, read_gold_source(lake))
    folders.write_text(lake.spark, bookmark_path, json.dumps(get_table_versions()))
    return row_count


def refresh_gold(
    gold: Table,
    observations: Table,
    changed_keys: DataFrame,
    pending: Changes | None = None,
) -> DataFrame:
    """Refresh ``gold`` for a committed or ``pending`` merge into ``observations`` and return the change feed.

    Only the months of the markets and dates in ``changed_keys`` are recomputed, and only changed partitions are
    rewritten.
    """
    month = month_start("obs_date").alias("month")
    months = changed_keys.select(
        "market_id", month, observations.partition.alias("partition")
    ).distinct()
    months, size_bytes, partitions = materialize_with_metrics(
        months, F.sum(estimate_row_bytes(months)), F.collect_set("partition")
    )
    affected = (pending or observations).read(partitions).select("*", month)
    key_filter = months.select(*GOLD_KEY)
    # If the keys are too large to broadcast, filter after the aggregation to avoid shuffling observations for the join.
    if fits_broadcast(gold.spark, size_bytes):
        affected = lookup_join(
            affected, Lookup(key_filter, size_bytes), GOLD_KEY, "left_semi"
        )
        key_filter = None
    existing = gold.recovered().read().join(months, list(MARKET_KEY), "left_semi")
    return Changes.of(
        compute_gold_changes(existing, affected, key_filter), gold, GOLD_KEY
    ).write()
