"""Silver layer: parse bronze rows, check for null dates and upsert by key."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.operators.joins import BYTES_PER_FIELD, Lookup, lookup_join
from rateflow.operators.observations import parse_observations
from rateflow.plans.quarantine import accepted_rows, list_regular_loads
from rateflow.quality.gates import (
    check_keys_not_null,
    format_sample_rows,
    require_no_violations,
)
from rateflow.schemas import LOAD_ORDER, MARKET_KEY, SILVER_KEY
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.merging import create_or_upsert
from rateflow.storage import folders
from rateflow.storage.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverReport:
    """Result of a silver run: the table's row count, the number of rejected markets, and the inserts and updates."""

    rows: int
    refused_markets: int
    changes: DataFrame


def upsert_silver(
    lake: Lakehouse,
    bronze: DataFrame,
    strict: bool = False,
    previously_rejected: DataFrame | None = None,
) -> SilverReport:
    """Upsert bronze rows into silver, creating the table if needed. The operation is idempotent.

    Null dates are counted before any write and added to the counts in ``previously_rejected``. A market with any null
    date is excluded entirely and recorded in ``lake.refused_markets``; with ``strict``, the run fails instead.
    """
    parsed = parse_observations(bronze)
    null_dates = check_keys_not_null(parsed, keys=MARKET_KEY)
    if previously_rejected is not None:
        null_dates = (
            null_dates.union(previously_rejected)
            .groupBy(*MARKET_KEY)
            .agg(F.sum("null_keys").alias("null_keys"))
        )
    rejected, rejected_count = materialize_with_metrics(null_dates, F.count("*"))
    if rejected_count:
        if strict:
            require_no_violations(rejected, "rows have a null date", weight="null_keys")
        logger.warning(
            "Refused %d markets for null dates: %s",
            rejected_count,
            format_sample_rows(rejected),
        )
        rejected_ids = Lookup(
            rejected.select(*MARKET_KEY), rejected_count * BYTES_PER_FIELD
        )
        parsed = lookup_join(parsed, rejected_ids, MARKET_KEY, "left_anti")

    changes = create_or_upsert(parsed, lake.silver, SILVER_KEY, LOAD_ORDER)
    # Write this last so that retrying after a failed merge does not double-count null dates.
    lake.refused_markets.overwrite(rejected)
    return _build_report(lake, rejected_count, changes)


def upsert_silver_incremental(lake: Lakehouse, strict: bool = False) -> SilverReport:
    """Upsert only new loads into silver, with the same result as `upsert_silver` over all `accepted_rows`.

    This is a no-op if there are no new loads, unless ``strict`` is set. All loads are reprocessed after a quarantine
    change, when rows arrive out of ingestion order, and once after the initial load to deduplicate it.
    """
    silver_exists = lake.silver.recovered().exists()
    loads = list_regular_loads(lake)
    bookmark = _Bookmark.load(lake)
    new_loads = sorted(set(loads) - set(bookmark.loads))
    if not new_loads and not strict:
        no_changes = lake.silver.read(()).withColumn(
            "change", F.lit(None).cast("string")
        )
        return _build_report(lake, lake.refused_markets.count(), no_changes)

    time_bounds = [F.unix_micros(agg_fn("ingested_at")) for agg_fn in (F.min, F.max)]
    earliest, latest = lake.bronze.read(new_loads).agg(*time_bounds).first()
    is_in_order = (
        earliest is None or bookmark.latest is None or earliest > bookmark.latest
    )
    if bookmark.is_settled and is_in_order:
        report = upsert_silver(
            lake, accepted_rows(lake, new_loads), strict, lake.refused_markets.read()
        )
    else:
        report = upsert_silver(lake, accepted_rows(lake, loads), strict)
    latest = max(
        (ts for ts in (latest, bookmark.latest) if ts is not None), default=None
    )
    _Bookmark(loads, latest, is_settled=silver_exists).save(lake)
    return report


@dataclass(frozen=True)
class _Bookmark:
    """Incremental state: processed loads, their latest ingestion time in microseconds, and whether a merge has run."""

    loads: Sequence[str] = ()
    latest: int | None = None
    is_settled: bool = False

    @classmethod
    def load(cls, lake: Lakehouse) -> "_Bookmark":
        """Load the saved bookmark, resetting it if silver is missing or the quarantine or rejected markets changed."""
        state = folders.read_json(lake.spark, lake.progress("silver.json"))
        is_valid = (
            state and state.pop("stamps") == cls._stamps(lake) and lake.silver.exists()
        )
        return cls(**state) if is_valid else cls()

    def save(self, lake: Lakehouse) -> None:
        state = asdict(self) | {"stamps": self._stamps(lake)}
        folders.write_text(lake.spark, lake.progress("silver.json"), json.dumps(state))

    @staticmethod
    def _stamps(lake: Lakehouse) -> list[str]:
        return [lake.refused_markets.stamp(), lake.quarantine.stamp()]


def _build_report(
    lake: Lakehouse, rejected_count: int, changes: DataFrame
) -> SilverReport:
    row_count = lake.silver.count()
    logger.info(
        "Silver holds %d rows; %d markets are refused", row_count, rejected_count
    )
    return SilverReport(row_count, rejected_count, changes)
