"""Backfill: load historical and revised observations for requested date ranges.

Silver's key includes the source file, so a revision under a new file name would be averaged with the original value.
Backfilled rates therefore go to a table keyed by market, series and date, and their raw rows never reach silver.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.analytics.ranges import requested_ranges
from rateflow.operators.joins import lookup_join
from rateflow.operators.observations import (
    filter_date_range,
    deliveries,
    with_ingest_time,
)
from rateflow.plans.gold import update_gold
from rateflow.plans.silver import upsert_silver_incremental
from rateflow.quality.gates import get_expected_series
from rateflow.schemas import OBSERVATION_KEY, SERIES_KEY
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.landing import get_data_files, parse_file_records, read_landing
from rateflow.sources.merging import merge_into
from rateflow.sources.raw_log import BACKFILL_PREFIX, RawLog
from rateflow.sources.tables import Table
from rateflow.storage.scratch import materialize_with_metrics

_UPLOAD_ORDER = ("uploaded_at", "source_file", "rate")


def backfill(
    lake: Lakehouse, name: str, uploads: DataFrame, requests: DataFrame
) -> int:
    """Update silver, run `load_backfill` into ``lake.backfilled``, rebuild gold and return its row count."""
    upsert_silver_incremental(lake)
    load_backfill(lake.bronze, lake.backfilled, name, uploads, requests)
    return update_gold(lake)


def load_backfill(
    bronze: RawLog, rates: Table, name: str, uploads: DataFrame, requests: DataFrame
) -> None:
    """Append all uploaded records to bronze and upsert those within ``requests`` into ``rates``.

    The latest upload takes precedence. The load is tagged with ``name`` and a digest of its records, so reruns are
    idempotent, while different files loaded under a previously used name are still appended.
    """
    records = with_ingest_time(parse_file_records(get_data_files(uploads)))
    record_hash = F.xxhash64(
        "market_id", "source_file", "raw_date", F.isnull("raw_date"), "raw_value"
    )
    records, digest = materialize_with_metrics(
        records, F.sum(record_hash.cast("decimal(28,0)"))
    )
    bronze.append(records, f"{BACKFILL_PREFIX}{name}-{int(digest or 0) % 2**64:016x}")
    merge_into(
        filter_requested_ranges(deliveries(records), requests),
        rates,
        OBSERVATION_KEY,
        _UPLOAD_ORDER,
    )


def backfill_folder(
    lake: Lakehouse, name: str, folder: str, start: date, end: date
) -> int:
    """Run `backfill` for both series of every market in ``folder``, which uses the landing folder layout."""
    uploads = read_landing(lake.spark, folder)
    requests = get_expected_series(uploads.select("market_id").distinct()).withColumns(
        {
            "request_id": F.xxhash64(*SERIES_KEY),
            "start_date": F.lit(start),
            "end_date": F.lit(end),
        }
    )
    return backfill(lake, name, uploads, requests)


def filter_requested_ranges(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the observations within a requested date range for their market and series."""
    ranges = requested_ranges(requests).drop("request_count")
    # The ranges are disjoint, so no observation is duplicated.
    covered = filter_date_range(
        lookup_join(observations, ranges, SERIES_KEY),
        F.col("range_start"),
        F.col("range_end"),
    )
    return covered.select(*observations.columns)
