"""Ingestion monitoring: parse failures, load sessions and unpaired series loads.

Each job stores a small summary of every batch under the batch's tag and recomputes the affected partitions from
those summaries, so reprocessing a batch is idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.functions.dates import MICROS_PER_MINUTE, time_bucket, utc_date
from rateflow.operators.counts import count_parse_failures
from rateflow.operators.intervals import merge_intervals
from rateflow.operators.observations import in_series, parse_observations
from rateflow.schemas import INFLATION, INTEREST, MARKET_KEY
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.tables import Table
from rateflow.storage.parquet import conform_to_schema, no_rows
from rateflow.storage.scratch import materialize_with_metrics
from rateflow.streaming.sinks import for_each_batch

UNKNOWN_AREA = "unknown"

_AREAS_SCHEMA = "market_id bigint, area string"
_HEALTH_SCHEMA = "area string, ingest_date date, row_count bigint, null_dates bigint, null_rates bigint"
_SESSIONS_SCHEMA = (
    "market_id bigint, session_start timestamp, session_end timestamp, row_count bigint, interest_rows bigint, "
    "inflation_rows bigint"
)
_LOADS_SCHEMA = "market_id bigint, is_interest boolean, ingested_at timestamp"
_PAIRS_SCHEMA = (
    "market_id bigint, interest_at timestamp, inflation_at timestamp, status string"
)


def track_ingest_health(lake: Lakehouse, markets: DataFrame | None = None) -> Table:
    """Maintain row and parse failure counts per currency area and UTC ingestion date.

    Each batch is aggregated per market before the join to ``markets``, so high-volume markets do not skew the join.
    """
    health = lake.table("ingest_health", _HEALTH_SCHEMA, "ingest_date")
    batch_counts = lake.table(
        "ingest_counts", _HEALTH_SCHEMA, "ingest_date", by_batch=True
    )
    areas = (
        no_rows(lake.spark, _AREAS_SCHEMA)
        if markets is None
        else conform_to_schema(markets, _AREAS_SCHEMA)
    )

    def sum_counts(counts: DataFrame) -> DataFrame:
        totals = [
            F.sum(name).alias(name)
            for name in ("row_count", "null_dates", "null_rates")
        ]
        return counts.groupBy("area", "ingest_date").agg(*totals)

    def count_batch(batch: DataFrame, tag: str) -> None:
        parsed = parse_observations(batch).withColumn(
            "ingest_date", utc_date("ingested_at")
        )
        counts = count_parse_failures(parsed, ("market_id", "ingest_date"))
        counts_with_area = counts.join(areas, "market_id", "left").fillna(
            {"area": UNKNOWN_AREA}
        )
        if partitions := batch_counts.write_batch(sum_counts(counts_with_area), tag):
            health.recovered().overwrite_partitions(
                sum_counts(batch_counts.read(partitions)), partitions
            )

    for_each_batch(lake.bronze.follow(), lake.progress("ingest_health"), count_batch)
    return health


def track_load_sessions(lake: Lakehouse, gap_minutes: int = 30) -> Table:
    """Sessionize each market's ingestion, starting a new session after a gap longer than ``gap_minutes``.

    Rows in one time bucket of that length always share a session, so each batch is pre-aggregated by bucket. A
    late-arriving bucket can still extend stored sessions or merge two of them.
    """
    sessions = lake.table("load_sessions", _SESSIONS_SCHEMA, utc_date("session_end"))
    bucket_table = lake.table(
        "load_slots", _SESSIONS_SCHEMA, utc_date("session_end"), by_batch=True
    )

    def merge_batch(batch: DataFrame, tag: str) -> None:
        buckets = batch.groupBy(
            "market_id", time_bucket("ingested_at", gap_minutes * MICROS_PER_MINUTE)
        ).agg(
            F.min("ingested_at").alias("session_start"),
            F.max("ingested_at").alias("session_end"),
            F.count("*").alias("row_count"),
            F.count_if(in_series(batch, INTEREST)).alias("interest_rows"),
            F.count_if(in_series(batch, INFLATION)).alias("inflation_rows"),
        )
        buckets, first_period = materialize_with_metrics(
            buckets.select(*sessions.columns),
            _period_before(sessions, "session_start", gap_minutes),
        )
        if first_period is None:
            return
        bucket_table.write_batch(buckets, tag)
        affected_periods = _periods_from(sessions.recovered(), first_period)
        (earliest_period,) = (
            sessions.read(affected_periods)
            .agg(_period_before(sessions, "session_start", 0))
            .first()
        )
        intervals = bucket_table.read(
            _periods_from(
                bucket_table, min(first_period, earliest_period or first_period)
            )
        )
        session_expiry = F.col("session_end") + _minutes(gap_minutes)
        merged = merge_intervals(
            intervals, MARKET_KEY, "session_start", "session_end", session_expiry
        )
        sessions.overwrite_partitions(
            merged.filter(sessions.partition >= first_period), affected_periods
        )

    for_each_batch(lake.bronze.follow(), lake.progress("load_sessions"), merge_batch)
    return sessions


def track_series_pairing(lake: Lakehouse, tolerance_minutes: int = 60) -> Table:
    """Incrementally maintain the result of `pair_loads` over the interest and inflation streams.

    A stream-stream outer join emits unmatched loads only after the watermark passes, and drops late data. This job
    emits an unmatched load immediately and retracts it when its match arrives.
    """
    loads = lake.table(
        "series_loads", _LOADS_SCHEMA, utc_date("ingested_at"), by_batch=True
    )
    pairs = lake.table(
        "series_pairing",
        _PAIRS_SCHEMA,
        utc_date(F.coalesce("interest_at", "inflation_at")),
    )

    def read_series_stream(series: str) -> DataFrame:
        stream = lake.bronze.follow()
        is_interest = F.lit(series == INTEREST).alias("is_interest")
        return stream.filter(in_series(stream, series)).select(
            "market_id", is_interest, "ingested_at"
        )

    def pair_batch(batch: DataFrame, tag: str) -> None:
        new_loads, first_period = materialize_with_metrics(
            batch.distinct(), _period_before(pairs, "ingested_at", tolerance_minutes)
        )
        if first_period is None:
            return
        loads.write_batch(new_loads, tag)
        # A load at the start of a period may match one at the end of the previous period.
        lookback_periods = [
            period for period in loads.partitions() if period < first_period
        ][-1:]
        candidates = loads.read(
            [*lookback_periods, *_periods_from(loads, first_period)]
        )
        paired = pair_loads(candidates.distinct(), tolerance_minutes).filter(
            pairs.partition >= first_period
        )
        pairs.overwrite_partitions(
            paired, _periods_from(pairs.recovered(), first_period)
        )

    combined_stream = read_series_stream(INTEREST).unionByName(
        read_series_stream(INFLATION)
    )
    for_each_batch(combined_stream, lake.progress("series_pairing"), pair_batch)
    return pairs


def pair_loads(loads: DataFrame, tolerance_minutes: int) -> DataFrame:
    """Return each market's pairs of interest and inflation loads within the tolerance, plus all unmatched loads.

    The range join uses time buckets as wide as the tolerance, so each load is compared with only three buckets.
    """
    bucket = time_bucket("ingested_at", tolerance_minutes * MICROS_PER_MINUTE)
    candidates = loads.select(
        F.col("market_id").alias("companion_market"),
        (~F.col("is_interest")).alias("for_interest"),
        F.col("ingested_at").alias("companion_at"),
        F.explode(F.sequence(bucket - 1, bucket + 1)).alias("companion_slot"),
    )
    load_time = F.col("ingested_at")
    match_time = F.col("companion_at")
    is_interest = F.col("is_interest")
    tolerance = _minutes(tolerance_minutes)
    join_conditions = [
        F.col("market_id") == F.col("companion_market"),
        is_interest == F.col("for_interest"),
        bucket == F.col("companion_slot"),
        match_time.between(load_time - tolerance, load_time + tolerance),
    ]
    status = (
        F.when(match_time.isNotNull(), "paired")
        .when(is_interest, "interest_only")
        .otherwise("inflation_only")
    )
    return (
        loads.join(candidates, join_conditions, "left")
        .filter(is_interest | match_time.isNull())
        .select(
            "market_id",
            F.when(is_interest, load_time).alias("interest_at"),
            F.when(is_interest, match_time).otherwise(load_time).alias("inflation_at"),
            status.alias("status"),
        )
    )


def _minutes(count: int) -> Column:
    return F.make_dt_interval(mins=F.lit(count))


def _periods_from(table: Table, first_period: int) -> list[int]:
    return [period for period in table.partitions() if period >= first_period]


def _period_before(table: Table, time_col: str, minutes: int) -> Column:
    """Return an aggregate for the first partition that can change, ``minutes`` before the earliest ``time_col``."""
    return table.layout.period(utc_date(F.min(time_col) - _minutes(minutes)))
