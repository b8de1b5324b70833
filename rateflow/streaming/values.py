"""Deduplicate values and detect revisions in a stream of overlapping downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateflow.operators.gathering import reduce_by_key
from rateflow.operators.joins import Lookup, lookup_join, estimate_row_bytes
from rateflow.operators.merge import INSERT, UPDATE
from rateflow.operators.observations import deliveries
from rateflow.schemas import OBSERVATION_SCHEMA, OBSERVATION_KEY
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.merging import Changes, merge_into, prune_target
from rateflow.sources.tables import Table
from rateflow.storage.scratch import materialize, materialize_with_metrics
from rateflow.streaming.sinks import for_each_batch

_VALUE_KEY = (*OBSERVATION_KEY, "rate")
_DELIVERY_TYPE = "struct<ingested_at: timestamp, source_file: string>"
_VALUE_HISTORY_SCHEMA = (
    f"{OBSERVATION_SCHEMA}, first_seen {_DELIVERY_TYPE}, last_seen {_DELIVERY_TYPE}"
)
_ALERTS_SCHEMA = (
    "market_id bigint, series string, obs_date date, distinct_rates int, first_rate decimal(10,4), "
    "latest_rate decimal(10,4), first_changed_at timestamp"
)


def emit_distinct_values(lake: Lakehouse) -> Table:
    """Append each distinct rate of an observation once, in the first batch that contains it.

    Duplicates can arrive years later, so the output table serves as state: each batch is anti-joined against the
    affected months. Unlike ``dropDuplicates``, this deduplicates before the shuffle and does not pin the task count.
    """
    target = lake.observations("distinct_values", OBSERVATION_SCHEMA)

    def emit_batch(batch: DataFrame, _: str) -> None:
        values, stored = _lookup_stored_rows(
            deliveries(batch, need_rate=True).select(*_VALUE_KEY).distinct(), target
        )
        target.append(values.join(stored, list(_VALUE_KEY), "left_anti"))

    for_each_batch(lake.bronze.follow(), lake.progress("distinct_values"), emit_batch)
    return target


def alert_on_revisions(lake: Lakehouse) -> Table:
    """Maintain a table of the observations that have been delivered with more than one rate.

    The state holds the first and last delivery of each rate, so merges are order-independent and idempotent.
    """
    value_history = lake.observations("value_sightings", _VALUE_HISTORY_SCHEMA)
    alerts = lake.observations("revision_alerts", _ALERTS_SCHEMA)

    def update_alerts(batch: DataFrame, _: str) -> None:
        delivery = F.struct("ingested_at", "source_file")
        old_state = F.struct("first_seen", "last_seen")
        incoming = deliveries(batch, need_rate=True).select(
            *_VALUE_KEY, delivery.alias("delivery")
        )
        stored = prune_target(incoming, value_history, OBSERVATION_KEY).select(
            *_VALUE_KEY, old_state.alias("old")
        )
        combined = incoming.unionByName(stored, allowMissingColumns=True)
        new_state = materialize(
            reduce_by_key(combined, OBSERVATION_KEY, _aggregate_value_history)
        )
        merge_into(
            materialize(_summarize_revisions(new_state.filter("is_revised"))),
            alerts,
            OBSERVATION_KEY,
        )
        Changes.of(
            new_state.filter(F.col("change").isNotNull()), value_history, _VALUE_KEY
        ).write()

    for_each_batch(
        lake.bronze.follow(), lake.progress("revision_alerts"), update_alerts
    )
    return alerts


def _lookup_stored_rows(values: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Return the materialized ``values`` and the rows of ``table`` with matching observation keys."""
    key_bytes = F.sum(estimate_row_bytes(values.select(*OBSERVATION_KEY)))
    values, size_bytes, partitions = materialize_with_metrics(
        values, key_bytes, F.collect_set(table.partition)
    )
    key_lookup = Lookup(values.select(*OBSERVATION_KEY), size_bytes)
    return values, lookup_join(
        table.recovered().read(partitions), key_lookup, OBSERVATION_KEY, "left_semi"
    )


def _aggregate_value_history(both: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge incoming and stored history per rate, keeping rows that have a ``change`` or are flagged ``is_revised``."""
    old_state = F.col("old")
    window = Window.partitionBy(*keys)
    rates = both.groupBy(*keys, "rate").agg(
        F.least(F.min("delivery"), F.max(old_state)["first_seen"]).alias("first_seen"),
        F.greatest(F.max("delivery"), F.max(old_state)["last_seen"]).alias("last_seen"),
        F.max(old_state).alias("old"),
        F.count("delivery").alias("deliveries"),
    )
    flagged = rates.withColumns(
        {
            "change": F.when(old_state.isNull(), INSERT).when(
                old_state != F.struct("first_seen", "last_seen"), UPDATE
            ),
            "is_revised": (F.count("*").over(window) > 1)
            & (F.sum("deliveries").over(window) > 0),
        }
    )
    return flagged.filter(F.col("change").isNotNull() | F.col("is_revised")).drop(
        "old", "deliveries"
    )


def _summarize_revisions(value_history: DataFrame) -> DataFrame:
    window = Window.partitionBy(*OBSERVATION_KEY).orderBy("first_seen", "rate")
    is_original = F.col("place") == 1
    return (
        value_history.withColumn("place", F.row_number().over(window))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("distinct_rates"),
            F.max(F.when(is_original, F.col("rate"))).alias("first_rate"),
            F.max(F.struct("last_seen", "rate"))["rate"].alias("latest_rate"),
            F.min(F.when(~is_original, F.col("first_seen.ingested_at"))).alias(
                "first_changed_at"
            ),
        )
    )
