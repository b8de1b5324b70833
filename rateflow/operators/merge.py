"""Keyed merges in two steps: compute the changes, then apply them.

Computing the changes takes one aggregation over source and target. Applying them joins the target only to the
updated keys, which are usually few, and avoids shuffling its other rows. A merge that has to shuffle the whole target
anyway can do both steps in that one shuffle with `merge_with_change_flags`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.operators.gathering import repartition_for_write, reduce_by_key
from rateflow.operators.joins import Lookup, estimate_row_bytes, sparse_join
from rateflow.operators.observations import any_null
from rateflow.storage.scratch import materialize_with_metrics

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
KEEP = "keep"
NULL_KEY = "null_key"


def get_latest_records(
    df: DataFrame, on: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, with nulls ranked lowest.

    The other columns break remaining ties, so the result is deterministic on task retry.
    """
    tiebreakers = [name for name in df.columns if name not in (*on, *order_by)]
    latest = F.max(F.struct(*order_by, *tiebreakers))
    return (
        df.groupBy(*on)
        .agg(latest.alias("_winner"))
        .select(*on, "_winner.*")
        .select(*df.columns)
    )


def classify_changes(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    order_by: Sequence[str] = (),
    only_newer: bool = False,
) -> DataFrame:
    """Return one row per source or target key, with the ``change`` a merge would make and the values it would write.

    The change is `INSERT` (only in the source), `KEEP` (only in the target), `UPDATE` (some target row differs),
    `UNCHANGED`, or `NULL_KEY` (null keys never match). ``source_rows`` counts a key's source rows, of which the
    greatest by ``order_by`` is used. With ``only_newer``, which requires those columns in the target, that row must
    also rank above the target row.
    """
    value_columns, rank_columns, compare_columns = _resolve_merge_columns(
        target, on, order_by, only_newer
    )
    both = source.select(*on, F.struct(*rank_columns).alias("_offered")).unionByName(
        target.select(*on, F.struct(*compare_columns).alias("_stored")),
        allowMissingColumns=True,
    )
    aggregated = reduce_by_key(both, on, _aggregate_by_key)
    change = _change_type(on, compare_columns, only_newer)
    return aggregated.select(
        *on,
        *[F.col("_offered")[name].alias(name) for name in value_columns],
        change.alias("change"),
        "source_rows",
    )


def compute_changes(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    order_by: Sequence[str] = (),
    only_newer: bool = False,
) -> DataFrame:
    """Return the inserts and updates from `classify_changes`.

    The job fails on a null source key, and on a duplicate source key unless ``order_by`` is given to deduplicate it.
    """
    classified = classify_changes(target, source, on, order_by, only_newer)
    return classified.filter(_is_changed(on, order_by)).drop("source_rows")


def merge_with_change_flags(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    partition: Column,
    order_by: Sequence[str] = (),
    only_newer: bool = False,
) -> DataFrame | None:
    """Return all of ``target`` with `compute_changes` applied in one shuffle, ordered by ``partition`` and key.

    ``change`` is set on one row of each inserted or updated key, and null on all others. Returns None if a key may
    have too many duplicates for one task; `compute_changes` pre-aggregates such rows before the shuffle.
    """
    value_columns, rank_columns, compare_columns = _resolve_merge_columns(
        target, on, order_by, only_newer
    )
    both = source.select(
        *on, *rank_columns, F.lit(False).alias("_is_stored")
    ).unionByName(
        target.withColumn("_is_stored", F.lit(True)), allowMissingColumns=True
    )
    if not (repartitioned := repartition_for_write(both, on, partition)):
        return None

    (df, key_window), is_target, is_first = (
        repartitioned,
        F.col("_is_stored"),
        F.col("_place") == 1,
    )
    target_first = key_window.orderBy(is_target.desc())
    full_frame = target_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggs = _merge_aggregates(
        F.when(~is_target, F.struct(*rank_columns)),
        F.when(is_target, F.struct(*compare_columns)),
    )
    window_aggs = {name: agg.over(full_frame) for name, agg in aggs.items()}
    matched = df.withColumns(
        window_aggs | {"_place": F.row_number().over(target_first)}
    )
    merged = matched.filter(is_target | is_first).withColumn(
        "change", _change_type(on, compare_columns, only_newer)
    )
    is_changed = _is_changed(on, order_by)
    return merged.select(
        *on,
        *[
            F.when(is_changed, F.col("_offered")[name])
            .otherwise(F.col(name))
            .alias(name)
            for name in value_columns
        ],
        F.when(is_changed & is_first, F.col("change")).alias("change"),
    )


def estimate_update_bytes(changes: DataFrame) -> Column:
    """Return an aggregate for the size of the updates, which `apply_changes` uses to choose a join strategy."""
    return F.sum(F.when(F.col("change") == UPDATE, estimate_row_bytes(changes)))


def apply_changes(
    target: DataFrame, changes: DataFrame, on: Sequence[str], update_bytes: int | None
) -> DataFrame:
    """Apply materialized `compute_changes` output to ``target``. Every row of an updated key gets the new values."""
    inserts = changes.filter(F.col("change") == INSERT).select(*target.columns)
    if not update_bytes:
        return target.union(inserts)
    value_columns = [name for name in target.columns if name not in on]
    updates = changes.filter(F.col("change") == UPDATE).select(
        *on, F.struct(*value_columns).alias("_new")
    )
    new_values = F.col("_new")
    updated = sparse_join(
        target, Lookup(updates, update_bytes), on, "left"
    ).withColumns(
        {
            name: F.when(new_values.isNull(), F.col(name)).otherwise(new_values[name])
            for name in value_columns
        }
    )
    return updated.select(*target.columns).union(inserts)


def upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Update the target rows whose key is in ``source`` and insert one row per new key. No rows are deleted."""
    changes = compute_changes(target, source, on, order_by)
    changes, update_bytes = materialize_with_metrics(
        changes, estimate_update_bytes(changes)
    )
    return apply_changes(target, changes, on, update_bytes)


def _resolve_merge_columns(
    target: DataFrame, on: Sequence[str], order_by: Sequence[str], only_newer: bool
) -> tuple[list[str], list[str], list[str]]:
    """Return the columns to write, the columns to rank source rows by, and the columns to compare with the target."""
    value_columns = [name for name in target.columns if name not in on]
    rank_columns = [
        *order_by,
        *[name for name in value_columns if name not in order_by],
    ]
    return value_columns, rank_columns, rank_columns if only_newer else value_columns


def _merge_aggregates(
    source_values: Column | str, target_values: Column | str
) -> dict[str, Column]:
    return {
        "_offered": F.max(source_values),
        "source_rows": F.count(source_values),
        "_least": F.min(target_values),
        "_greatest": F.max(target_values),
    }


def _aggregate_by_key(both: DataFrame, on: Sequence[str]) -> DataFrame:
    return both.groupBy(*on).agg(
        *[
            agg.alias(name)
            for name, agg in _merge_aggregates("_offered", "_stored").items()
        ]
    )


def _change_type(
    on: Sequence[str], compare_columns: Sequence[str], only_newer: bool
) -> Column:
    source_values = F.struct(
        *[F.col("_offered")[name].alias(name) for name in compare_columns]
    )
    if only_newer:
        needs_update = source_values > F.col("_greatest")
    else:
        needs_update = (source_values != F.col("_least")) | (
            source_values != F.col("_greatest")
        )
    return (
        F.when(F.col("_offered").isNull(), KEEP)
        .when(any_null(on), NULL_KEY)
        .when(F.col("_greatest").isNull(), INSERT)
        .when(needs_update, UPDATE)
        .otherwise(UNCHANGED)
    )


def _is_changed(on: Sequence[str], order_by: Sequence[str]) -> Column:
    change = F.col("change")
    key_checks = F.when(change == NULL_KEY, _raise_key_error("Null merge key", on))
    if not order_by:
        key_checks = key_checks.when(
            F.col("source_rows") > 1, _raise_key_error("Repeated merge key", on)
        )
    return key_checks.otherwise(change.isin(INSERT, UPDATE))


def _raise_key_error(reason: str, on: Sequence[str]) -> Column:
    return F.raise_error(F.concat(F.lit(f"{reason}: "), F.struct(*on).cast("string")))
