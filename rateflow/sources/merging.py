"""Upserts into stored tables that minimize the amount of data rewritten."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rateflow.operators.joins import fits_broadcast, estimate_row_bytes
from rateflow.operators.merge import (
    INSERT,
    UPDATE,
    apply_changes,
    compute_changes,
    merge_with_change_flags,
    estimate_update_bytes,
)
from rateflow.sources.tables import Table
from rateflow.storage.parquet import compact_write_settings
from rateflow.storage.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Changes:
    """Pending inserts and updates for ``table`` with merge key ``on``, materialized along with their metrics."""

    table: Table
    on: Sequence[str]
    rows: DataFrame
    partitions: list[int]
    updated_partitions: list[int]
    update_size: int | None
    merged: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, table: Table, on: Sequence[str]) -> "Changes":
        """Build a change set from a DataFrame with the table's columns and a ``change`` column."""
        changed_partition = F.when(F.col("change").isNotNull(), table.partition)
        updated_partition = F.when(F.col("change") == UPDATE, table.partition)
        metrics = (
            F.collect_set(changed_partition),
            F.collect_set(updated_partition),
            estimate_update_bytes(df),
        )
        return cls(table, on, *materialize_with_metrics(df, *metrics))

    @classmethod
    def among(cls, merged: DataFrame, table: Table, on: Sequence[str]) -> "Changes":
        """Build a change set from the output of `merge_with_change_flags` for full partitions.

        The merged rows are retained so that `write` needs no join or shuffle.
        """
        with compact_write_settings(merged.sparkSession):
            unfiltered = cls.of(merged, table, on)
        return replace(
            unfiltered,
            rows=unfiltered.rows.filter(F.col("change").isNotNull()),
            merged=unfiltered.rows,
        )

    def read(self, partitions: Collection[int]) -> DataFrame:
        """Read the given ``partitions`` with the pending changes applied."""
        table = self.table
        changed = set(partitions) & set(self.partitions)
        partition_filter = table.partition.isin(*sorted(changed))
        if self.merged is None:
            return apply_changes(
                table.read(partitions),
                self.rows.filter(partition_filter),
                self.on,
                self.update_size,
            )
        return (
            self.merged.filter(partition_filter)
            .select(*table.columns)
            .union(table.read(set(partitions) - changed))
        )

    def write(self) -> DataFrame:
        """Overwrite partitions that have updates, append to insert-only partitions, and return the changes."""
        table = self.table
        updated = self.updated_partitions
        pre_partitioned = self.merged is not None
        if updated:
            table.overwrite_partitions(self.read(updated), updated, pre_partitioned)
        if len(self.partitions) > len(updated):
            table.append(
                self.rows.filter(~table.partition.isin(*updated)), pre_partitioned
            )
        return self.rows


def create_or_upsert(
    source: DataFrame, table: Table, on: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Upsert with `merge_into` if the table exists; otherwise create it from ``source`` without deduplicating."""
    if table.exists():
        return merge_into(source, table, on, order_by)
    table.create(source)
    return table.read().withColumn("change", F.lit(INSERT))


def merge_into(
    source: DataFrame,
    table: Table,
    on: Sequence[str],
    order_by: Sequence[str] = (),
    only_newer: bool = False,
) -> DataFrame:
    """Upsert ``source`` and return the applied changes. Retrying after a failure applies the remaining changes."""
    return find_changes(source, table, on, order_by, only_newer).write()


def find_changes(
    source: DataFrame,
    table: Table,
    on: Sequence[str],
    order_by: Sequence[str] = (),
    only_newer: bool = False,
) -> Changes:
    """Return the changes that upserting ``source`` would make (see `compute_changes`).

    The table's partition must be derivable from the merge key. If `prune_target` selects full partitions, they are
    merged in the same shuffle that detects the changes.
    """
    target, has_full_partitions = _prune_target(source, table, on)
    if (
        has_full_partitions
        and (
            merged := merge_with_change_flags(
                target, source, on, table.partition, order_by, only_newer
            )
        )
        is not None
    ):
        return Changes.among(merged, table, on)
    return Changes.of(
        compute_changes(target, source, on, order_by, only_newer), table, on
    )


def prune_target(source: DataFrame, table: Table, on: Sequence[str]) -> DataFrame:
    """Return only the target rows that could match ``source``, so that a small batch does not shuffle a large table.

    Only the partitions present in the source are read. If the source's key prefixes (all key columns but the last)
    are small enough to broadcast, rows are also filtered by prefix: for silver, this keeps rows from the same files.
    Each prefix is broadcast as a single hash, which is safe because a collision only retains a few extra rows.
    """
    return _prune_target(source, table, on)[0]


def _prune_target(
    source: DataFrame, table: Table, on: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the rows for `prune_target` and whether they make up full partitions."""
    target_schema = StructType.fromDDL(table.schema)
    prefix_hash = F.xxhash64(
        *[F.col(name).cast(target_schema[name].dataType) for name in on[:-1] or on]
    )
    prefixes = source.select(
        prefix_hash.alias("_owner"), table.partition.alias("_partition")
    )
    # Estimate first to avoid shuffling for a lookup that is too large to broadcast. The merge is exact either way.
    size_estimate = F.approx_count_distinct(F.xxhash64(*prefixes.columns)) * F.max(
        estimate_row_bytes(prefixes)
    )
    size_bytes, partitions = prefixes.agg(
        size_estimate, F.collect_set("_partition")
    ).first()
    target = table.recovered().read(partitions)
    if not fits_broadcast(table.spark, size_bytes):
        return target, True
    prefixes = materialize(prefixes.select("_owner").distinct())
    return (
        target.join(F.broadcast(prefixes), prefix_hash == F.col("_owner"), "left_semi"),
        False,
    )
