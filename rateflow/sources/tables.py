"""Tables stored as plain partitioned Parquet, accessible to any reader by path or catalog name.

Partitions are replaced using Spark's dynamic partition overwrite. A failure during the commit can lose a partition,
so rows that cannot be recomputed are staged first, allowing the next job to replay the write.
Concurrent writers are not supported.
"""

import hashlib
import json
import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rateflow.functions.dates import month_index
from rateflow.operators.gathering import shuffle_packed_rows
from rateflow.session import temporary_settings
from rateflow.storage import folders
from rateflow.storage.metastore import register_table
from rateflow.storage.parquet import (
    conform_to_schema,
    compact_write_settings,
    measured_writer,
    no_rows,
    read_parquet,
    write_parquet,
)

PARTITION_COLUMN = "period"
BATCH_COLUMN = "batch"

_DYNAMIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


@dataclass(frozen=True)
class Layout:
    """A partitioning scheme that derives partition IDs from periods of ``months`` and ``market_buckets`` hash buckets.

    A merge rewrites entire partitions. Periods limit the data rewritten by a daily load of all markets, and buckets
    limit the data rewritten when one market's history is revised. Increase the bucket count as data grows.
    """

    months: int = 1
    market_buckets: int = 1

    def period(self, date_col: Column | str) -> Column:
        """Return the first month of the period containing ``date_col``, as a yyyyMM integer."""
        if self.months == 1:
            return F.year(date_col) * 100 + F.month(date_col)
        start_month = F.floor(month_index(date_col) / self.months) * self.months
        return F.floor(start_month / 12) * 100 + start_month % 12 + 1

    def partition(self, date_col: Column | str) -> Column:
        """Return a row's partition ID. Later periods have higher IDs."""
        if self.market_buckets == 1:
            return self.period(date_col)
        return self.period(date_col) * self.market_buckets + F.pmod(
            F.xxhash64("market_id"), F.lit(self.market_buckets)
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table at ``path``, created on first write and accessed through the catalog if ``name`` is set.

    ``dated_by`` is an optional non-null date column to partition by. The layout is taken from ``initial_layout`` at
    creation and is fixed afterwards. Files are sorted by ``order``. ``by_batch`` adds a subpartition per batch.
    ``holds_series`` marks time series data (many dates with the same labels), whose rows are packed for the shuffle
    before writing.
    """

    spark: SparkSession
    path: str
    schema: str
    dated_by: Column | str | None = None
    initial_layout: Layout = Layout()
    name: str | None = None
    order: Sequence[Column | str] = ()
    by_batch: bool = False
    holds_series: bool = False

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @cached_property
    def layout(self) -> Layout:
        saved_layout = folders.read_json(self.spark, self._layout_file)
        return Layout(**saved_layout) if saved_layout else self.initial_layout

    @property
    def partition(self) -> Column:
        """The partition ID expression. A table without ``dated_by`` has a single partition with ID 0."""
        return (
            F.lit(0) if self.dated_by is None else self.layout.partition(self.dated_by)
        ).cast("bigint")

    def exists(self) -> bool:
        return folders.exists(self.spark, self._layout_file)

    def partitions(self) -> list[int]:
        names = folders.list_names(
            self.spark, self.path, f"{PARTITION_COLUMN}=-?[0-9]+"
        )
        return sorted(int(name.partition("=")[2]) for name in names)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table or the given ``partitions``. Consume the result before the next write replaces its files."""
        if self.name:
            df = self.spark.table(self._catalog_name)
            df = (
                df
                if partitions is None
                else df.filter(F.col(PARTITION_COLUMN).isin(*partitions))
            )
        elif partitions is None:
            df = read_parquet(
                self.spark,
                self.schema,
                [self.path] if folders.exists(self.spark, self.path) else [],
            )
        else:
            existing_ids = sorted(set(partitions) & set(self.partitions()))
            df = read_parquet(
                self.spark,
                self.schema,
                [self._folder(partition_id) for partition_id in existing_ids],
            )
        return df.select(*self.columns)

    def count(self) -> int:
        return self.read().count()

    def stamp(self) -> str:
        """Return a hash of the table's file names. Spark never reuses names, so writing rows always changes it."""
        return hashlib.sha256(
            "\n".join(sorted(self.read().inputFiles())).encode()
        ).hexdigest()

    def create(self, rows: DataFrame) -> int:
        """Write like `overwrite`, but do not create a missing table if ``rows`` is empty."""
        if row_count := self.recovered()._replace(
            self._arranged(rows), self.partitions()
        ):
            self._keep_layout()
        return row_count

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the entire table and return the row count. ``rows`` must not be derived from this table."""
        row_count = self.create(rows)
        self._keep_layout()
        return row_count

    def append(self, rows: DataFrame, pre_partitioned: bool = False) -> int:
        """Append rows without modifying existing data. The shuffle is skipped if they are ``pre_partitioned``."""
        row_count, _ = self.recovered()._write(
            self._arranged(rows, pre_partitioned), "append"
        )
        self._keep_layout()
        return row_count

    def write_batch(self, rows: DataFrame, tag: str) -> list[int]:
        """Idempotently write batch ``tag`` to a ``by_batch`` table and return the partitions written."""
        _, partitions = self._write(
            self._arranged(rows).withColumn(BATCH_COLUMN, F.lit(tag)), "overwrite"
        )
        self._keep_layout()
        return partitions

    def overwrite_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[int],
        pre_partitioned: bool = False,
    ) -> int:
        """Overwrite ``partitions`` with ``rows``, which may be derived from them if `recovered` was called first."""
        staging_path = f"{self._staging}/{uuid4().hex}"
        with (
            folders.removed_on_success(self.spark, staging_path),
            compact_write_settings(rows.sparkSession),
        ):
            write_parquet(conform_to_schema(rows, self.schema), f"{staging_path}/rows")
            folders.publish_text(
                self.spark,
                f"{staging_path}/pending.json",
                json.dumps(sorted(partitions)),
            )
            return self._apply(staging_path, pre_partitioned)

    def recovered(self) -> "Table":
        """Replay any `overwrite_partitions` call that failed after staging all its rows, and return this table."""
        for name in folders.list_names(self.spark, self._staging, ".+"):
            if folders.exists(self.spark, f"{self._staging}/{name}/pending.json"):
                self._apply(f"{self._staging}/{name}")
        return self

    def compact(self) -> int:
        """Compact partitions that contain files from multiple writes."""
        # Spark includes the same UUID in the names of all files from a single write.
        pattern = rf".*/{PARTITION_COLUMN}=(-?[0-9]+)/part-[0-9]+-(.{{36}})"
        writes = {
            re.match(pattern, file).groups()
            for file in self.recovered().read().inputFiles()
        }
        fragmented = [
            int(partition)
            for partition, count in Counter(
                partition for partition, _ in writes
            ).items()
            if count > 1
        ]
        return (
            self.overwrite_partitions(self.read(fragmented), fragmented)
            if fragmented
            else 0
        )

    @property
    def _layout_file(self) -> str:
        return f"{self.path}/_layout.json"

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging"

    @property
    def _partition_types(self) -> dict[str, str]:
        return (
            {PARTITION_COLUMN: "bigint", BATCH_COLUMN: "string"}
            if self.by_batch
            else {PARTITION_COLUMN: "bigint"}
        )

    @cached_property
    def _catalog_name(self) -> str:
        if self.exists() or not self.spark.catalog.tableExists(self.name):
            partitioned_by = [
                f"{name} {data_type}"
                for name, data_type in self._partition_types.items()
            ]
            register_table(
                self.spark, self.name, self.path, self.schema, partitioned_by
            )
        return self.name

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{PARTITION_COLUMN}={partition}"

    def _arranged(self, rows: DataFrame, pre_partitioned: bool = False) -> DataFrame:
        """Cluster rows by partition to avoid small files. Spark splits partitions that are too large for one task."""
        rows = conform_to_schema(rows, self.schema).withColumn(
            PARTITION_COLUMN, self.partition
        )
        if self.dated_by is not None and not pre_partitioned:
            rows = (
                shuffle_packed_rows(rows, _rebalance_by_partition)
                if self.holds_series
                else _rebalance_by_partition(rows)
            )
        return (
            rows.sortWithinPartitions(PARTITION_COLUMN, *self.order)
            if self.order
            else rows
        )

    def _apply(self, staging_path: str, pre_partitioned: bool = False) -> int:
        rows = self._arranged(
            read_parquet(self.spark, self.schema, [f"{staging_path}/rows"]),
            pre_partitioned,
        )
        row_count = self._replace(
            rows, folders.read_json(self.spark, f"{staging_path}/pending.json")
        )
        self._keep_layout()
        folders.rename(
            self.spark, f"{staging_path}/pending.json", f"{staging_path}/applied.json"
        )
        return row_count

    def _replace(self, rows: DataFrame, partitions: Collection[int]) -> int:
        row_count, written_partitions = self._write(rows, "overwrite")
        # Dynamic overwrite skips partitions that receive no rows, so truncate them explicitly.
        for partition_id in set(partitions) - set(written_partitions):
            no_rows(self.spark, self.schema).write.mode("overwrite").parquet(
                self._folder(partition_id)
            )
        if self.name:
            self.spark.catalog.refreshTable(self.name)
        return row_count

    def _write(self, rows: DataFrame, mode: str) -> list:
        if not self.exists() and folders.list_names(
            self.spark, self.path, rf"(?![_.]|{PARTITION_COLUMN}=).+"
        ):
            raise ValueError(
                f"{self.path} already holds other data, which is not taken over"
            )
        with (
            temporary_settings(rows.sparkSession, _DYNAMIC_OVERWRITE),
            compact_write_settings(rows.sparkSession),
            measured_writer(rows, [F.count("*"), F.collect_set(PARTITION_COLUMN)]) as (
                writer,
                metrics,
            ),
        ):
            if self.name:
                writer.mode(mode).insertInto(self._catalog_name)
                self.spark.catalog.refreshTable(self.name)
            else:
                writer.mode(mode).partitionBy(*self._partition_types).parquet(self.path)
        return metrics

    def _keep_layout(self) -> None:
        """Persist the layout. Called after writing the data so that a failed initial write is retried from scratch."""
        if not self.exists():
            folders.publish_text(
                self.spark, self._layout_file, json.dumps(asdict(self.layout))
            )


def _rebalance_by_partition(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", PARTITION_COLUMN)
