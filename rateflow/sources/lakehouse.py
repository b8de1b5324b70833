"""Storage locations and table definitions for the lakehouse layers."""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow import schemas
from rateflow.session import get_shuffle_partitions
from rateflow.sources.raw_log import RawLog
from rateflow.sources.tables import Layout, Table
from rateflow.storage.metastore import get_table_location
from rateflow.storage.scratch import new_scratch_path

TASKS_PER_BUCKET = 256


@dataclass(frozen=True)
class Lakehouse:
    """The storage locations of one deployment, defined centrally so that all stages use the same paths.

    Each location defaults to ``<root>/<name>`` and can be overridden in ``paths``, e.g. ``{"landing": "s3a://drop"}``.
    Set ``namespace`` to register all tables in the catalog, or ``names`` to register individual tables, e.g.
    ``{"gold": "reports.real_rates"}``. Tables already in the catalog keep their existing location.
    ``history`` is a legacy raw log that bronze extends without copying. ``layout`` applies only to new tables.
    """

    spark: SparkSession
    root: str
    paths: Mapping[str, str] = field(default_factory=dict)
    history: DataFrame | None = None
    layout: Layout = Layout()
    namespace: str | None = None
    names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession, **kwargs) -> "Lakehouse":
        """Create a lakehouse in scratch space, deriving the bucket count from the session's shuffle partitions."""
        layout = Layout(
            market_buckets=math.ceil(get_shuffle_partitions(spark) / TASKS_PER_BUCKET)
        )
        return cls(spark, new_scratch_path(spark, "lakehouse"), layout=layout, **kwargs)

    @property
    def landing(self) -> str:
        """The path of the landing folder for downloaded files."""
        return self.path("landing")

    @cached_property
    def bronze(self) -> RawLog:
        return RawLog(self.spark, history=self.history, **self._address("bronze"))

    @cached_property
    def silver(self) -> Table:
        """Typed observations per market, file and date. Rows are not deduplicated across overlapping files."""
        return self.observations("silver", schemas.SILVER_SCHEMA)

    @cached_property
    def backfilled(self) -> Table:
        """Backfilled rates per market, series and date. They take precedence over silver rates when building gold."""
        return self.observations("backfilled", schemas.OBSERVATION_SCHEMA)

    @cached_property
    def gold(self) -> Table:
        return self.months("gold")

    @cached_property
    def refused_markets(self) -> Table:
        """Markets rejected by the latest silver run, with their null date counts."""
        return self.table("refused_markets", "market_id bigint, null_keys bigint")

    @cached_property
    def refused_requests(self) -> Table:
        """Requests that returned no records in the latest extract."""
        return self.table("refused_requests", "request_id bigint")

    @cached_property
    def quarantine(self) -> Table:
        """Raw rows from files quarantined for an invalid date. Silver runs exclude these files."""
        return self.table("quarantine", schemas.QUARANTINE_SCHEMA)

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.root}/{name}")

    def progress(self, job: str) -> str:
        """Return a job's checkpoint path. It is outside the landing folder, so it is never listed as data."""
        return f"{self.path('progress')}/{job}"

    def table(
        self,
        name: str,
        schema: str,
        date_col: Column | str | None = None,
        by_batch: bool = False,
    ) -> Table:
        """Return the table ``name``, partitioned by the period of ``date_col`` if provided."""
        options = {
            "dated_by": date_col,
            "initial_layout": Layout(self.layout.months),
            "by_batch": by_batch,
        }
        return Table(self.spark, schema=schema, **options, **self._address(name))

    def observations(self, name: str, schema: str) -> Table:
        """Return a time series table whose key includes the market and observation date."""
        return replace(
            self.table(name, schema, "obs_date"),
            initial_layout=self.layout,
            holds_series=True,
        )

    def months(self, name: str) -> Table:
        """Return a gold table sorted by market and descending month, partitioned by year as a revision spans a year."""
        table = self.table(name, schemas.GOLD_SCHEMA, F.col("month").cast("date"))
        return replace(
            table,
            initial_layout=replace(self.layout, months=12),
            order=("market_id", F.desc("month")),
        )

    def _address(self, table: str) -> dict[str, str | None]:
        name = self.names.get(
            table,
            self.namespace and f"{self.namespace}.{re.sub('[^a-zA-Z0-9]', '_', table)}",
        )
        return {
            "name": name,
            "path": name and get_table_location(self.spark, name) or self.path(table),
        }
