"""The bronze table: an append-only log of raw records."""

from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rateflow.schemas import BRONZE_SCHEMA
from rateflow.storage import folders
from rateflow.storage.metastore import register_table
from rateflow.storage.parquet import conform_to_schema, read_parquet, write_parquet

LOAD_COLUMN = "load"
# Tag prefixes that identify a load's origin, and the tag reserved for the legacy log.
INGEST_PREFIX = "ingested-"
BACKFILL_PREFIX = "backfill-"
HISTORY_LOAD = "history"


@dataclass(frozen=True)
class RawLog:
    """A Parquet table with one immutable partition per load.

    ``history`` is a legacy table that predates this log. It is read in place and never modified. It is mutually
    exclusive with ``name``, because the catalog table would not include its rows.
    """

    spark: SparkSession
    path: str
    schema: str = BRONZE_SCHEMA
    history: DataFrame | None = None
    name: str | None = None

    def __post_init__(self) -> None:
        if self.name and self.history is not None:
            raise ValueError(
                f"{self.name} would miss the log's history; append it as a load instead"
            )

    def loads(self) -> list[str]:
        """Return the tags of all loads."""
        tags = [
            unquote(name.partition("=")[2])
            for name in folders.list_names(self.spark, self.path, f"{LOAD_COLUMN}=.+")
        ]
        return tags if self.history is None else [HISTORY_LOAD, *tags]

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append a load atomically. The write is skipped if a load with the same ``tag`` already exists."""
        attempt_id = uuid4().hex
        target_path = self._folder(tag or attempt_id)
        if not folders.exists(self.spark, target_path):
            staging_path = f"{self.path}/_{attempt_id}"
            write_parquet(conform_to_schema(df, self.schema), staging_path)
            folders.rename(self.spark, staging_path, target_path)
        self.register()

    def register(self) -> None:
        """Register the table and all its loads in the catalog, if ``name`` is set."""
        if self.name:
            register_table(
                self.spark, self.name, self.path, self.schema, [f"{LOAD_COLUMN} string"]
            )

    def read(self, loads: Collection[str] | None = None) -> DataFrame:
        """Read the given ``loads``, or the entire log by default."""
        loads = self.loads() if loads is None else loads
        if self.history is not None and HISTORY_LOAD in loads:
            return conform_to_schema(self.history, self.schema).union(
                self.read(set(loads) - {HISTORY_LOAD})
            )
        return read_parquet(
            self.spark, self.schema, [self._folder(tag) for tag in loads]
        )

    def follow(self) -> DataFrame:
        """Read the entire log as a streaming DataFrame."""
        if self.history is not None:
            raise ValueError(
                "A stream would miss the log's history; load it with replay_history instead"
            )
        folders.make_folder(self.spark, self.path)
        return self.spark.readStream.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def _folder(self, tag: str) -> str:
        return f"{self.path}/{LOAD_COLUMN}={quote(tag, safe='')}"
