"""Input tables, stored in a single directory as ``<name>.parquet``.

If the directory is a `Lakehouse` root, its landing folder, bronze table and silver table are read instead.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rateflow.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.landing import read_landing
from rateflow.storage import folders

INPUT_SCHEMAS = {
    "landing_files": "upload_id bigint, market_id bigint, file_path string, uploaded_at timestamp, content string",
    "bronze_rates": BRONZE_SCHEMA,
    "silver_rates": SILVER_SCHEMA,
    "extract_requests": (
        "request_id bigint, market_id bigint, series string, start_date date, end_date date, "
        "requested_at timestamp"
    ),
    "markets": (
        "market_id bigint, market_name string, area string, parent_id bigint, weight double, "
        "calendar_code string"
    ),
    "holidays": "calendar_code string, holiday_date date, holiday_name string",
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the input tables. Uses explicit schemas to avoid inferring them from Parquet footers."""

    spark: SparkSession
    folder: str

    @property
    def uploads(self) -> DataFrame:
        """One row per upload to the landing folder, including the full file content."""
        return (
            read_landing(self.spark, lake.landing)
            if (lake := self._lake())
            else self.read("landing_files")
        )

    @property
    def bronze(self) -> DataFrame:
        """The raw log from previous runs, one row per ingested record."""
        return (
            lake.bronze.read() if (lake := self._lake()) else self.read("bronze_rates")
        )

    @property
    def silver(self) -> DataFrame:
        """The current snapshot of typed observations."""
        return (
            lake.silver.read() if (lake := self._lake()) else self.read("silver_rates")
        )

    @property
    def requests(self) -> DataFrame:
        """Date ranges requested by downloads and backfills. Retries appear as exact duplicate rows."""
        return self.read("extract_requests")

    @property
    def markets(self) -> DataFrame:
        """The market dimension table, one row per market."""
        return self.read("markets")

    @property
    def holidays(self) -> DataFrame:
        """Dates with no published interest rate, per calendar."""
        return self.read("holidays")

    def read(self, name: str) -> DataFrame:
        """Read the input table ``name`` from Parquet."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _lake(self) -> Lakehouse | None:
        lake = Lakehouse(self.spark, self.folder)
        return lake if folders.exists(self.spark, lake.bronze.path) else None
