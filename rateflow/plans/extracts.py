"""Export requested date ranges as files in the landing format."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.analytics.ranges import get_requested_rates
from rateflow.functions.payloads import format_payload, format_record
from rateflow.operators.joins import salted_join
from rateflow.schemas import DATE_FIELD, RECORD_SCHEMA, SERIES_KEY, VALUE_FIELD
from rateflow.sources.tables import Table
from rateflow.storage.files import write_files
from rateflow.storage.scratch import materialize

logger = logging.getLogger(__name__)


def build_extracts(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Return a date-sorted ``records`` array for each request, holding the maximum stored rate per date.

    Each series is collected into an array once, with one element per date, then filtered to each request's range.
    """
    requests = requests.select(
        "request_id", *SERIES_KEY, "start_date", "end_date"
    ).distinct()
    series_history = (
        get_requested_rates(requests, silver)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("obs_date", "rate"))).alias("history")
        )
    )
    in_range = F.filter(
        "history",
        lambda record: record["obs_date"].between(
            F.col("start_date"), F.col("end_date")
        ),
    )
    return salted_join(requests, series_history, SERIES_KEY, "left").select(
        "request_id", F.coalesce(in_range, F.array()).alias("records")
    )


def write_extracts(
    requests: DataFrame, silver: DataFrame, folder: str, rejected_table: Table
) -> None:
    """Write each non-empty extract to ``<folder>/<request_id>.json`` and other request IDs to ``rejected_table``."""
    extracts = materialize(build_extracts(requests, silver))
    is_empty = F.size("records") == 0
    json_records = F.transform(
        "records", lambda record: format_record(record["obs_date"], record["rate"])
    )
    files = extracts.filter(~is_empty).select(
        F.format_string("%d.json", "request_id").alias("name"),
        format_payload(json_records).alias("content"),
    )
    write_files(files, folder)
    if rejected_count := rejected_table.overwrite(extracts.filter(is_empty)):
        logger.warning(
            "Refused %d requests without records; %s lists them all",
            rejected_count,
            rejected_table.path,
        )


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read extract files into one row per record, with its 1-based position in the file."""
    files = spark.read.format("binaryFile").load(folder)
    records = files.select(
        F.substring_index("_metadata.file_name", ".", 1)
        .cast("bigint")
        .alias("request_id"),
        F.posexplode(
            F.from_json(
                F.col("content").cast("string"), f"array<struct<{RECORD_SCHEMA}>>"
            )
        ).alias("place", "record"),
    )
    return records.select(
        "request_id",
        (F.col("place") + 1).alias("record_no"),
        F.col("record")[DATE_FIELD].alias("raw_date"),
        F.col("record")[VALUE_FIELD].alias("raw_value"),
    )
