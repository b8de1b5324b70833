"""Data quality reports for files in the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.paths import file_name, is_data_path
from rateflow.functions.payloads import payload_fields, payload_records
from rateflow.operators import merge
from rateflow.operators.joins import lookup_join
from rateflow.operators.observations import parse_valid_observations
from rateflow.quality.gates import (
    check_payloads,
    require_no_violations,
    get_expected_series,
    get_present_series,
)
from rateflow.schemas import (
    DATE_FIELD,
    FILE_KEY,
    LOAD_ORDER,
    SERIES_KEY,
    SILVER_KEY,
    VALUE_FIELD,
)
from rateflow.sources.landing import (
    UPLOAD_KEY,
    UPLOAD_ORDER,
    get_data_files,
    parse_file_records,
)
from rateflow.storage.scratch import materialize


def landing_inventory(
    listing: DataFrame, bronze: DataFrame, uploads: DataFrame | None = None
) -> DataFrame:
    """Return the files in ``listing``, flagging those with no rows in bronze as ``is_pending``.

    A file's modification time reflects when it was copied to storage, so the time in ``uploads`` is used if available.
    """
    join_keys = list(UPLOAD_KEY)
    if uploads is not None:
        upload_times = uploads.groupBy(join_keys).agg(
            F.max("uploaded_at").alias("uploaded_at")
        )
        listing = listing.join(upload_times, join_keys, "left").withColumn(
            "modified_at", F.coalesce("uploaded_at", "modified_at")
        )
    ingested_files = bronze.groupBy(
        "market_id", F.col("source_file").alias("file_path")
    ).count()
    return listing.join(ingested_files, join_keys, "left").select(
        *join_keys,
        file_name(F.col("file_path")).alias("file_name"),
        "size_bytes",
        "modified_at",
        F.col("count").isNull().alias("is_pending"),
    )


def payload_report(uploads: DataFrame) -> DataFrame:
    """Return `check_payloads` for each data file's latest upload. Checks run first to avoid shuffling file contents."""
    checked = check_payloads(uploads.filter(is_data_path(F.col("file_path"))))
    return merge.get_latest_records(checked, UPLOAD_KEY, UPLOAD_ORDER).drop(
        *UPLOAD_ORDER
    )


def series_presence(
    markets: DataFrame, uploads: DataFrame, silver: DataFrame
) -> DataFrame:
    """Report each registered market's series that are missing from the landing zone, silver or both."""
    landed = uploads.filter(is_data_path(F.col("file_path"))).withColumnRenamed(
        "file_path", "source_file"
    )
    report = get_expected_series(markets)
    for flag, df in {"is_landed": landed, "is_stored": silver}.items():
        report = report.join(
            get_present_series(df).withColumn(flag, F.lit(True)),
            list(SERIES_KEY),
            "left",
        )
    return report.fillna(False).filter("NOT (is_landed AND is_stored)")


def require_series_presence(
    markets: DataFrame, uploads: DataFrame, silver: DataFrame
) -> None:
    """Raise if `series_presence` reports any missing series, listing them in the error."""
    require_no_violations(
        series_presence(markets, uploads, silver),
        "expected series are not landed or not stored",
    )


def schema_drift(uploads: DataFrame) -> DataFrame:
    """Count occurrences of each field and JSON type across all uploads, and flag whether the schema declares them."""
    field_key = ("field_name", "json_type")
    fields = uploads.filter(is_data_path(F.col("file_path"))).select(
        "market_id",
        "upload_id",
        "uploaded_at",
        F.inline(payload_fields(F.col("content"))),
    )
    # Aggregate in stages to get both distinct counts without shuffling all of a field's rows to one task.
    per_upload = fields.groupBy(
        *field_key, "market_id", "upload_id", "uploaded_at"
    ).count()
    per_market = per_upload.groupBy(*field_key, "market_id").agg(
        F.sum("count").alias("records"),
        F.count("*").alias("uploads"),
        F.min("uploaded_at").alias("uploaded_at"),
    )
    is_declared = F.col("field_name").isin(DATE_FIELD, VALUE_FIELD) & F.col(
        "json_type"
    ).isin("string", "null")
    return per_market.groupBy(*field_key).agg(
        F.sum("records").alias("record_count"),
        F.sum("uploads").alias("upload_count"),
        F.count("*").alias("market_count"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        is_declared.alias("is_declared"),
    )


def duplicate_payloads(uploads: DataFrame) -> DataFrame:
    """Find files with the same set of dated records as an earlier file from the same market.

    Files are grouped by a SHA-256 digest of their sorted, deduplicated records to avoid pairwise comparison.
    """
    dated_records = F.filter(
        payload_records(F.col("content")), lambda record: record[DATE_FIELD].isNotNull()
    )
    record_sets = uploads.filter(is_data_path(F.col("file_path"))).withColumn(
        "records", F.sort_array(dated_records)
    )
    records = F.col("records")
    # array_distinct is quadratic for structs; the array is sorted, so comparing adjacent elements is enough.
    distinct_records = F.filter(
        records, lambda record, i: ~record.eqNullSafe(F.get(records, i - 1))
    )
    digests = record_sets.withColumn("pairs", distinct_records).select(
        *UPLOAD_KEY,
        *UPLOAD_ORDER,
        F.sha2(F.to_json("pairs"), 256).alias("digest"),
        F.size("pairs").cast("bigint").alias("pair_count"),
    )
    digests = materialize(
        merge.get_latest_records(digests, UPLOAD_KEY, UPLOAD_ORDER).filter(
            F.col("pair_count") > 0
        )
    )
    originals = (
        digests.groupBy("market_id", "digest")
        .agg(
            F.min_by("file_path", F.struct(*UPLOAD_ORDER)).alias("original_path"),
            F.count("*").alias("files"),
        )
        .filter(F.col("files") > 1)
    )
    return (
        lookup_join(digests, originals, ["market_id", "digest"])
        .filter(F.col("file_path") != F.col("original_path"))
        .select(*UPLOAD_KEY, "original_path", "pair_count")
    )


def hidden_overwrites(uploads: DataFrame, bronze: DataFrame) -> DataFrame:
    """Find landing files that overwrite an already ingested path, and summarize the dates they add or revise.

    Each path is ingested only once, so those values are missed until their date range is backfilled.
    """
    ingested_files = bronze.select(*FILE_KEY).distinct()
    landed_files = uploads.select(
        "market_id", F.col("file_path").alias("source_file")
    ).distinct()
    data_files = get_data_files(uploads).withColumnRenamed("file_path", "source_file")
    landed = parse_valid_observations(
        parse_file_records(data_files.join(ingested_files, list(FILE_KEY), "left_semi"))
    )
    ingested = parse_valid_observations(
        lookup_join(bronze, landed_files, FILE_KEY, "left_semi")
    )
    latest_ingested = merge.get_latest_records(ingested, SILVER_KEY, LOAD_ORDER).drop(
        "ingested_at"
    )
    return (
        merge.compute_changes(latest_ingested, landed, SILVER_KEY, ["rate"])
        .groupBy("market_id", F.col("source_file").alias("file_path"))
        .agg(
            F.count_if(F.col("change") == merge.INSERT).alias("new_dates"),
            F.count_if(F.col("change") == merge.UPDATE).alias("revised_dates"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
