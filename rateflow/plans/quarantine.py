"""Quarantine invalid input at row or file level. Bronze itself is never modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.functions.parsing import (
    parse_date,
    parse_rate,
    normalize_date_text,
    normalize_rate_text,
)
from rateflow.operators.joins import lookup_join, sparse_join
from rateflow.operators.observations import (
    any_null,
    parse_observations,
    parse_valid_observations,
)
from rateflow.plans.gold import update_gold
from rateflow.quality.gates import check_keys_not_null
from rateflow.quality.layers import bad_rows, with_parse_errors
from rateflow.schemas import (
    FILE_KEY,
    LOAD_ORDER,
    QUARANTINE_SCHEMA,
    SILVER_KEY,
    TIMESTAMPED_SILVER_SCHEMA,
)
from rateflow.sources.lakehouse import Lakehouse
from rateflow.sources.merging import merge_into
from rateflow.sources.raw_log import BACKFILL_PREFIX
from rateflow.sources.tables import Table
from rateflow.storage.scratch import materialize


def quarantine_bad_rows(lake: Lakehouse, bronze: DataFrame) -> tuple[Table, Table]:
    """Split ``bronze`` into two tables and return them: parsed valid rows, and invalid rows with their parse errors."""
    valid_table = lake.observations("clean_rows", TIMESTAMPED_SILVER_SCHEMA)
    invalid_table = lake.table("bad_rows", QUARANTINE_SCHEMA)
    valid_table.overwrite(parse_valid_observations(bronze, need_rate=True))
    invalid_table.overwrite(bad_rows(bronze))
    return valid_table, invalid_table


def reprocess_bad_rows(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Quarantine invalid rows, release those that parse after normalization, and update silver and gold.

    Valid and released rows are merged together, keeping the latest record per key, and no market is rejected. Returns
    each originally invalid row with its reparsed values, an ``is_released`` flag and silver's ``stored_rate``.
    """
    valid_table, invalid_table = quarantine_bad_rows(lake, bronze)
    date_text = normalize_date_text(F.col("raw_date"))
    rate_text = normalize_rate_text(F.col("raw_value"))
    parsed_cols = {"obs_date": parse_date(date_text), "rate": parse_rate(rate_text)}
    reparsed = materialize(
        invalid_table.read()
        .withColumns(parsed_cols)
        .withColumn("is_released", ~any_null(list(parsed_cols)))
    )
    released = reparsed.filter("is_released")
    merge_into(
        valid_table.read().union(released.select(*valid_table.columns)),
        lake.silver,
        SILVER_KEY,
        LOAD_ORDER,
    )
    invalid_table.overwrite(reparsed.filter("NOT is_released"))
    update_gold(lake)

    released_keys = released.select(*SILVER_KEY, "is_released").distinct()
    stored_rates = (
        sparse_join(lake.silver.read(), released_keys, SILVER_KEY)
        .withColumnRenamed("rate", "stored_rate")
        .distinct()
    )
    return lookup_join(reparsed, stored_rates, released_keys.columns, "left").drop(
        "date_problem", "value_problem"
    )


def quarantine_bad_files(lake: Lakehouse) -> None:
    """Overwrite ``lake.quarantine`` with all raw rows from files that contain an invalid date."""
    bronze = lake.bronze.read(list_regular_loads(lake))
    bad_files = check_keys_not_null(parse_observations(bronze), keys=FILE_KEY).select(
        *FILE_KEY
    )
    lake.quarantine.overwrite(
        with_parse_errors(
            parse_observations(lookup_join(bronze, bad_files, FILE_KEY, "left_semi"))
        )
    )


def list_regular_loads(lake: Lakehouse) -> list[str]:
    """List the bronze loads that feed silver: all loads except backfills."""
    return [
        load_id
        for load_id in lake.bronze.loads()
        if not load_id.startswith(BACKFILL_PREFIX)
    ]


def accepted_rows(lake: Lakehouse, loads: list[str] | None = None) -> DataFrame:
    """Read the given bronze ``loads`` (default: `list_regular_loads`), excluding files in ``lake.quarantine``."""
    bronze = lake.bronze.read(list_regular_loads(lake) if loads is None else loads)
    if not lake.quarantine.exists():
        return bronze
    return lookup_join(
        bronze,
        lake.quarantine.read().select(*FILE_KEY).distinct(),
        FILE_KEY,
        "left_anti",
    )
