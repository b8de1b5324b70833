"""Names, schemas and keys shared across layers."""

# Substrings of a file path that identify the daily interest or the monthly inflation series.
INTEREST = "selic"
INFLATION = "ipca"
SERIES = (INTEREST, INFLATION)

# The landing format: records with a day-first date and a percentage, both as strings.
DATE_FIELD = "data"
VALUE_FIELD = "valor"
DATE_FORMAT = "dd/MM/yyyy"
RECORD_SCHEMA = f"{DATE_FIELD} string, {VALUE_FIELD} string"

BRONZE_SCHEMA = "market_id bigint, raw_date string, raw_value string, ingested_at timestamp, source_file string"
QUARANTINE_SCHEMA = f"{BRONZE_SCHEMA}, date_problem string, value_problem string"
SILVER_SCHEMA = (
    "market_id bigint, source_file string, obs_date date, rate decimal(10,4)"
)
TIMESTAMPED_SILVER_SCHEMA = f"{SILVER_SCHEMA}, ingested_at timestamp"
OBSERVATION_SCHEMA = (
    "market_id bigint, series string, obs_date date, rate decimal(10,4)"
)
CURRENT_RATES_SCHEMA = (
    f"{OBSERVATION_SCHEMA}, source_file string, ingested_at timestamp"
)
POOLED_GOLD_SCHEMA = (
    "month string, nominal_rate decimal(11,4), inflation_rate decimal(10,4), real_rate decimal(25,4), "
    "inflation_12m double"
)
GOLD_SCHEMA = f"market_id bigint, {POOLED_GOLD_SCHEMA}"
GOLD_MEASURES = ("nominal_rate", "inflation_rate", "real_rate", "inflation_12m")

MARKET_KEY = ("market_id",)
FILE_KEY = ("market_id", "source_file")
SERIES_KEY = ("market_id", "series")
SILVER_KEY = ("market_id", "source_file", "obs_date")
OBSERVATION_KEY = ("market_id", "series", "obs_date")
DAY_KEY = ("market_id", "obs_date")
GOLD_KEY = ("market_id", "month")

# Ordering columns for selecting the latest row per key: within one file, and across the files of a series.
LOAD_ORDER = ("ingested_at", "rate")
DELIVERY_ORDER = ("ingested_at", "source_file", "rate")
