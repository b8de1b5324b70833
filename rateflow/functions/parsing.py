"""Strict parsing of raw dates and rates. Invalid input returns null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rateflow.schemas import DATE_FORMAT

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_date(text: Column, date_format: str = DATE_FORMAT) -> Column:
    """Parse a date that exactly matches ``date_format``. Return null if it is padded, too short or invalid."""
    if date_format != DATE_FORMAT:
        return F.try_to_date(text, date_format)
    # Casting an ISO string is several times faster than a formatter and ignores the session's parser policy.
    raw_bytes, dash = text.cast("binary"), F.lit(b"-")
    day = raw_bytes.substr(1, 2)
    month = raw_bytes.substr(4, 2)
    year = raw_bytes.substr(7, 4)
    matches_format = (
        (F.octet_length(text) == 10)
        & (raw_bytes.substr(3, 1) == b"/")
        & (raw_bytes.substr(6, 1) == b"/")
    )
    # The cast validates every digit except the first and last, where it would accept padding.
    is_unpadded = (year > b"0000") & raw_bytes.substr(2, 1).between(b"0", b"9")
    return F.when(
        matches_format & is_unpadded,
        F.concat(year, dash, month, dash, day).cast("string").try_cast("date"),
    )


def parse_rate(text: Column, precision: int = 10, scale: int = 4) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow.

    The decimal separator must be a dot. A sign, an exponent and surrounding spaces are allowed.
    """
    rate_type = DecimalType(precision, scale)
    rate = text.try_cast(rate_type)
    magnitude = F.abs(text.try_cast("double"))
    # A decimal cast expands the exponent digit by digit, so "1e-99999999" would stall the task.
    bounded_rate = F.when(
        magnitude < 10.0 ** -(scale + 1), F.lit(0).cast(rate_type)
    ).when(magnitude <= 10.0 ** (precision - scale), rate)
    return F.when(_is_safe_to_cast(text), rate).when(
        text.rlike(_NUMBER_PATTERN), bounded_rate
    )


def normalize_date_text(text: Column) -> Column:
    """Trim spaces, convert ISO dates to `DATE_FORMAT` and zero-pad single-digit days and months."""
    day_first = F.regexp_replace(
        F.trim(text), r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$3/$2/$1"
    )
    return F.regexp_replace(day_first, "(?<![0-9])([0-9]/)", "0$1")


def normalize_rate_text(text: Column) -> Column:
    """Trim spaces, strip one trailing percent sign and replace commas with dots."""
    return F.translate(F.regexp_replace(F.trim(text), r"%\z", ""), ",", ".")


def parse_failure_reason(text: Column, parsed: Column) -> Column:
    """Classify a parse failure as 'missing' (null or only spaces) or 'invalid'. Return null if parsing succeeded."""
    is_missing = text.isNull() | (F.trim(text) == "")
    return F.when(parsed.isNull(), F.when(is_missing, "missing").otherwise("invalid"))


def _is_safe_to_cast(text: Column) -> Column:
    """Check for ASCII text with no padding or exponent. Nearly all input takes this fast path and skips the regex."""
    is_unpadded = (text >= "!") & (text.cast("binary").substr(-1, 1) >= b"!")
    return (
        is_unpadded
        & (F.length(text) == F.octet_length(text))
        & ~text.contains("e")
        & ~text.contains("E")
    )
