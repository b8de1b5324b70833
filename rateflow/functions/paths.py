"""File path predicates and storage-safe path encoding. A file's series is identified only by its path."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Applied in order to a URL-encoded path. URL encoding always escapes "~", so it is safe to use as a marker.
_PATH_ENCODING_RULES = (
    (r"\+", "%20"),
    (r"\*", "%2A"),
    # Spark's file listing skips names that start with a dot.
    (r"(\A|%2F)\.", "$1%2E"),
    # Restore slashes, unless a path segment would be empty or a directory could collide with a file name.
    (r"(?<!\A|%2F|\.json)%2F(?!\z)", "/"),
    # Split long segments to stay within file system name length limits.
    (r"([^/]{200})(?=[^/]{20})", "$1~/~"),
    (r"(?<!\.json)\z", "~.json"),
)
_STORAGE_MARKER_PATTERN = r"~/~|~\.json\z"


def path_matches(path: Column, substring: Column | str) -> Column:
    """Return true if the path, including its directories, contains ``substring`` (case-sensitive)."""
    return path.contains(substring)


def series_in_path(path: Column, series_names: Sequence[str]) -> Column:
    """Return an array with one element per series: its name if the path contains it, otherwise null."""
    return F.array(*[F.when(path_matches(path, name), name) for name in series_names])


def is_data_path(path: Column) -> Column:
    """Return false if any path segment starts with an underscore, which marks temporary or metadata files."""
    return ~(path.startswith("_") | path.contains("/_"))


def file_name(path: Column) -> Column:
    """Return the last segment of the path."""
    return F.substring_index(path, "/", -1)


def to_storage_name(path: Column) -> Column:
    """Encode a path so that it cannot escape its directory, collide with another path or be hidden from Spark.

    Ordinary paths such as ``north/selic.json`` are unchanged. `from_storage_name` is the inverse.
    """
    name = F.url_encode(path)
    for pattern, replacement in _PATH_ENCODING_RULES:
        name = F.regexp_replace(name, pattern, replacement)
    return name


def from_storage_name(name: Column) -> Column:
    """Decode a name produced by `to_storage_name` back to the original path."""
    return percent_decode(F.regexp_replace(name, _STORAGE_MARKER_PATTERN, ""))


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs. Text with a malformed escape is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
