"""Parsing and serialization of landing file payloads.

A payload is either a JSON array of objects or JSON Lines. Spark's JSON reader needs the layout in advance,
keeps the leading records of a truncated file and ignores content after the first value. These expressions
validate each file as a whole instead, so a corrupt download is never partially loaded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rateflow.functions.arrays import let
from rateflow.schemas import DATE_FIELD, DATE_FORMAT, RECORD_SCHEMA, VALUE_FIELD

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_BLANK_PATTERN = rf"\A{_WHITESPACE_PATTERN}\z"
_ARRAY_START_PATTERN = rf"\A{_WHITESPACE_PATTERN}\["
_NUMBER_START_PATTERN = rf":{_WHITESPACE_PATTERN}[-0-9]"
_NESTED_VALUE_PATTERN = rf":{_WHITESPACE_PATTERN}[\[{{]"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_payload(content: Column) -> Column:
    """Parse a payload into a struct of ``status`` and ``records``, using the declared schema of two string fields.

    The status is 'blank', 'empty', 'array', 'lines' or 'malformed'. ``records`` is null for a malformed payload.
    """
    # Spark would reformat an unquoted 0.00052 as 5.2E-4; quoting it preserves the source text in bronze.
    quoted = content
    for field in (DATE_FIELD, VALUE_FIELD):
        quoted = F.regexp_replace(
            quoted,
            f'"{field}"({_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN})({_NUMBER_PATTERN})',
            f'"{field}"$1"$2"',
        )
    # The regex also quotes matches inside nested objects and arrays, so read those values from the original text.
    variants = F.when(
        content.rlike(_NESTED_VALUE_PATTERN), F.array(quoted, content)
    ).otherwise(F.array(quoted))
    # Fast path: most files have no unquoted numbers, so one regex scan avoids the three above.
    variants = F.when(content.rlike(_NUMBER_START_PATTERN), variants).otherwise(
        F.array(content)
    )
    return let(
        F.transform(variants, lambda text: _parse(text, f"struct<{RECORD_SCHEMA}>")),
        _merge_nested_values,
    )


def payload_records(content: Column) -> Column:
    """Return the payload's records. A malformed file yields one all-null record for the null-date gate to catch."""
    fallback_records = F.from_json(F.lit("[{}]"), f"array<struct<{RECORD_SCHEMA}>>")
    return F.coalesce(parse_payload(content)["records"], fallback_records)


def payload_fields(content: Column) -> Column:
    """Return the ``field_name`` and ``json_type`` of each record's top-level fields, or null if malformed."""
    # 1 and "1" are identical when parsed as strings. Prefix strings with a marker so the first character gives the type.
    marked_content = F.regexp_replace(content, _STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    type_map = F.create_map(
        *[F.lit(text) for entry in _TYPE_BY_FIRST_CHARACTER.items() for text in entry]
    )

    def describe_field(field: Column) -> Column:
        json_type = F.coalesce(
            F.try_element_at(type_map, field["value"].substr(1, 1)), F.lit("number")
        )
        return F.struct(
            F.substr(field["key"], F.lit(2)).alias("field_name"),
            F.when(field["value"].isNull(), "null")
            .otherwise(json_type)
            .alias("json_type"),
        )

    records = _parse(marked_content, "map<string,string>")["records"]
    return F.flatten(
        F.transform(
            records,
            lambda record: F.array_distinct(
                F.transform(F.map_entries(record), describe_field)
            ),
        )
    )


def format_record(day: Column, rate: Column) -> Column:
    """Serialize one observation as an indented JSON object for a payload."""
    return F.concat(
        F.lit(f'  {{\n    "{DATE_FIELD}": "'),
        F.date_format(day.cast("timestamp_ntz"), DATE_FORMAT),
        F.lit(f'",\n    "{VALUE_FIELD}": "'),
        rate.cast("string"),
        F.lit('"\n  }'),
    )


def format_payload(records: Column) -> Column:
    """Join an array of `format_record` strings into a JSON array payload."""
    return F.concat(F.lit("[\n"), F.array_join(records, ",\n"), F.lit("\n]"))


def _merge_nested_values(parsed_variants: Column) -> Column:
    """Return the first parsed variant, taking nested objects and arrays from the second if there is one."""
    quoted = parsed_variants[0]
    original = F.get(parsed_variants, 1)

    def merge_record(quoted_record: Column, raw_record: Column) -> Column:
        def merge_field(field: str) -> Column:
            return (
                F.when(raw_record[field].rlike(r"\A[\[{]"), raw_record[field])
                .otherwise(quoted_record[field])
                .alias(field)
            )

        return F.struct(merge_field(DATE_FIELD), merge_field(VALUE_FIELD))

    records = F.zip_with(quoted["records"], original["records"], merge_record)
    return F.when(original.isNull(), quoted).otherwise(
        quoted.withField("records", records)
    )


def _parse(content: Column, record_type: str) -> Column:
    def parse_content(text: Column) -> Column:
        is_array = text.rlike(_ARRAY_START_PATTERN)
        elements = F.when(is_array, _parse_json_array(text, record_type)).otherwise(
            _parse_json_lines(text, record_type)
        )
        return let(elements, lambda parsed: _with_status(parsed, is_array))

    return let(content, parse_content)


def _with_status(elements: Column, is_array: Column) -> Column:
    def build_result(status: Column, records: Column) -> Column:
        return F.struct(status.alias("status"), records.alias("records"))

    empty_status = F.when(is_array, "empty").otherwise("blank")
    layout = (
        F.when(F.size(elements) == 0, empty_status)
        .when(is_array, "array")
        .otherwise("lines")
    )
    all_objects = F.forall(elements, lambda element: element.isNotNull())
    return F.when(all_objects, build_result(layout, elements)).otherwise(
        build_result(F.lit("malformed"), F.lit(None))
    )


def _parse_json_array(text: Column, record_type: str) -> Column:
    """Parse ``text`` as exactly one JSON array, or return null.

    An appended sentinel parses as the second element only if the input is a single complete array.
    """
    sentinel, sentinel_record = _make_sentinel(text)
    wrapped_json = F.concat(F.lit("["), text, F.lit(",["), sentinel_record, F.lit("]]"))
    return let(
        F.from_json(wrapped_json, f"array<array<{record_type}>>", _STRICT_JSON_OPTIONS),
        lambda pair: F.when(
            F.get(F.get(pair, 1), 0)[DATE_FIELD] == sentinel, F.get(pair, 0)
        ),
    )


def _parse_json_lines(text: Column, record_type: str) -> Column:
    """Parse ``text`` as JSON Lines, skipping blank lines, or return null if it is malformed.

    Sentinels inserted around the lines alternate with the parsed records only if each line is exactly one record.
    """
    sentinel, sentinel_record = _make_sentinel(text)

    def validate_and_strip_sentinels(parsed: Column, line_count: Column) -> Column:
        first_date = F.get(parsed, 0)[DATE_FIELD]
        sentinels = F.filter(
            parsed,
            lambda record, idx: (idx % 2 == 0) & (record[DATE_FIELD] == first_date),
        )
        is_valid = (
            (first_date == sentinel)
            & (F.size(sentinels) == line_count + 1)
            & (F.size(parsed) == 2 * line_count + 1)
        )
        return F.when(is_valid, F.filter(parsed, lambda _, idx: idx % 2 == 1))

    def parse_lines(lines: Column) -> Column:
        delimited_lines = F.transform(
            lines, lambda line: F.concat(F.lit(","), line, F.lit(","))
        )
        fragments = F.concat(F.lit(["["]), delimited_lines, F.lit(["]"]))
        parsed = F.from_json(
            F.call_function("array_join", fragments, sentinel_record),
            f"array<{record_type}>",
            _STRICT_JSON_OPTIONS,
        )
        return let(
            parsed, lambda records: validate_and_strip_sentinels(records, F.size(lines))
        )

    return let(
        F.filter(F.split(text, "\n"), lambda line: ~line.rlike(_BLANK_PATTERN)),
        parse_lines,
    )


def _make_sentinel(text: Column) -> tuple[Column, Column]:
    """Return a sentinel value and a JSON record with that value in its date field.

    The sentinel is the hash of ``text``, to avoid colliding with any value in the payload.
    """
    sentinel = F.xxhash64(text).cast("string")
    return sentinel, F.concat(F.lit(f'{{"{DATE_FIELD}":"'), sentinel, F.lit('"}'))
