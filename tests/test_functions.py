import json
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rateflow.functions import dates, day_sets, paths, rates
from rateflow.functions.arrays import lower_median
from rateflow.functions.parsing import parse_date, parse_failure_reason, parse_rate
from rateflow.functions.payloads import parse_payload, payload_fields, payload_records
from tests.builders import evaluate, frame, make_payload, collect_sorted_rows
from tests.odd_tables import INVALID_DATES, MALFORMED_FILES, EDGE_CASE_PATHS

DATE_PARSING_CASES = {
    "01/02/2021": "2021-02-01",
    "29/02/2020": "2020-02-29",
    "29/02/2021": None,
    "01/02/21": None,
}
RATE_PARSING_CASES = {
    "0.01235": 0.0124,
    "-0.01235": -0.0124,
    " 1.5 ": 1.5,
    "+.5": 0.5,
    "1e-2": 0.01,
    "5E-5": 0.0001,
    "1e-999999999": 0.0,
    "999999.99994": 999999.9999,
    **dict.fromkeys(
        [
            "999999.99995",
            "1000000",
            "1e999999999",
            "0,5",
            "1%",
            "NaN",
            "Infinity",
            "1d",
            "\t1",
            "",
            None,
        ]
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
def test_invalid_input_parses_to_null_regardless_of_ansi_mode(configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    expected_dates = DATE_PARSING_CASES | dict.fromkeys(INVALID_DATES)
    assert evaluate(parse_date, list(expected_dates)) == list(expected_dates.values())
    assert evaluate(parse_rate, list(RATE_PARSING_CASES)) == list(
        RATE_PARSING_CASES.values()
    )


def test_parse_date_matches_reference_with_up_to_two_mutated_characters():
    def reference_parse(text):
        try:
            day, month, year = map(
                int, re.fullmatch("([0-9]{2})/([0-9]{2})/([0-9]{4})", text).groups()
            )
            return date(year, month, day).isoformat()
        except (AttributeError, ValueError):
            return None

    valid_date = "29/02/2020"
    texts = [
        valid_date[:i]
        + first_char
        + valid_date[i + 1 : j]
        + second_char
        + valid_date[j + 1 :]
        for i, j in combinations(range(len(valid_date)), 2)
        for first_char, second_char in product([*"0129/-+ T\n\x7fé", ""], repeat=2)
    ]
    assert evaluate(parse_date, texts) == list(map(reference_parse, texts))


def test_parse_rate_matches_reference_on_short_strings():
    def reference_parse(text):
        if not re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        ):
            return None
        number = Decimal(text)
        return (
            float(number.quantize(Decimal("0.0001"), ROUND_HALF_UP))
            if abs(number) < 1_000_000
            else None
        )

    texts = sorted(
        {
            "".join(characters)
            for characters in product([*"05.-+eE \t\x7fd٣", ""], repeat=4)
        }
    )
    assert evaluate(parse_rate, texts) == list(map(reference_parse, texts))


def test_date_format_and_rate_precision_are_configurable():
    assert evaluate(
        lambda text: parse_date(text, "yyyyMMdd"), ["20210203", "03/02/2021"]
    ) == ["2021-02-03", None]
    assert evaluate(lambda text: parse_rate(text, 8, 6), ["0.0515825", "100"]) == [
        0.051583,
        None,
    ]


def test_parse_failure_reason_distinguishes_missing_from_invalid():
    reasons = evaluate(
        lambda text: parse_failure_reason(text, parse_rate(text)),
        [None, "", "  ", "\t", "x", "1"],
    )
    assert reasons == ["missing", "missing", "missing", "invalid", "invalid", None]


def test_real_rate_divides_growth_factors_and_is_null_for_zero_denominator():
    rates_df = frame(
        "nominal decimal(14,8), inflation decimal(10,4)",
        [(0.05, 0.5), (10, 10), (1, -100)],
    )
    real_rate = rates.round_rate(
        rates.to_percent(rates.real_rate(F.col("nominal"), F.col("inflation")))
    )
    assert collect_sorted_rows(rates_df.select(real_rate)) == [
        (None,),
        (-0.4478,),
        (0.0,),
    ]


def test_log_growth_round_trips_and_returns_null_for_sentinel_values():
    restored = evaluate(
        lambda rate: rates.from_log_growth(rates.log_growth(rate)),
        [2.5, -50, -100, -999],
        "double",
    )
    assert restored == [pytest.approx(0.025), pytest.approx(-0.5), None, None]
    assert evaluate(rates.growth_factor, [25, -100, None], "decimal(10,4)") == [
        1.25,
        0.0,
        None,
    ]


def test_round_rate_tolerates_floating_point_error():
    values = [0.00014999999999999, -0.00014999999999999, 0.0001499]
    assert evaluate(rates.round_rate, values, "double") == [0.0002, -0.0002, 0.0001]


def test_date_functions_ignore_session_time_zone(configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = ["2020-12-31 23:59:59.999999", "2021-01-01", "1969-12-31 23:00"]
    assert evaluate(dates.utc_date, timestamps, "timestamp") == [
        "2020-12-31",
        "2021-01-01",
        "1969-12-31",
    ]
    assert evaluate(dates.month_key, ["2020-12-31", "2021-01-01"], "date") == [
        "2020-12",
        "2021-01",
    ]


def test_means_are_exact_and_ties_round_away_from_zero():
    groups = {
        1: [0.0001, 0.0002],
        2: [-0.0001, -0.0002, None],
        3: [999999.9999] * 3,
        4: [0, 0, 0.0001],
        5: [None],
    }
    df = frame(
        "key int, rate decimal(10,4)",
        [(key, rate) for key in groups for rate in groups[key]],
    )
    means_df = df.groupBy("key").agg(
        rates.rounded_mean(F.col("rate")), F.round(rates.exact_mean(F.col("rate")), 12)
    )
    assert collect_sorted_rows(means_df) == [
        (1, 0.0002, 0.00015),
        (2, -0.0002, -0.00015),
        (3, 999999.9999, 999999.9999),
        (4, 0, 0.000033333333),
        (5, None, None),
    ]


def test_weekday_sets_expand_to_correct_dates_for_every_month():
    days = [
        date(2000, 1, 1) + timedelta(offset)
        for offset in range((date(2028, 1, 1) - date(2000, 1, 1)).days)
    ]
    months_df = frame("month date", [(day,) for day in days if day.day == 1])
    weekdays_df = months_df.select(
        F.explode(day_sets.day_set_to_dates(day_sets.weekdays("month"), "month"))
    )
    assert collect_sorted_rows(weekdays_df) == [
        (day.isoformat(),) for day in days if day.weekday() < 5
    ]


def test_lower_median_returns_lower_middle_value_for_even_length():
    assert evaluate(lower_median, [[4, 1, 3, 2], [5], []], "array<int>") == [2, 5, None]


def test_path_matches_series_by_case_sensitive_substring():
    input_paths = ["selic/a.json", "a/xselicx.json", "SELIC.json"]
    assert evaluate(lambda path: paths.path_matches(path, "selic"), input_paths) == [
        True,
        True,
        False,
    ]
    assert evaluate(paths.is_data_path, ["_a/b", "a/_b", "a_/b_c"]) == [
        False,
        False,
        True,
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["/", ".", ".json", "~", "%2F", "+", " ", "é", "x" * 120])
        ).map("".join)
    )
)
def test_storage_names_are_safe_unique_and_reversible(generated_paths):
    input_paths = sorted({*generated_paths, *EDGE_CASE_PATHS})
    names = evaluate(paths.to_storage_name, input_paths)
    assert evaluate(paths.from_storage_name, names) == input_paths
    for name in names:
        assert all(
            0 < len(part) < 256 and not part.startswith(".") for part in name.split("/")
        )
        assert not any(other.startswith(f"{name}/") for other in names)


def test_json_arrays_and_json_lines_parse_to_same_records():
    records = [{"data": "01/01/2021", "valor": " 0.5"}, {"data": None, "valor": "x"}]
    payloads = [
        json.dumps(records, indent=2),
        json.dumps(records),
        "\r\n\n".join(map(json.dumps, records)),
    ]
    parsed = evaluate(parse_payload, payloads)
    assert parsed == [
        {"status": status, "records": records} for status in ("array", "array", "lines")
    ]


def test_malformed_file_is_never_partially_loaded():
    assert evaluate(payload_records, MALFORMED_FILES) == [
        [{"data": None, "valor": None}]
    ] * len(MALFORMED_FILES)


def test_parse_payload_matches_strict_parser_on_json_fragment_combinations():
    def reference_parse(text):
        is_array = text.lstrip().startswith("[")
        try:
            parts = [
                json.loads(part, parse_float=str)
                for part in ([text] if is_array else text.split())
            ]
        except ValueError:
            return None
        records = parts[0] if is_array else parts
        if all(isinstance(record, dict) for record in records):
            return [{"data": None, "valor": record.get("valor")} for record in records]
        return None

    fragments = [
        "",
        "[",
        "]",
        ",",
        "\n",
        "{}",
        '{"valor":0.50}',
        '{"x":',
        "}",
        '"',
        "null",
    ]
    texts = sorted({"".join(parts) for parts in product(fragments, repeat=5)})
    assert evaluate(lambda text: parse_payload(text)["records"], texts) == list(
        map(reference_parse, texts)
    )


def test_parse_payload_distinguishes_blank_files_from_empty_arrays():
    parsed = evaluate(parse_payload, ["", " \r\n", "[ ]"])
    assert parsed == [
        {"status": status, "records": []} for status in ("blank", "blank", "empty")
    ]


def test_non_string_values_preserve_raw_json_text():
    content = '[{"valor": 0.000520}, {"valor": -1E2}, {"valor": true}, {"valor": [1]}, {"VALOR": "1"}]'
    (records,) = evaluate(payload_records, [content])
    assert [record["valor"] for record in records] == [
        "0.000520",
        "-1E2",
        "true",
        "[1]",
        None,
    ]


def test_numbers_in_nested_values_remain_unquoted():
    content = '[{"valor": {"valor": 7}}, {"data": [{"data": 1}], "valor": 0.000520}, {"valor": "[1"}]'
    (records,) = evaluate(payload_records, [content])
    assert [(record["data"], record["valor"]) for record in records] == [
        (None, '{"valor":7}'),
        ('[{"data":1}]', "0.000520"),
        (None, "[1"),
    ]


def test_payload_fields_reports_json_types_without_coercing_strings():
    content = '{"a": "1", "b": 1, "c": "true", "d": false, "\\u00e9": null, "f": {"g": 1}, "h": []}'
    fields, truncated_result = evaluate(
        payload_fields, [content, make_payload(("x", "y"))[:-3]]
    )
    expected_types = {
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "boolean",
        "é": "null",
        "f": "object",
        "h": "array",
    }
    assert {
        field["field_name"]: field["json_type"] for field in fields
    } == expected_types
    assert truncated_result is None
