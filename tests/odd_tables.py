"""Generate a full set of input tables dominated by edge cases: ties, duplicates, nulls, cycles and malformed files.

All data is synthetic, and the malformed strings are intentional.
"""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from pyarrow import parquet

from rateflow.sources.datasets import INPUT_SCHEMAS
from tests.builders import make_arrow_table, month_after

MARKETS = (-7, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 2**62)
MARKETS_WITH_INVALID_DATES = (3, 8)
STANDARD_PATHS = ("selic.json", "ipca.json", "x/selic_2.json", "x/ipca_2.json")
EDGE_CASE_PATHS = (
    "selic/ipca.json",
    "SELIC.json",
    "fx.json",
    "ipca/rates.json",
    "x/selic 100%25+é.json",
    "x/ipca_東京😀.json",
    "x/ipca_～.json",
    "_tmp/selic.json",
    "x/_old/ipca.json",
    "_metadata/ipca.json",
    "x/_common_metadata/selic.json",
    ".hidden/selic",
    "../ipca.json",
    "/selic.json",
    "x//ipca.json.gz",
    "selic.json/ipca",
    "a:b/[selic]*{1,2}?.json",
    "year=2020/ipca#1.json",
    "x/selic.json._COPYING_",
    "x/" + "ipca" * 70 + ".json",
)
INVALID_DATES = (
    None,
    "",
    " ",
    "2021-03-01",
    "1/3/2021",
    "31/02/2021",
    "01/03/2021 ",
    "01/03/2021\n",
    "٠١/٠٣/٢٠٢١",
)
EDGE_CASE_VALUES = (
    None,
    "",
    "  ",
    "NaN",
    "0,5",
    "1%",
    "1000000",
    " 0.5 ",
    "+.5",
    "5e-1",
    "-100",
    "-999",
    "0.00005",
    "\t1",
)
EDGE_CASE_RATES = (None, None, 0, -100, -999, 45.5, -0.0001)
MALFORMED_FILES = (
    '[{"data": "01/01/2021", "valor": "1"}, {"data": "01/02',
    '[{"data": "01/01/2021", "valor": "1"}] trailing',
    '[{"data": "01/01/2021", "valor": "1"}]\n[{"data": "01/02/2021", "valor": "2"}]',
    '[{"data": "01/01/2021", "valor": "1"}, null]',
    '[[{"data": "01/01/2021", "valor": "1"}]]',
    '{\n  "data": "01/01/2021"\n}',
    '{"error": "try later"}',
    "[1, 2]",
    "null",
    "<html>Service unavailable</html>",
)
EMPTY_FILES = ("", " \r\n\t", "[]", "[\n]")


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = Random(seed)
    tables = {
        "landing_files": _generate_upload_rows(rng),
        "bronze_rates": _with_duplicates(rng, _generate_bronze_rows(rng)),
        "silver_rates": _with_duplicates(rng, _generate_silver_rows(rng)),
        "extract_requests": _with_duplicates(rng, _generate_request_rows(rng)),
        "markets": _generate_market_rows(),
        "holidays": _with_duplicates(
            rng, [(rng.choice("AB"), _day(rng), None) for _ in range(150)]
        ),
    }
    for name, rows in tables.items():
        parquet.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _day(rng: Random) -> date:
    return month_after(rng.randrange(40), 2021) + timedelta(
        rng.choice((0, 0, 0, 1, 2, 27))
    )


def _generate_path(rng: Random) -> str:
    return rng.choice(EDGE_CASE_PATHS if rng.random() < 0.2 else STANDARD_PATHS)


def _generate_rate(rng: Random, market: int, day: date) -> float:
    return round(
        0.4 + 0.5 * math.sin(day.month * (1 + market % 2)) + rng.gauss(0, 0.05), 4
    )


def _generate_record(rng: Random, market: int) -> tuple[str | None, str | None]:
    day = _day(rng)
    has_invalid_date = market in MARKETS_WITH_INVALID_DATES and rng.random() < 0.02
    return (
        rng.choice(INVALID_DATES) if has_invalid_date else f"{day:%d/%m/%Y}",
        (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < 0.2
            else f"{_generate_rate(rng, market, day):.1f}"
        ),
    )


def _generate_bronze_rows(rng: Random) -> list[tuple]:
    # Load timestamps cover boundary cases: midnight on January 1, and gaps of exactly or just over 30 and 60 minutes.
    offsets = [
        timedelta(minutes=minutes, microseconds=micros)
        for minutes in (0, 30, 90)
        for micros in (-1, 0, 1)
    ]
    timestamps = [
        datetime(year, 1, 1, tzinfo=UTC) + offset
        for year in range(2021, 2026)
        for offset in offsets
    ]
    rows = []
    for market in MARKETS[:-2] + MARKETS[-1:]:
        for loaded_at in rng.choices(timestamps, k=16):
            path = _generate_path(rng)
            rows += [
                (market, *_generate_record(rng, market), loaded_at, path)
                for _ in range(25)
            ]
    return rows


def _generate_silver_rows(rng: Random) -> list[tuple]:
    rows = []
    for market in MARKETS[1:]:
        for _ in range(3 if market == 9 else 500):
            day = _day(rng)
            is_edge_case = market < 3 and rng.random() < 0.15
            rate = (
                0.25
                if market == 8
                else (
                    rng.choice(EDGE_CASE_RATES)
                    if is_edge_case
                    else _generate_rate(rng, market, day)
                )
            )
            rows.append((market, _generate_path(rng), day, rate))
    return rows


def _generate_upload_rows(rng: Random) -> list[tuple]:
    rows = []
    for market in MARKETS:
        for path in rng.choices(STANDARD_PATHS, k=5) + rng.choices(
            EDGE_CASE_PATHS, k=6
        ):
            rows.append((market, path, _generate_file_content(rng, market)))
        rows.append((market, "x/selic copy.json", rows[-1][2]))
    rows += [
        (3, f"damaged/ipca_{index}.json", content)
        for index, content in enumerate(MALFORMED_FILES)
    ]
    rows += [
        (1, path, '[{"data": "01/01/2021", "valor": "9"}]')
        for path in EDGE_CASE_PATHS
        if "metadata" in path
    ]
    timestamps = [
        datetime(2025, *month_day, tzinfo=UTC)
        for month_day in ((2, 14), (2, 15), (3, 1))
    ]
    return [
        (index, market, path, rng.choice(timestamps), text)
        for index, (market, path, text) in enumerate(rows)
    ]


def _generate_file_content(rng: Random, market: int) -> str:
    if rng.random() < 0.1:
        return rng.choice(EMPTY_FILES)
    overrides = (
        {},
        {},
        {},
        {"valor": 0.25},
        {"valor": True},
        {"Valor": [1]},
        {"meta": {"valor": 7}},
        {'é"\\': None},
    )
    records = [
        dict(zip(("data", "valor"), _generate_record(rng, market)))
        | rng.choice(overrides)
        for _ in range(15)
    ]
    json_lines = "\r\n\r\n".join(json.dumps(record) for record in records)
    return rng.choice(
        [
            json.dumps(records, indent=2),
            json.dumps(records, ensure_ascii=False),
            json_lines,
        ]
    )


def _generate_request_rows(rng: Random) -> list[tuple]:
    rows = []
    for request_id in range(120):
        series = rng.choice(("selic", "ipca") * 4 + ("SELIC", "ipca ", "fx", "", "%"))
        start = _day(rng)
        end = start + timedelta(rng.choice((-40, -1, 0, 1, 30, 200)))
        rows.append((request_id, rng.choice(MARKETS), series, start, end, "2025-01-01"))
    return [*rows, (120, 1, "selic", "1900-01-01", "9999-12-31", "2025-01-01")]


def _generate_market_rows() -> list[tuple]:
    return [
        (0, None, "north", None, 2.0, "A"),
        (1, "Own parent", "north", 1, 1.5, "A"),
        (2, "Below 1", "north", 1, math.nan, "B"),
        (3, "Below 2", "north", 2, 0.25, None),
        (4, "On a loop", "north", 5, 3.0, "unlisted"),
        (5, "On a loop", "north", 6, 7.0, "B"),
        (6, "On a loop", "north", 4, math.inf, "A"),
        (7, " Below the loop ", None, 6, 1.0, "A"),
        (8, "Parent unregistered", "north", 404, 0.0, "A"),
        (9, "東岸", "unknown", 8, -1.0, "a"),
        (10, "Without data", "south", 7, None, None),
    ]
