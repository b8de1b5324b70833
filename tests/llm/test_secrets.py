"""Tests for secret detection. All passwords, keys and tokens are fake."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rateflow.llm import queries
from rateflow.llm.guess_cost import (
    SEGMENT_BITS,
    brute_force_bits,
    find_min_cost_segmentation,
    find_patterns,
)

PASSWORD_RANKS = {"password": 1, "dragon": 20, "summer": 300, "sum": 400}
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FRAGMENTS = [
    "Token",
    "toKen",
    "api_key",
    "PASSWD",
    "=",
    ":",
    " ",
    '"',
    "'",
    "\n",
    "é😀",
    "abc",
    "0123456789ab",
]
FRAGMENTS += ["AKIA", "EXAMPLE0", ".", "!"]


def reference_base_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def enumerate_segmentation_costs(value, start, patterns):
    """Yield the cost in bits of every possible segmentation of ``value[start:]``."""
    if start == len(value):
        yield -SEGMENT_BITS
    candidates = [
        (segment.end, segment.bits) for segment in patterns if segment.start == start
    ]
    candidates += [
        (end, (end - start) * brute_force_bits(value))
        for end in range(start + 1, len(value) + 1)
    ]
    for end, bits in candidates:
        yield from (
            bits + SEGMENT_BITS + suffix_bits
            for suffix_bits in enumerate_segmentation_costs(value, end, patterns)
        )


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("P@ssw0rd", [("word", "P@ssw0rd")]),
        ("Summer1987", [("word", "Summer"), ("date", "1987")]),
        ("24.12.1999zzzzzz", [("date", "24.12.1999"), ("repeat", "zzzzzz")]),
        ("dragondragon", [("repeat", "dragondragon")]),
        ("1qazxsw2", [("keyboard", "1qazxsw2")]),
        (
            "dragonK7#xasdfgh",
            [("word", "dragon"), ("brute_force", "K7#x"), ("keyboard", "asdfgh")],
        ),
        ("", []),
    ],
)
def test_each_pattern_is_recognised(value, expected):
    _, segments = find_min_cost_segmentation(value, PASSWORD_RANKS)
    assert [
        (segment.pattern, value[segment.start : segment.end]) for segment in segments
    ] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["sum", "mer", "19", "87", "qwe", "r", "aa", "Z", "#"]),
        min_size=1,
        max_size=4,
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)
    bits, segments = find_min_cost_segmentation(value, PASSWORD_RANKS)
    assert bits == pytest.approx(
        min(
            enumerate_segmentation_costs(
                value, 0, list(find_patterns(value, PASSWORD_RANKS))
            )
        )
    )
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
