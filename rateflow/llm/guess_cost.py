"""Password strength estimation by minimum-cost segmentation into patterns that attackers try first.

The model follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are in bits (log2 of the
number of guesses), so they are additive across segments.
"""

import heapq
import math
import re
from array import array
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from typing import NamedTuple

from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Penalty per additional segment: the cost of guessing its pattern type.
SEGMENT_BITS = math.log2(5)
MAX_PATTERN_LENGTH = 24
YEARS = range(1930, 2050)
BRUTE_FORCE = "brute_force"

# US keyboard rows as (unshifted keys, shifted keys, horizontal offset in key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 2.0),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.5),
)
_KEY_POSITIONS = {
    key: (row, offset + column)
    for row, (unshifted, shifted, offset) in enumerate(_KEYBOARD_ROWS)
    for column, key in chain(enumerate(unshifted), enumerate(shifted))
}
_SHIFTED_KEYS = frozenset("".join(shifted for _, shifted, _ in _KEYBOARD_ROWS))
_KEY_NEIGHBOURS = 6
# Common leetspeak substitutions. There are two tables because 1 can mean either i or l.
_LEET_TRANSLATIONS = (
    str.maketrans("@43!10$57", "aaeiiosst"),
    str.maketrans("@43!10$57", "aaeilosst"),
)

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = f"(?:{'|'.join(map(str, YEARS))})"
_DATE_ORDERS = (
    "{day}{mark}{month}\\1{year}",
    "{month}{mark}{day}\\1{year}",
    "{year}{mark}{month}\\1{day}",
)
# One (regex, search space size) pair per date format.
_DATE_PATTERNS = [(re.compile(_YEAR), len(YEARS))] + [
    (
        re.compile(template.format(day=_DAY, month=_MONTH, year=year, mark=sep)),
        366 * num_years * num_seps * len(_DATE_ORDERS),
    )
    for template in _DATE_ORDERS
    for year, num_years in ((_YEAR, len(YEARS)), ("[0-9]{2}", 100))
    for sep, num_seps in (("()", 1), ("([-/._])", 4))
]


class Segment(NamedTuple):
    """A span of the input matched as a ``word``, ``date``, ``repeat``, ``keyboard`` walk or ``brute_force`` pattern."""

    pattern: str
    start: int
    end: int
    bits: float


def find_min_cost_segmentation(
    value: str, word_ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return the minimum total cost of ``value`` and the corresponding segments, in time linear in its length.

    ``word_ranks`` maps lower-case words to their frequency rank, where 1 is the most common. An empty string costs 0.
    Matches are streamed, so even a multi-megabyte value needs only four table entries per character.
    """
    # Dynamic programming tables: the best cost so far for each prefix, and the fields of its last segment.
    size = len(value) + 1
    costs = array("d", [math.inf]) * size
    bits = array("d", [0]) * size
    starts = array("q", [0]) * size
    costs[0], patterns = 0, [""] * size

    def compute_total_cost(segment: Segment) -> float:
        return (
            costs[segment.start] + segment.bits + (SEGMENT_BITS if segment.start else 0)
        )

    bits_per_char = brute_force_bits(value)
    brute_force_start = 0
    char_segments = (
        Segment(BRUTE_FORCE, start, start + 1, bits_per_char)
        for start in range(len(value))
    )
    for segment in _merge_by_start(find_patterns(value, word_ranks), char_segments):
        end = segment.end
        if segment.pattern == BRUTE_FORCE:
            # All characters cost the same, so the best brute-force span either extends the previous one or starts here.
            extended = Segment(
                BRUTE_FORCE,
                brute_force_start,
                end,
                (end - brute_force_start) * bits_per_char,
            )
            segment = min(extended, segment, key=compute_total_cost)
            brute_force_start = segment.start
        if (cost := compute_total_cost(segment)) < costs[end]:
            costs[end], patterns[end], starts[end], bits[end] = (
                cost,
                segment.pattern,
                segment.start,
                segment.bits,
            )

    segments, end = [], len(value)
    while end:
        segments.append(Segment(patterns[end], starts[end], end, bits[end]))
        end = starts[end]
    return costs[-1], segments[::-1]


def find_patterns(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Find all words, dates, repeats and keyboard walks in ``value``, including overlaps, ordered by start index."""
    periods = range(1, min(MAX_PATTERN_LENGTH, len(value) // 2) + 1)
    repeats = [_match_repeats(value, period, word_ranks) for period in periods]
    return _merge_by_start(
        _match_words(value, word_ranks),
        _match_dates(value),
        *repeats,
        _match_keyboard_walks(value),
    )


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes present in ``value``."""
    class_sizes = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}
    return math.log2(
        sum(size for pattern, size in class_sizes.items() if re.search(pattern, value))
        or 1
    )


def _merge_by_start(*segments: Iterator[Segment]) -> Iterator[Segment]:
    return heapq.merge(*segments, key=lambda segment: segment.start)


def _match_words(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    lowered = value.translate(
        {ord(character): character.lower()[0] for character in set(value)}
    )
    variants = dict.fromkeys([lowered, *map(lowered.translate, _LEET_TRANSLATIONS)])
    for start in range(len(value)):
        for variant in variants:
            for end in range(
                start + 3, min(start + MAX_PATTERN_LENGTH, len(value)) + 1
            ):
                if rank := word_ranks.get(variant[start:end]):
                    num_substitutions = sum(
                        a != b for a, b in zip(variant[start:end], lowered[start:end])
                    )
                    yield Segment(
                        "word",
                        start,
                        end,
                        math.log2(rank)
                        + num_substitutions
                        + _case_bits(value[start:end]),
                    )


def _case_bits(word: str) -> float:
    num_uppercase = sum(map(str.isupper, word))
    if not num_uppercase:
        return 0
    return (
        1
        if word.isupper() or word[1:].islower()
        else 1 + math.log2(math.comb(len(word), num_uppercase))
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for candidate in re.finditer("(?=[0-9]{2})", value):
        for regex, guesses in _DATE_PATTERNS:
            if match := regex.match(value, candidate.start()):
                yield Segment("date", *match.span(), math.log2(guesses))


def _match_repeats(
    value: str, period: int, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    for match in re.finditer(rf"(.{{{period}}})\1++", value):
        unit = match[1]
        # Skip units that are themselves repeats, since a shorter period already matches them.
        if unit not in (unit + unit)[1:-1]:
            unit_bits, _ = find_min_cost_segmentation(unit, word_ranks)
            yield Segment(
                "repeat", *match.span(), unit_bits + math.log2(len(match[0]) // period)
            )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    for start in range(len(value) - 2):
        direction, turns = None, 0
        for length, (prev_key, key) in enumerate(
            pairwise(value[start : start + MAX_PATTERN_LENGTH]), 2
        ):
            if prev_key not in _KEY_POSITIONS or key not in _KEY_POSITIONS:
                break
            step = (
                _KEY_POSITIONS[key][0] - _KEY_POSITIONS[prev_key][0],
                _KEY_POSITIONS[key][1] - _KEY_POSITIONS[prev_key][1],
            )
            if max(map(abs, step)) != 1:
                break
            direction, turns = step, turns + (step != direction)
            if length >= 3:
                num_shifted = sum(
                    character in _SHIFTED_KEYS
                    for character in value[start : start + length]
                )
                num_paths = (
                    length * math.comb(length - 2, turns - 1) * _KEY_NEIGHBOURS**turns
                )
                guesses = (
                    len(_KEY_POSITIONS) * num_paths * math.comb(length, num_shifted)
                )
                yield Segment("keyboard", start, start + length, math.log2(guesses))
