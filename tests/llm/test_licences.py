import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rateflow.llm import queries
from rateflow.llm.licence_texts import NOTICES
from rateflow.llm.licences import LicenceScanner, find_licences
from rateflow.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    with_clashing_columns,
)

SCANNER = LicenceScanner()
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
FRAGMENTS = [
    "Licensed ",
    "under the ",
    "MIT",
    " License",
    "Apache",
    ", Version 2",
    ".0 ",
    "CC ",
    "BY-",
    "NC",
    *" é_",
]
MIT = max(
    (notice_text for label, notice_text in NOTICES if label == "mit"), key=len
).split()


def reference_phrase_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )
    return len(words), [
        (label, start)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_equal_brute_force(templates, text):
    automaton = SuffixAutomaton(templates)
    actual = {
        end: (length, automaton.ends[state])
        for end, state, length in automaton.matching_statistics(text)
    }
    for end in range(1, len(text) + 1):
        suffixes = [
            text[start:end]
            for start in range(end)
            if any(text[start:end] in template for template in templates)
        ]
        end_positions = [
            (template_index, template_end)
            for template_index, template in enumerate(templates)
            for template_end in range(len(template) + 1)
            if suffixes and template[:template_end].endswith(suffixes[0])
        ]
        assert actual.get(end) == (
            (len(suffixes[0]), end_positions) if suffixes else None
        )


@given(st.lists(st.sampled_from([*FRAGMENTS, *PHRASES]), max_size=25).map("".join))
def test_finds_all_phrase_occurrences(text):
    assert SCANNER.scan(text)[:2] == reference_phrase_matches(text)


@pytest.mark.parametrize(
    ("label", "wording"), NOTICES, ids=[label for label, _ in NOTICES]
)
def test_each_notice_matches_only_its_own_label(label, wording):
    word_count, _, spans = SCANNER.scan(
        f"{generate_text(1, 10)} {wording} {generate_text(2, 10)}"
    )
    assert spans == [(label, 10, word_count - 10, 1.0)]


def test_matches_are_chained_across_edits():
    edited_words = [
        *MIT[:15],
        "two",
        "insertions",
        *MIT[15:30],
        *MIT[35:50],
        "changed",
        *MIT[51:],
    ]
    word_count, _, [(label, start, end, coverage)] = SCANNER.scan(
        " ".join(edited_words)
    )
    assert (label, start, end) == ("mit", 0, word_count)
    assert 0.9 < coverage < 0.95


def test_distant_or_reordered_fragments_fall_below_coverage_threshold():
    prefix = " ".join(MIT[:43])
    suffix = " ".join(MIT[43:])
    for text in (
        prefix,
        f"{suffix} {prefix}",
        f"{prefix} {generate_text(0, 50)} {suffix}",
        "the GNU General Public License",
    ):
        assert SCANNER.scan(text)[2] == []


def test_edge_case_rows_are_fully_scanned():
    duplicate_row = (3, "CC BY-NC " * 5_000)
    rows = [
        (1, None),
        (2, ""),
        duplicate_row,
        duplicate_row,
        (None, generate_text(0, 200_000) + " under the MIT license"),
    ]
    actual = find_licences(with_clashing_columns(documents(rows))).collect()
    expected = [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        *[(3, 15_000, 5_000, 5_000)] * 2,
        (None, 200_004, 1, 1),
    ]
    assert Counter(
        (*row[:2], len(row.phrases), len(row.spans)) for row in actual
    ) == Counter(expected)
    assert find_licences(make_numbered_documents([])).collect() == []


def test_query_reports_phrase_matches_and_additional_labels(spark, medium_data):
    actual = collect_by_id(queries.licence_scan(spark, medium_data))
    for doc in queries.read_documents(spark, medium_data).collect():
        (word_count, phrases), row = (
            reference_phrase_matches(doc.text),
            actual[doc.doc_id],
        )
        labels = sorted({label for label, _ in phrases})
        starts = [start for _, start in phrases]
        assert row[1:6] == (
            word_count,
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
    assert any(row.labels != row.base_labels for row in actual.values())
