"""Detect licence texts with fuzzy matching that tolerates substituted, inserted and deleted words.

Each text is tokenized and scanned in a single pass with a suffix automaton of all templates. Sufficiently long matches
that appear in the same order in the text and a template are then chained into spans covering part of that template.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from rateflow.llm.licence_texts import NOTICES, PHRASES
from rateflow.llm.suffix_automaton import SuffixAutomaton
from rateflow.llm.texts import map_each_text
from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

_FINDINGS_SCHEMA = """struct<
    n_words: bigint,
    phrases: array<struct<label: string, start: bigint>>,
    spans: array<struct<label: string, start: bigint, end: bigint, coverage: double>>
>"""
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


class MatchChain(NamedTuple):
    """A chain of matches spanning words ``start`` to ``end`` of a text and matching ``covered`` words of a template."""

    covered: int
    start: int
    end: int
    template_end: int


def tokenize_words(text: str) -> list[bytes]:
    """Split ``text`` into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return text.encode().translate(_WORD_TRANSLATION_TABLE).split()


class LicenceScanner:
    """Scans text for ``phrases`` and ``notices``, both (label, template) pairs of at least ``min_match`` words.

    Matches of at least that length are chained across gaps of up to ``max_gap`` words. A chain must cover at least
    ``min_coverage`` of its template. Templates shorter than ``exact_below`` words require an exact match, since a
    single word can change their meaning.
    """

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        notices: Sequence[tuple[str, str]] = NOTICES,
        min_match: int = 3,
        max_gap: int = 12,
        min_coverage: float = 0.6,
        exact_below: int = 12,
    ):
        templates = [tokenize_words(text) for _, text in chain(phrases, notices)]
        if any(len(words) < min_match for words in templates):
            raise ValueError(f"Every wording needs at least {min_match} words")
        self.automaton = SuffixAutomaton(templates)
        self.labels = [label for label, _ in chain(phrases, notices)]
        self.sizes = [len(words) for words in templates]
        self.phrase_count = len(phrases)
        self.min_match, self.max_gap = min_match, max_gap
        self.min_coverage = min_coverage
        self.exact_below = exact_below

    def scan(self, text: str) -> tuple[int, list[tuple], list[tuple]]:
        """Return the word count, the label and start of each phrase match, and the spans that match a template."""
        words = tokenize_words(text)
        phrases = []
        matches = defaultdict(list)
        statistics = chain(
            self.automaton.matching_statistics(words, self.min_match), [(0, 0, 0)]
        )
        for (end, state, length), (next_end, _, next_length) in pairwise(statistics):
            match_continues = (next_end, next_length) == (end + 1, length + 1)
            for template_id, template_end, match_length in self._places(state, length):
                is_full_match = match_length == self.sizes[template_id]
                if is_full_match and template_id < self.phrase_count:
                    phrases.append((self.labels[template_id], end - match_length))
                if is_full_match or not match_continues:
                    matches[template_id].append(
                        MatchChain(match_length, end - match_length, end, template_end)
                    )
        return (
            len(words),
            sorted(phrases, key=lambda phrase: phrase[1]),
            self._spans(matches, len(words)),
        )

    def _places(self, state: int, length: int) -> Iterator[tuple[int, int, int]]:
        """Yield (template, end, longest length) for each occurrence of a match suffix of ``min_match`` or more words."""
        seen = set()
        while length >= self.min_match:
            yield from (
                (*position, length)
                for position in self.automaton.ends[state]
                if position not in seen
            )
            seen.update(self.automaton.ends[state])
            state = self.automaton.links[state]
            length = self.automaton.lengths[state]

    def _chains(self, matches: list[MatchChain]) -> Iterator[MatchChain]:
        """Yield the highest-coverage chain ending at each match of a single template."""
        active_chains = deque()
        for match in matches:
            while active_chains and active_chains[0].end < match.start - self.max_gap:
                active_chains.popleft()
            best = match
            for previous in active_chains:
                end_deltas = (
                    match.end - previous.end,
                    match.template_end - previous.template_end,
                )
                if (
                    min(end_deltas) > 0
                    and max(end_deltas) - match.covered <= self.max_gap
                ):
                    covered = previous.covered + min(match.covered, *end_deltas)
                    best = max(
                        best, match._replace(covered=covered, start=previous.start)
                    )
            active_chains.append(best)
            yield best

    def _spans(
        self, matches: dict[int, list[MatchChain]], word_count: int
    ) -> list[tuple]:
        """Select non-overlapping spans, ranked by matched minus missing words as related licences share most words."""
        candidates = []
        for template_id, template_matches in matches.items():
            size = self.sizes[template_id]
            label = self.labels[template_id]
            for covered, start, end, _ in self._chains(template_matches):
                is_exact = covered == end - start == size
                if (
                    is_exact
                    or size >= self.exact_below
                    and covered >= self.min_coverage * size
                ):
                    candidates.append(
                        (size - 2 * covered, start, end, label, covered / size)
                    )

        spans, is_assigned = [], bytearray(word_count)
        for _, start, end, label, coverage in sorted(candidates):
            if not any(is_assigned[start:end]):
                is_assigned[start:end] = b"\1" * (end - start)
                spans.append((label, start, end, coverage))
        return sorted(spans, key=lambda span: span[1])


def find_licences(docs: DataFrame, scanner: LicenceScanner | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, all matched ``phrases``, and ``spans`` with their ``coverage``.

    Positions are zero-based word offsets with exclusive ends. Ties between overlapping spans are broken by position,
    then by label. A null or empty text has no words and no findings. Rows are scanned independently, including
    duplicates, and other columns are ignored.
    """
    findings = map_each_text(
        (scanner or LicenceScanner()).scan, _FINDINGS_SCHEMA, "text"
    )
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id", "findings.*"
    )
