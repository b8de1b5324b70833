"""A generalised suffix automaton over token sequences. Each state represents substrings with the same end positions."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of any of ``templates``, with a number of states linear in the total token count.

    ``ends[state]`` lists a (template index, end position) pair for each occurrence of the state's substrings. Both are
    zero-based, and the end is exclusive.
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]]):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.links: list[int | None] = [None]
        self.lengths = [0]
        for tokens in templates:
            state = ROOT
            for token in tokens:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for template_index, tokens in enumerate(templates):
            for end, state, _ in self.matching_statistics(tokens):
                while state != ROOT:
                    self.ends[state].append((template_index, end))
                    state = self.links[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) for the longest template substring ending at each token, in a single pass.

        Matches shorter than ``min_length`` are skipped.
        """
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        alphabet = self.moves[ROOT]
        state, length = ROOT, 0
        for end, token in enumerate(tokens, 1):
            if token not in alphabet:
                state, length = ROOT, 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state][token]
            length = length + 1
            if length >= min_length:
                yield end, state, length

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, ROOT, self.lengths[last] + 1)
        state = last
        while state is not None and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state is not None:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state is not None and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
