"""Pre-tokenization: split texts into the words within which byte-level BPE merges are applied.

A word is an English contraction, a run of letters, numbers or other symbols with at most one leading space, or a run of
whitespace. Boundary detection is vectorized over the whole batch by comparing the classes of adjacent characters.
"""

import re
import sys
from collections.abc import Collection
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from rateflow.llm.arrays import binary_array, byte_view, code_points
from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

MARK, LETTER, NUMBER, WHITE_SPACE = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def character_classes() -> np.ndarray:
    """Return the class of every code point. Uses ``tokenizers``, since Python's Unicode version may differ."""
    characters = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    classes = np.full(sys.maxunicode + 1, MARK, np.uint8)
    for class_id, pattern in (
        (LETTER, r"\p{L}"),
        (NUMBER, r"\p{N}"),
        (WHITE_SPACE, r"\s"),
    ):
        classes[
            code_points(
                normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                    characters
                )
            )
        ] = class_id
    return classes


def split_words(
    texts: pa.Array, classes: np.ndarray, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all ``texts`` as bytes, and each text's word offsets. Each special token is a single word."""
    byte_offsets, data = byte_view(texts)
    char_starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    joined_text = data.tobytes().decode()
    offsets = np.searchsorted(char_starts, byte_offsets)

    special_spans = _find_special_token_spans(joined_text, offsets, special_tokens)
    is_boundary = np.zeros(len(joined_text) + 1, bool)
    is_boundary[[*offsets, *chain.from_iterable(special_spans)]] = True
    is_start = _mark_word_starts(code_points(joined_text), classes, is_boundary)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    word_starts = char_starts[is_start]
    return binary_array(word_starts, data), np.searchsorted(word_starts, byte_offsets)


def _find_special_token_spans(
    text: str, offsets: np.ndarray, special_tokens: Collection[str]
) -> list[tuple[int, int]]:
    if not special_tokens:
        return []
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    return [
        match.span()
        for start, end in pairwise(offsets)
        for match in pattern.finditer(text, start, end)
    ]


def _mark_word_starts(
    codes: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, plus the end of the last word. Words never cross an ``is_boundary`` position."""
    char_class = classes[codes]
    is_start = is_boundary.copy()
    # The last whitespace character before a word is split from its run, and becomes part of the word if it is a space.
    precedes_word = (
        (char_class[:-1] == WHITE_SPACE)
        & (char_class[1:] != WHITE_SPACE)
        & ~is_boundary[1:-1]
    )
    is_start[:-2] |= precedes_word
    is_start[1:-1] |= (char_class[1:] != char_class[:-1]) & ~(
        precedes_word & (codes[:-1] == ord(" "))
    )

    apostrophes = np.flatnonzero((codes == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start
