"""Word, symbol and repetition counts for text columns. Words are split on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rateflow.llm.arrays import sizes_to_offsets
from rateflow.llm.texts import map_text_batches, sanitize_text
from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in their original order.

    For each word, ``number`` is its index in the ``distinct`` vocabulary and ``text`` is the index of its source text.
    """

    distinct: pa.Array
    number: np.ndarray
    text: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.values, "")
        words = tokens.values.filter(is_word).dictionary_encode()
        text_indices = tokens.value_parent_indices().filter(is_word)
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            text_indices.to_numpy(),
            len(texts),
        )

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-word integer ``values`` for each text, or count its words if ``values`` is None."""
        return np.bincount(self.text, values, self.text_count).astype(np.int64)

    def are_repeated(self, window: int) -> np.ndarray:
        """Return a mask of the words in any n-gram of length ``window`` that repeats within the same text."""
        # Assign n-gram IDs by prefix doubling. Word IDs include the text index, so n-grams only match within a text.
        ngram_ids = pd.factorize(
            self.text.astype(np.int64) * len(self.distinct) + self.number
        )[0]
        width = 1
        while width < window:
            step = min(width, window - width)
            ngram_ids = pd.factorize(
                ngram_ids[:-step] * len(ngram_ids) + ngram_ids[step:]
            )[0]
            width = width + step
        cum_repeats = sizes_to_offsets(np.bincount(ngram_ids)[ngram_ids] > 1)
        ends = np.arange(1, len(self.number) + 1)
        return (
            cum_repeats[ends.clip(max=len(ngram_ids))]
            > cum_repeats[(ends - window).clip(0, len(ngram_ids))]
        )


def word_counts(text: Column | str, window: int = REPEAT_WINDOW) -> Column:
    """Return a struct of ``n_words``, total ``word_chars`` and ``n_repeat_words`` (see `Words.are_repeated`)."""

    def count_batch(texts: pa.Array) -> list[tuple]:
        words = Words.of(texts)
        lengths = pc.utf8_length(words.distinct).to_numpy()[words.number]
        return list(
            zip(
                words.per_text(),
                words.per_text(lengths),
                words.per_text(words.are_repeated(window)),
            )
        )

    return map_text_batches(
        count_batch,
        "struct<n_words: bigint, word_chars: bigint, n_repeat_words: bigint>",
        text,
    )


def symbol_count(text: Column | str) -> Column:
    """Count the characters that are typical of markup and tables rather than prose."""
    return F.regexp_count(sanitize_text(text), F.lit("[#*$%&|<>]")).cast("bigint")


def repeated_line_count(text: Column | str) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(sanitize_text(text), "\n"), lambda line: line.rlike(r"\S"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint")
