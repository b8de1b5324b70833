"""Tests for blockwise n-gram counting. All texts are synthetic."""

import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from rateflow.llm import kneser_ney
from rateflow.llm.texts import BATCH_BYTES


def test_ngram_counting_peak_memory_is_under_ten_times_batch_size():
    texts = pa.array(["some words " * 100] * (BATCH_BYTES // 1_100))
    tracemalloc.start()
    try:
        total_ngrams = sum(
            counts.sum() for _, counts in kneser_ney.count_ngrams(texts, 4)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total_ngrams == len(texts) * 1_100
    assert peak_bytes < 10 * BATCH_BYTES


@pytest.mark.parametrize("block", [1, 5, 16, 1_000])
def test_ngram_counts_are_independent_of_block_boundaries(monkeypatch, block):
    monkeypatch.setattr(kneser_ney, "CHARACTERS_AT_ONCE", block)
    texts = ["", "ab", "é😀 a text that is longer than a block", "", "abab", "c", ""]
    actual = Counter()
    for text_indices, ngrams, counts in kneser_ney.count_ngrams_by_text(
        pa.array(texts), 3
    ):
        actual.update(dict(zip(zip(text_indices, ngrams.to_pylist()), counts)))
    padded = [f"\x02\x02{text}" for text in texts]
    assert actual == Counter(
        (i, text[start : start + 3])
        for i, text in enumerate(padded)
        for start in range(len(text) - 2)
    )
