"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), estimated in Spark and looked up by hash.

The probability of a character is the discounted probability of its n-gram (``share``), plus the context's backoff weight
(``weight``) times the lower-order probability. Lower orders use continuation counts (the number of distinct preceding
characters) instead of raw frequencies.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.llm.arrays import bounded_slices, code_points, sizes_to_offsets
from rateflow.operators.joins import lookup_join
from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHARACTERS_AT_ONCE = 1 << 20

# Start-of-text padding. Control characters are normalised to spaces, so it cannot collide with the input.
_START_SYMBOL = 2
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramBlock:
    """A block's ``distinct`` n-grams as rows of code points, with the n-gram index and text index of each character."""

    distinct: np.ndarray
    gram: np.ndarray
    text: np.ndarray


@dataclass(frozen=True)
class HashTable:
    """An n-gram lookup table, stored as two parallel arrays sorted by 64-bit n-gram hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: pa.ChunkedArray, values: pa.ChunkedArray) -> "HashTable":
        unique_hashes, first_indices = np.unique(
            hashes.to_numpy().view(np.uint64), return_index=True
        )
        return cls(unique_hashes, values.to_numpy()[first_indices])

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        hashes = _hash_rows(ngrams)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``weights``) for all orders."""

    shares: HashTable
    weights: HashTable

    @classmethod
    def of(cls, estimates: pa.Table) -> "CharacterModel":
        """Build a model from its rows in the output of `hash_estimates`."""
        return cls(
            HashTable.of(estimates["gram"], estimates["share"]),
            HashTable.of(estimates["context"], estimates["weight"]),
        )

    def surprisal(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context.

        Unigrams back off to a uniform distribution over all code points.
        """
        probability = np.full(len(ngrams), 1 / (sys.maxunicode + 1))
        for start in reversed(range(ngrams.shape[1])):
            probability = (
                self.shares.get(ngrams[:, start:], 0)
                + self.weights.get(ngrams[:, start:-1], 1) * probability
            )
        return -np.log2(probability)


def iter_ngram_blocks(texts: pa.Array, order: int) -> Iterator[NgramBlock]:
    """Yield blocks of the n-grams ending at each character, after lower-casing ``texts`` and mapping digits to 0."""
    for chunk in bounded_slices(pc.utf8_length(texts).to_numpy(), CHARACTERS_AT_ONCE):
        symbols, offsets = _padded_symbols(texts[chunk], order)
        for start in range(0, offsets[-1], CHARACTERS_AT_ONCE):
            lengths = np.diff(offsets.clip(start, start + CHARACTERS_AT_ONCE))
            yield _build_ngram_block(
                sliding_window_view(symbols, order)[start:], lengths, chunk.start
            )


def count_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[list[str], np.ndarray]]:
    """Yield the distinct n-gram strings and their counts for each block from `iter_ngram_blocks`."""
    for block in iter_ngram_blocks(texts, order):
        yield _decode_rows(block.distinct), np.bincount(block.gram)


def count_ngrams_by_text(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Yield the distinct (text index, n-gram) pairs and their counts for each block from `iter_ngram_blocks`."""
    for block in iter_ngram_blocks(texts, order):
        pair_keys, counts = np.unique(
            block.text * len(block.distinct) + block.gram, return_counts=True
        )
        text_indices, ngram_indices = np.divmod(pair_keys, len(block.distinct))
        yield text_indices, pa.array(_decode_rows(block.distinct)).take(
            ngram_indices
        ), counts


def estimate(counts: DataFrame, keys: Sequence[str], order: int) -> DataFrame:
    """Estimate one Kneser-Ney model for each group of ``keys``.

    ``counts`` holds the ``frequency`` of each n-gram of length ``order``. Returns each ``gram`` of every order with its
    discounted probability (``share``) and its context's backoff ``weight``. Rare n-grams are not pruned.
    """
    frequency = F.sum("frequency").alias("frequency")
    ngram = F.col("gram")
    suffixes = F.explode(
        F.array(*[F.right(ngram, F.lit(length)) for length in range(2, order + 1)])
    )
    suffix_counts = (
        counts.withColumn("gram", suffixes).groupBy(*keys, "gram").agg(frequency)
    )
    highest_order = suffix_counts.filter(F.length(ngram) == order).withColumn(
        "count", F.col("frequency")
    )
    lower_orders = suffix_counts.groupBy(
        *keys, F.substr(ngram, F.lit(2)).alias("gram")
    ).agg(frequency, F.count("*").alias("count"))
    ngrams = highest_order.unionByName(lower_orders).withColumn(
        "length", F.length(ngram)
    )

    # Ney's discount estimate from the n-grams with counts 1 and 2. Adding 1 keeps it in (0, 1) when there are none.
    n1, n2 = (F.count_if(F.col("count") == count) + 1 for count in (1, 2))
    discounts = ngrams.groupBy(*keys, "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    # A context has one row per following character, so window partitions are bounded by the alphabet size.
    context_window = Window.partitionBy(*keys, F.left(ngram, F.col("length") - 1))
    context_total = F.sum("count").over(context_window)
    num_successors = F.count("*").over(context_window)
    discounted_prob = (
        ((F.col("count") - F.col("discount")) / context_total)
        .cast("float")
        .alias("share")
    )
    backoff_weight = (
        (F.col("discount") * num_successors / context_total)
        .cast("float")
        .alias("weight")
    )
    return ngrams.join(discounts, [*keys, "length"]).select(
        *keys, "gram", discounted_prob, backoff_weight
    )


def hash_estimates(estimates: DataFrame) -> DataFrame:
    """Hash each ``gram`` and its ``context`` in the output of `estimate`, which must be keyed by ``model``."""

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(
                gram=_hash_strings(batch["gram"]),
                context=_hash_strings(batch["gram"].str[:-1]),
            )

    return estimates.mapInPandas(
        hash_batches,
        "model string, gram bigint, share float, weight float, context bigint",
    )


def compute_surprisal_by_join(
    ngrams: DataFrame, estimates: DataFrame, models: Sequence[str], order: int
) -> DataFrame:
    """Compute `CharacterModel.surprisal` for each distinct ``gram`` under each of ``models``, as the array ``bits``.

    The output of `estimate`, keyed by ``model``, is joined to the n-grams, so no task holds a whole model in memory.
    """

    def build_entry(chars: Column, is_context: bool, **extra_fields: Column) -> Column:
        fields = {"letters": chars, "is_context": F.lit(is_context), **extra_fields}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def get_context(chars: Column) -> Column:
        return F.left(chars, F.length(chars) - 1)

    ngram = F.col("gram")
    lengths = range(1, order + 1)
    entries = F.array(
        build_entry(ngram, False, value=F.col("share")),
        build_entry(get_context(ngram), True, value=F.col("weight")),
    )
    values_by_model = F.map_from_entries(
        F.collect_set(F.struct("model", "value"))
    ).alias("values")
    lookup_table = (
        estimates.select("model", F.inline(entries))
        .groupBy("letters", "is_context")
        .agg(values_by_model)
    )

    join_keys = {}
    for length in lengths:
        suffix = F.right(ngram, F.lit(length))
        join_keys |= {
            f"share_{length}": (suffix, False),
            f"weight_{length}": (get_context(suffix), True),
        }
    key_structs = F.array(
        *[build_entry(*key, role=F.lit(role)) for role, key in join_keys.items()]
    )
    ngram_keys = ngrams.select("gram").distinct().select("gram", F.inline(key_structs))
    pivot_cols = [
        F.first(F.when(F.col("role") == role, F.col("values")), ignorenulls=True).alias(
            role
        )
        for role in join_keys
    ]
    ngram_params = (
        lookup_join(ngram_keys, lookup_table, ["letters", "is_context"], "left")
        .groupBy("gram")
        .agg(*pivot_cols)
    )

    def compute_surprisal(model: Column) -> Column:
        probability = F.lit(1 / (sys.maxunicode + 1))
        for length in lengths:
            discounted_prob, weight = (
                F.try_element_at(f"{name}_{length}", model).cast("double")
                for name in ("share", "weight")
            )
            probability = (
                F.coalesce(discounted_prob, F.lit(0.0))
                + F.coalesce(weight, F.lit(1.0)) * probability
            )
        return -F.log2(probability)

    return ngram_params.select(
        "gram", F.transform(F.lit(list(models)), compute_surprisal).alias("bits")
    )


def _padded_symbols(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised, padded code points of ``texts`` and the text offsets before padding.

    Each text is left-padded with ``order - 1`` copies of `_START_SYMBOL`.
    """
    lowered = pc.utf8_lower(texts)
    offsets = sizes_to_offsets(pc.utf8_length(lowered).to_numpy())
    symbols = np.maximum(code_points("".join(lowered.to_pylist())), ord(" "))
    symbols[(symbols >= ord("0")) & (symbols <= ord("9"))] = ord("0")
    return (
        np.insert(symbols, np.repeat(offsets[:-1], order - 1), _START_SYMBOL),
        offsets,
    )


def _build_ngram_block(
    windows: np.ndarray, lengths: np.ndarray, text_offset: int
) -> NgramBlock:
    """Build a block from ``windows`` of padded symbols, with ``lengths`` characters per text from ``text_offset`` on."""
    text_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    window_indices = np.arange(len(text_indices), dtype=np.int32) + text_indices * (
        windows.shape[1] - 1
    )
    hashes = pa.array(
        _hash_rows(windows[: window_indices[-1] + 1])[window_indices]
    ).dictionary_encode()
    ngram_indices = hashes.indices.to_numpy()
    representative_indices = np.empty(len(hashes.dictionary), np.int32)
    representative_indices[ngram_indices] = window_indices
    return NgramBlock(
        windows[representative_indices],
        ngram_indices,
        text_indices.astype(np.int64) + text_offset,
    )


def _decode_rows(ngrams: np.ndarray) -> list[str]:
    return np.ascontiguousarray(ngrams).view(f"U{ngrams.shape[1]}").ravel().tolist()


def _hash_strings(ngrams: pd.Series) -> np.ndarray:
    """Hash variable-length strings with `_hash_rows`, returning signed 64-bit integers for Spark compatibility."""
    hashes = np.empty(len(ngrams), np.uint64)
    lengths = ngrams.str.len().to_numpy()
    for length in np.unique(lengths):
        mask = lengths == length
        hashes[mask] = _hash_rows(
            code_points("".join(ngrams[mask])).reshape(mask.sum(), length)
        )
    return hashes.view(np.int64)


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= _HASH_FACTOR
        hashes += column
    return hashes
