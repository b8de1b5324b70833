"""Byte-level BPE encoding and decoding. Token IDs match the ``tokenizers`` library for the same vocabulary file.

The words in a batch are deduplicated first. Each short word then becomes one row in two contiguous arrays,
holding its token start offsets and the merge ranks of adjacent tokens, so merges are vectorized across words.
"""

import heapq
import json
import os
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rateflow.llm.arrays import (
    binary_array,
    bounded_slices,
    byte_view,
    concatenate_lists,
    sizes_to_offsets,
)
from rateflow.llm.pretokens import character_classes, split_words
from rateflow.llm.texts import map_text_batches
from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Scanning for the lowest rank is quadratic in a word's byte length. Longer words use a heap for the same merges.
SHORT_WORD_BYTES = 64
DECODE_BATCH_SIZE = 1 << 21

_NO_MERGE = np.iinfo(np.uint32).max
_MERGED_SENTINEL = -1


def vocabulary_path(
    name: str = DEFAULT_VOCABULARY, directory: str | None = None
) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True, eq=False)
class ByteBpe:
    """A byte-level BPE tokenizer: the ID-to-bytes and byte-to-ID mappings, and the merge rules in rank order.

    It is loaded on the driver and serialized with the tasks, so executors do not need the vocabulary file.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merged_pairs: pd.Index
    merged_ids: np.ndarray
    special_ids: dict[str, int]
    classes: np.ndarray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode ``texts``, which must not contain nulls, to token IDs. Special tokens map to their reserved IDs."""
        words, offsets = split_words(texts, self.classes, self.special_ids)
        words = words.dictionary_encode()
        return concatenate_lists(
            self._encode_words(words.dictionary).take(words.indices), offsets
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ``ids`` to text. Null and unknown IDs are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self.tokens))
        offsets, data = byte_view(self.tokens.take(flat_ids[is_known]))
        row_offsets = sizes_to_offsets(is_known)[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            text.decode(errors="replace")
            for text in binary_array(offsets[row_offsets], data).to_pylist()
        ]

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.merged_pairs)}

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word to token IDs.

        During merging, ``symbols`` holds each token's ID at its first byte and `_MERGED_SENTINEL` at the rest.
        """
        offsets, data = byte_view(words)
        symbols = self.byte_ids[data]
        lengths = np.diff(offsets)
        for special_token, token_id in self.special_ids.items():
            if (word_idx := pc.index(words, special_token.encode()).as_py()) >= 0:
                symbols[offsets[word_idx] : offsets[word_idx + 1]] = _MERGED_SENTINEL
                symbols[offsets[word_idx]], lengths[word_idx] = token_id, 1
        self._merge_short_words(symbols, offsets[:-1], lengths)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
            symbols[word_slice] = self._merge_long_word(symbols[word_slice].tolist())
        is_token = symbols != _MERGED_SENTINEL
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_token)[offsets], symbols[is_token].astype(np.int32)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # get_indexer returns -1 for a missing pair, which wraps to _NO_MERGE when cast to uint32.
        return (
            self.merged_pairs.get_indexer((left << 32 | right).ravel())
            .astype(np.uint32)
            .reshape(left.shape)
        )

    def _merge_short_words(
        self, symbols: np.ndarray, word_starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges to short words in place, batched by descending token count.

        Each merge removes one token, so a merged word is next batched with the words that started at its new length.
        """
        starts = np.empty((0, SHORT_WORD_BYTES), np.int64)
        ranks = np.empty((0, SHORT_WORD_BYTES - 1), np.uint32)
        for num_tokens in range(SHORT_WORD_BYTES, 1, -1):
            new_starts = word_starts[lengths == num_tokens, None] + np.arange(
                num_tokens
            )
            starts = np.vstack([starts, new_starts])
            ranks = np.vstack(
                [
                    ranks,
                    self._ranks(
                        symbols[new_starts[:, :-1]], symbols[new_starts[:, 1:]]
                    ),
                ]
            )

            best_idx = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(best_idx)), best_idx] != _NO_MERGE
            starts = starts[can_merge]
            ranks = ranks[can_merge]
            best_idx = best_idx[can_merge]
            rows = np.arange(len(best_idx))
            symbols[starts[rows, best_idx]] = self.merged_ids[ranks[rows, best_idx]]
            symbols[starts[rows, best_idx + 1]] = _MERGED_SENTINEL

            starts = starts[np.arange(num_tokens) != best_idx[:, None] + 1].reshape(
                len(rows), num_tokens - 1
            )
            ranks = ranks[np.arange(num_tokens - 1) != best_idx[:, None]].reshape(
                len(rows), num_tokens - 2
            )
            for neighbor in (best_idx - 1, best_idx):
                in_bounds = (neighbor >= 0) & (neighbor < num_tokens - 2)
                row, pair = rows[in_bounds], neighbor[in_bounds]
                ranks[row, pair] = self._ranks(
                    symbols[starts[row, pair]], symbols[starts[row, pair + 1]]
                )

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        size = len(symbols)
        next_idx = list(range(1, size + 1))
        prev_idx = list(range(-1, size))

        def get_rank(start: int) -> int | None:
            if (
                start < 0
                or symbols[start] == _MERGED_SENTINEL
                or next_idx[start] == size
            ):
                return None
            return self._rank_of_pair.get(
                symbols[start] << 32 | symbols[next_idx[start]]
            )

        merge_heap = sorted(
            rank * size + start
            for start in range(size)
            if (rank := get_rank(start)) is not None
        )
        while merge_heap:
            rank, start = divmod(heapq.heappop(merge_heap), size)
            if get_rank(start) != rank:
                continue
            right_start = next_idx[start]
            symbols[start], symbols[right_start] = (
                int(self.merged_ids[rank]),
                _MERGED_SENTINEL,
            )
            next_idx[start] = next_idx[right_start]
            prev_idx[next_idx[start]] = start
            for neighbor in (prev_idx[start], start):
                if (rank := get_rank(neighbor)) is not None:
                    heapq.heappush(merge_heap, rank * size + neighbor)
        return symbols


@cache
def load_byte_bpe(path: str) -> ByteBpe:
    """Load a ``tokenizers`` JSON file. Raise ValueError if it configures anything other than plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    vocab = config["model"]["vocab"]
    byte_to_char = _bytes_to_unicode()
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
    tokens = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
        if token not in special_ids
    }
    tokens |= {token_id: token.encode() for token, token_id in special_ids.items()}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    return ByteBpe(
        pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        ),
        np.array([vocab[char] for char in byte_to_char], np.int64),
        pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        ),
        np.array([vocab[left + right] for left, right in merges], np.int64),
        special_ids,
        character_classes(),
    )


def encode(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Encode text to an array of token IDs, without truncating it or adding special tokens.

    Null or empty text returns an empty array.
    """
    return map_text_batches(tokenizer.encode, "array<int>", text)


def decode(ids: Column | str, tokenizer: ByteBpe) -> Column:
    """Decode an array of token IDs to text, keeping special tokens. A null or empty array returns an empty string."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = bounded_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), DECODE_BATCH_SIZE
        )
        return pa.chunked_array(
            [tokenizer.decode(id_lists[chunk]) for chunk in chunks], pa.string()
        ).combine_chunks()

    return F.arrow_udf(decode_batch, "string")(ids)


def encode_and_decode(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Round-trip text in one Python worker, returning a struct of the `encode` ``ids`` and their ``decoded`` text."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pa.array(tokenizer.decode(ids), pa.string())], ["ids", "decoded"]
        )

    return map_text_batches(
        round_trip, "struct<ids: array<int>, decoded: string>", text
    )


def _bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in the vocabulary file.

    Printable non-space bytes map to themselves; the rest map to consecutive code points starting at U+0100.
    """
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, model_options),
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            " " in token["content"],
            *map(token.get, ("single_word", "lstrip", "rstrip")),
        ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return model.get("type") == "BPE" and is_byte_level and not any(unsupported_options)
