"""Tokeniser fertility metrics: how efficiently public vocabularies encode a text.

Junk text has few characters per token, encoding errors trigger byte fallback, and spam has few distinct tokens. Each
word is encoded with a leading space, so whitespace layout has no effect and each distinct word is encoded once per batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from rateflow.llm.arrays import concatenate_lists, sizes_to_offsets
from rateflow.llm.bpe import load_byte_bpe
from rateflow.llm.texts import map_text_batches
from rateflow.llm.words import Words
from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

FERTILITY_SCHEMA = """struct<
    script: string, n_tokens: double, chars_per_token: double, fallback_share: double, token_entropy: double
>"""
SCRIPTS = "Latin Cyrillic Han Arabic Devanagari Hiragana Katakana Hangul Greek Hebrew Thai".split()
OTHER_SCRIPT = "Other"
NO_SCRIPT = "None"


@dataclass(frozen=True)
class Vocabulary:
    """A tokeniser vocabulary. ``encode`` maps words to token ids, and ``is_fallback`` flags byte-fallback ids."""

    encode: Callable[[pa.Array], pa.ListArray]
    is_fallback: np.ndarray


def load_byte_bpe_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a byte-level BPE file in the ``tokenizers`` format."""
    model = load_byte_bpe(path)
    is_invalid_utf8 = [
        token.decode(errors="ignore").encode() != token
        for token in model.tokens.to_pylist()
    ]
    return Vocabulary(
        lambda words: model.encode(pc.binary_replace_slice(words, 0, 0, " ")),
        np.array(is_invalid_utf8),
    )


def load_sentencepiece_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a SentencePiece model. The model is serialised with the task closure."""
    model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
    is_fallback = [
        model.is_byte(token_id) or model.is_unknown(token_id)
        for token_id in range(len(model))
    ]
    ids_type = pa.list_(pa.int32())
    return Vocabulary(
        lambda words: pa.array(
            model.encode(words.to_pylist(), num_threads=1), ids_type
        ),
        np.array(is_fallback),
    )


def fertility(text: Column | str, vocabularies: Sequence[Vocabulary]) -> Column:
    """Compute the `FERTILITY_SCHEMA` metrics for the full text, averaged over ``vocabularies``.

    Entropy is in bits per token. ``script`` is the most common script among the words' first letters, with ties broken
    by `SCRIPTS` order. A text without letters gets `NO_SCRIPT`. If it is null or has no words, all metrics are 0.
    """

    def compute_batch_metrics(texts: pa.Array) -> list[tuple]:
        words = Words.of(texts)
        metrics = np.mean(
            [
                _compute_fertility_metrics(words, vocabulary)
                for vocabulary in vocabularies
            ],
            axis=0,
        )
        return list(zip(_detect_dominant_scripts(words), *metrics))

    return map_text_batches(compute_batch_metrics, FERTILITY_SCHEMA, text)


def _compute_fertility_metrics(words: Words, vocabulary: Vocabulary) -> np.ndarray:
    encoded = concatenate_lists(
        vocabulary.encode(words.distinct).take(words.number),
        sizes_to_offsets(words.per_text()),
    )
    char_counts = words.per_text(
        pc.utf8_length(words.distinct).to_numpy()[words.number]
    )
    metrics = np.zeros((words.text_count, 4))
    for text_idx, token_ids in enumerate(
        np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1])
    ):
        if len(token_ids):
            unique_ids, counts = np.unique(token_ids, return_counts=True)
            probs = counts / len(token_ids)
            fallback_share = probs[vocabulary.is_fallback[unique_ids]].sum()
            entropy = probs @ -np.log2(probs)
            metrics[text_idx] = (
                len(token_ids),
                char_counts[text_idx] / len(token_ids),
                fallback_share,
                entropy,
            )
    return metrics.T


def _detect_dominant_scripts(words: Words) -> list[str]:
    script_names = [NO_SCRIPT, *SCRIPTS, OTHER_SCRIPT]
    unicode_classes = [*SCRIPTS, "L"]
    script_ids = np.zeros(len(words.distinct), np.int64)
    unmatched = np.arange(len(words.distinct))
    for script_id, unicode_class in enumerate(unicode_classes, 1):
        matches = pc.match_substring_regex(
            words.distinct.take(unmatched), rf"^\PL*\p{{{unicode_class}}}"
        )
        is_match = matches.to_numpy(zero_copy_only=False)
        script_ids[unmatched[is_match]], unmatched = script_id, unmatched[~is_match]
    counts = np.bincount(
        words.text * len(script_names) + script_ids[words.number],
        minlength=words.text_count * len(script_names),
    )
    counts = counts.reshape(-1, len(script_names))
    counts[:, 0] = 0
    return [script_names[script_id] for script_id in counts.argmax(axis=1)]
