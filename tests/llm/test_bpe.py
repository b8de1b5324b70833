import hashlib
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rateflow.llm import bpe, queries
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "l",
    "S",
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "　",
    "a",
    "é",
    "7",
    "½",
    "!",
]
FRAGMENTS += ["漢", "😀", "\x00", "<|endoftext|>", "<|", "endoftext|>"]


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        max_size=8,
    )
)
def test_encode_matches_reference_and_round_trips(vocabulary, tokenizer, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(tokenizer, texts)
    assert vocabulary.decode(ids) == texts


def test_character_classes_match_reference_across_unicode_planes(vocabulary, tokenizer):
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 23)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"{chr(code_point)}'s {chr(code_point)}" for code_point in code_points]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


@pytest.mark.parametrize(
    "length",
    [bpe.SHORT_WORD_BYTES - 1, bpe.SHORT_WORD_BYTES, bpe.SHORT_WORD_BYTES + 1, 50_000],
)
def test_merges_and_tie_breaking_match_reference_for_any_word_length(
    vocabulary, tokenizer, length
):
    texts = [
        "a" * length,
        " " * length,
        "".join(random.Random(length).choices("etaoins", k=length)),
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


def test_decode_matches_reference_for_partial_utf8_sequences(vocabulary, tokenizer):
    rng = random.Random(1)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(12)]
        for _ in range(500)
    ]
    assert vocabulary.decode(pa.array(sequences)) == tokenizer.decode_batch(
        sequences, skip_special_tokens=False
    )
    assert vocabulary.decode(pa.array([None, [], [None, -1, 0]])) == ["", "", "!"]


def test_rejects_non_byte_level_vocabulary(vocabulary_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_byte_bpe(bpe.vocabulary_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, generate_text(0, 2_000) * 600),
    ]
    encoded = with_clashing_columns(documents(rows)).withColumn(
        "ids", bpe.encode("text", vocabulary)
    )
    decoded = encoded.select(bpe.decode("ids", vocabulary)).collect()
    assert sorted(text for (text,) in decoded) == sorted(text or "" for _, text in rows)
    assert (
        make_numbered_documents([])
        .select(bpe.decode(bpe.encode("text", vocabulary), vocabulary))
        .collect()
        == []
    )


def test_query_digests_match_reference(spark, small_data, tokenizer):
    actual = collect_by_id(queries.bpe_round_trip(spark, small_data))
    for doc in queries.read_documents(spark, small_data).collect():
        (ids,) = reference_token_ids(tokenizer, [doc.text])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc.text)
        ]
        assert tuple(actual.pop(doc.doc_id)) == (doc.doc_id, len(ids), *digests)
    assert not actual
