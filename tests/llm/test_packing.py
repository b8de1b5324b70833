import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rateflow.llm import queries
from rateflow.llm.packing import (
    ID_TYPE,
    chunk_documents,
    pack_chunks,
    compute_packing_layout,
    build_padded_sequences,
    compute_chunk_lengths,
)
from tests.llm.corpora import (
    documents,
    make_numbered_documents,
    generate_text,
    with_clashing_columns,
)


def collect_sequences(chunks, capacity):
    """Return the chunk lengths per sequence, asserting that chunks are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset == sum(sequences[chunk.sequence_id]) <= capacity - chunk.length
        )
        sequences[chunk.sequence_id].append(chunk.length)
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


@given(st.integers(1, 5_000), st.integers(1, 1_024), st.integers(0, 64))
def test_chunk_lengths_sum_to_token_count_with_bounded_padding(
    token_count, capacity, slack
):
    lengths = compute_chunk_lengths(token_count, capacity, slack)
    assert sum(lengths) == token_count
    assert sum(capacity // (capacity // length) - length for length in lengths) <= slack


def test_each_size_class_packs_fixed_chunk_count_per_sequence(spark):
    lengths = [70] * 3 + [45] * 5 + [30] * 7 + [10] * 21
    chunks_df = spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        ["doc_id", "start", "length"],
    )
    sequences = collect_sequences(pack_chunks(chunks_df, capacity=100).collect(), 100)
    assert sequences == [[70]] * 3 + [[45] * 2] * 2 + [[30] * 3] * 2 + [
        [10] * 10
    ] * 2 + [[45, 30, 10]]


def test_chunk_exceeding_capacity_raises(spark):
    with pytest.raises(Exception, match="from 1 to 8 tokens"):
        pack_chunks(
            spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), capacity=8
        )


def test_packs_each_token_of_edge_case_rows_exactly_once(vocabulary, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 40)),
        (3, generate_text(1, 40)),
        (None, generate_text(2, 9)),
        (4, generate_text(3, 30_000)),
    ]
    packed_df = pack_chunks(
        chunk_documents(
            with_clashing_columns(documents(rows)), vocabulary, capacity=64
        ),
        capacity=64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in build_padded_sequences(packed_df, 64, 7).collect()
    }
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }

    chunks = packed_df.collect()
    position_counts = Counter()
    for chunk in chunks:
        token_ids = sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
        assert (
            token_ids.tolist()
            == expected[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        position_counts.update(
            (chunk.doc_id, chunk.start + position) for position in range(chunk.length)
        )
    assert position_counts == Counter(
        (doc_id, position)
        for doc_id, _ in rows
        for position in range(len(expected[doc_id]))
    )
    for sequence_id, lengths in enumerate(collect_sequences(chunks, 64)):
        assert sequences[sequence_id][sum(lengths) :].tolist() == [7] * (
            64 - sum(lengths)
        )


def test_empty_input_returns_no_chunks(vocabulary):
    assert (
        compute_packing_layout(make_numbered_documents([]), vocabulary).collect() == []
    )


def test_query_covers_all_tokens_with_low_padding_overhead(
    spark, small_data, tokenizer
):
    chunks = queries.harmonic_packing(spark, small_data).collect()
    for doc in queries.read_documents(spark, small_data).collect():
        token_ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], ID_TYPE
        )
        start = 0
        for chunk in sorted(chunk for chunk in chunks if chunk.doc_id == doc.doc_id):
            assert (chunk.start, chunk.doc_tokens) == (start, len(token_ids))
            assert chunk.ids_crc32 == zlib.crc32(
                token_ids[start : start + chunk.length]
            )
            start += chunk.length
        assert start == len(token_ids)
    assert sum(chunk.length for chunk in chunks) > 0.98 * 1_024 * len(
        collect_sequences(chunks, 1_024)
    )
