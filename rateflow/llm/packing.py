"""Harmonic packing of documents into training sequences (Lee and Lee, "A simple on-line bin-packing algorithm").

A chunk longer than 1/(k+1) of a sequence and no longer than 1/k is in size class k, and any k such chunks fit in one
sequence. A chunk's rank within its size class therefore determines its sequence, so workers need no coordination.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateflow.llm.arrays import binary_array, sizes_to_offsets
from rateflow.llm.bpe import ByteBpe
from rateflow.llm.ranking import seeded_fraction, with_rank
from rateflow.llm.texts import text_slices, sanitize_text
from rateflow.operators.windows import cumulative_frame
from rateflow.session import register_pickle_by_value
from rateflow.storage.scratch import materialize

register_pickle_by_value(__name__)

SEQUENCE_CAPACITY = 1024
ID_TYPE = np.dtype("<u4")

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def compute_chunk_lengths(n_tokens: int, capacity: int, slack: int) -> list[int]:
    """Return the chunk lengths that split ``n_tokens`` into full sequences and a remainder.

    A remainder that would leave more than ``slack`` tokens of its slot unused is split again, at the slot size of
    the next size class.
    """
    n_full, remainder = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full
    while remainder:
        size_class = capacity // remainder
        lengths.append(
            remainder
            if capacity // size_class - remainder <= slack
            else capacity // (size_class + 1)
        )
        remainder -= lengths[-1]
    return lengths


def chunk_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = SEQUENCE_CAPACITY,
    slack: int = 16,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split it into chunks using `compute_chunk_lengths`.

    A larger ``slack`` gives fewer splits but more padding. Each chunk has a ``doc_id``, ``start``, ``length``, its
    document's token count ``doc_tokens``, and its token ``ids`` as little-endian 32-bit integers. A null or empty text
    encodes to just ``eos_id``. Every row is chunked, including duplicates and rows with a null ``doc_id``. Other
    columns are ignored, and empty input produces empty output.
    """

    def chunk_texts(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        encoded = tokenizer.encode(texts)
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], eos_id
        ).astype(ID_TYPE)
        doc_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        lengths = pa.array(
            [
                compute_chunk_lengths(count, capacity, slack)
                for count in doc_tokens.tolist()
            ],
            pa.list_(pa.int64()),
        )
        doc_indices = lengths.value_parent_indices().to_numpy()
        offsets = sizes_to_offsets(lengths.values.to_numpy())
        columns = {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - sizes_to_offsets(doc_tokens)[doc_indices],
            "length": lengths.values,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": binary_array(offsets * ID_TYPE.itemsize, ids).cast(pa.binary()),
        }
        return pa.record_batch(columns)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield chunk_texts(batch["doc_id"][row_slice], batch["text"][row_slice])

    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY, seed: int = 0
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence. Both are zero-based with no gaps.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns are preserved,
    but any existing ``sequence_id`` or ``offset`` is overwritten. ``seed`` determines the packing order, and identical
    chunks get consecutive slots.
    """
    length = F.col("length")
    length_error = F.raise_error(
        F.lit(f"A piece must hold from 1 to {capacity} tokens")
    )
    size_class = F.when(
        length.between(1, capacity), F.floor(capacity / length)
    ).otherwise(length_error)
    classified = materialize(
        chunks.select(F.struct("*").alias("piece"), size_class.alias("per_sequence"))
    )
    # Safe to collect: there are at most 2 * sqrt(capacity) size classes.
    first_ids, leftover_ids = _allocate_sequence_ids(
        dict(classified.groupBy("per_sequence").count().collect()), capacity
    )

    key_columns = ["piece.doc_id", "piece.start", "piece.length"]
    ranked = with_rank(
        classified,
        F.col("per_sequence"),
        seeded_fraction(seed, *key_columns),
        key_columns,
    )
    bin_index = F.expr("rank div per_sequence")
    is_full = bin_index < F.expr("group_size div per_sequence")
    sequence_id = F.when(
        is_full, _lookup_by_size_class(first_ids) + bin_index
    ).otherwise(_lookup_by_size_class(leftover_ids))
    # Materialize so that a task retry cannot swap tied chunks after some have already been consumed downstream.
    assigned = materialize(
        ranked.select("piece", "per_sequence", "rank", sequence_id.alias("sequence_id"))
    )

    end_offset = F.sum("piece.length").over(
        cumulative_frame(
            Window.partitionBy("sequence_id").orderBy("per_sequence", "rank")
        )
    )
    chunk = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        assigned.withColumn("offset", end_offset - F.col("piece.length"))
        .select(chunk.alias("piece"))
        .select("piece.*")
    )


def compute_packing_layout(
    docs: DataFrame, tokenizer: ByteBpe, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's token ids with a checksum to avoid shuffling them."""
    chunks = chunk_documents(docs, tokenizer, capacity)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens"), capacity
    )


def pack_documents(
    docs: DataFrame, tokenizer: ByteBpe, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return the `compute_packing_layout` result with each chunk's ``ids``, ready for `build_padded_sequences`."""
    # Materialize the token ids and join them back after packing, so they are shuffled once and never sorted.
    extra_columns = {
        "ids_crc32": F.crc32("ids"),
        "piece_id": F.monotonically_increasing_id(),
    }
    chunks = materialize(
        chunk_documents(docs, tokenizer, capacity).withColumns(extra_columns)
    )
    layout = pack_chunks(
        chunks.select(
            "piece_id", "doc_id", "start", "length", "ids_crc32", "doc_tokens"
        ),
        capacity,
    )
    return (
        layout.hint("shuffle_hash")
        .join(chunks.select("piece_id", "ids"), "piece_id")
        .drop("piece_id")
    )


def build_padded_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed chunks, returning each sequence's chunk ``lengths`` and padded ``ids``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    sequences = packed.groupBy("sequence_id").agg(chunks)
    return sequences.select(
        "sequence_id", F.col("pieces.length").alias("lengths"), padded.alias("ids")
    )


def _allocate_sequence_ids(
    chunk_counts: dict[int, int], capacity: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each size class's first sequence id and the id of the shared sequence holding its leftover chunks."""
    size_classes = sorted(chunk_counts)
    *first_ids, n_full = sizes_to_offsets(
        [chunk_counts[k] // k for k in size_classes]
    ).tolist()
    leftover_tokens = {k: chunk_counts[k] % k * (capacity // k) for k in size_classes}
    leftover_ids = {}
    remaining_capacity = [capacity] * len(size_classes)
    for k in sorted(size_classes, key=leftover_tokens.get, reverse=True):
        bin_index = next(
            bin_index
            for bin_index, free in enumerate(remaining_capacity)
            if free >= leftover_tokens[k]
        )
        remaining_capacity[bin_index] -= leftover_tokens[k]
        leftover_ids[k] = n_full + bin_index
    return dict(zip(size_classes, first_ids)), leftover_ids


def _lookup_by_size_class(mapping: dict[int, int]) -> Column:
    keys, values = (
        F.lit(list(elements)).cast("array<bigint>")
        for elements in (mapping, mapping.values())
    )
    return F.map_from_arrays(keys, values)[F.col("per_sequence")]
