"""SimHash near-duplicate detection, using an inverted index on (position, byte) and a count filter.

Fingerprints within Hamming distance d match in at least 8 - d bytes. The index counts the matching bytes of each pair,
and the exact distance is computed only for pairs that reach that minimum.

A single index over the corpus has just 2,048 posting lists, so counting matches is quadratic. It is therefore
partitioned into cells of fingerprints that share certain bytes, chosen so that every near-duplicate pair shares a cell.
No pair is missed.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.llm.arrays import (
    bounded_slices,
    concatenate_ranges,
    sizes_to_offsets,
    union_components,
)
from rateflow.llm.texts import document_key, key_by_document, map_each_text
from rateflow.operators.graphs import connected_components
from rateflow.operators.joins import Lookup, lookup_join, estimate_row_bytes
from rateflow.session import register_pickle_by_value
from rateflow.storage.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Cells with more fingerprints are split on additional bytes. This rebalances tasks without affecting results.
MAX_CELL_SIZE = 2048

_FINGERPRINT_BYTES = 8
_SHINGLE_BATCH_SIZE = 1 << 16
_MATCH_COUNT_BATCH_SIZE = 1 << 20
_FINGERPRINT_BATCH_SIZE = 1 << 17


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a full text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A text shorter than
    ``shingle_words`` is a single shingle, and a null text or one without words gives 0.
    """

    def compute_simhash(value: str) -> int:
        words = value.encode().lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, start, None) for start in range(width)))
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        votes = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            votes += 2 * np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(
                axis=0, dtype=np.int32
            ) - len(batch)
        return int(np.packbits(votes > 0).view(np.int64)[0])

    return map_each_text(compute_simhash, "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, `fingerprint` and ``component_id``, the minimum ``doc_id`` in its component.

    Fingerprints within Hamming distance ``max_distance`` are connected, so all texts without words form one group.
    Rows that share a ``doc_id`` are each grouped by their own text. ``component_id`` is null only if every ``doc_id``
    in the group is null. Other columns are ignored, and empty input gives empty output.
    """
    grouped = _with_canonical_keys(docs, shingle_words, max_distance)
    component_id = F.coalesce("keeper", "document")["doc_id"]
    return grouped.select(
        "document.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, with its minimum ``doc_id``, even if rows repeat."""
    duplicates = _with_canonical_keys(docs, shingle_words, max_distance).filter(
        F.col("keeper").isNotNull()
    )
    key_counts = duplicates.groupBy(
        "document", (F.col("document") == F.col("keeper")).alias("is_keeper")
    ).count()
    duplicate_keys = key_counts.filter("NOT is_keeper OR count > 1").drop("count")
    duplicate_keys, size_bytes, num_repeated_canonical = materialize_with_metrics(
        duplicate_keys,
        F.sum(estimate_row_bytes(duplicate_keys)),
        F.count_if("is_keeper"),
    )
    flagged = lookup_join(
        key_by_document(docs), Lookup(duplicate_keys, size_bytes), ["document"], "left"
    )
    deduped = flagged.filter(F.col("is_keeper").isNull())
    if num_repeated_canonical:
        deduped = deduped.unionByName(
            flagged.filter("is_keeper").dropDuplicates(["document"])
        )
    return deduped.select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Build ``high``-to-``low`` edges between fingerprints, with the same components as the full near-duplicate graph.

    Fingerprints are deduplicated first. A cell larger than ``max_cell_size`` is split until only ``max_distance`` bytes
    can vary, so its size is bounded by the number of values those bytes can represent.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("The distance must be from 0 to 3 bits")
    child_masks = _cell_masks(max_distance)
    cell_key = F.struct(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bytes")
    )
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    members = distinct.withColumn(
        "mask", F.explode(_bigint_array(list(child_masks)))
    ).withColumn("cell", cell_key)

    oversized_cells = (
        members.groupBy("cell").count().filter(F.col("count") > max_cell_size)
    )
    child_mask_map = F.map_from_arrays(
        _bigint_array(list(child_masks)),
        F.array(*map(_bigint_array, child_masks.values())),
    )
    masks = F.when(F.col("count").isNull(), F.array("mask")).otherwise(
        child_mask_map[F.col("mask")]
    )
    members = lookup_join(members, oversized_cells, ["cell"], "left").select(
        "fingerprint", F.explode(masks).alias("mask")
    )
    cells = members.groupBy(cell_key.alias("cell")).agg(
        F.collect_set("fingerprint").alias("members")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(
                batch["members"].value_lengths().to_numpy(), _FINGERPRINT_BATCH_SIZE
            ):
                yield _find_edges_in_cells(
                    batch["mask"][chunk].to_numpy(),
                    batch["members"][chunk],
                    max_distance,
                )

    return (
        cells.filter(F.size("members") > 1)
        .select("cell.mask", "members")
        .mapInArrow(find_edges, "high long, low long")
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and its group's canonical key (``keeper``), which is null for singletons."""
    rows = materialize(
        docs.select(
            document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    components = connected_components(
        build_fingerprint_edges(rows, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = lookup_join(rows, components, ["fingerprint"], "left")
    grouped = joined.withColumn("component", F.coalesce("component", "fingerprint"))
    min_key = F.min(F.struct(F.col("document.doc_id").isNull(), "document"))["document"]
    canonical_keys = grouped.groupBy("component").agg(
        min_key.alias("keeper"), F.count("*").alias("size")
    )
    return lookup_join(
        grouped, canonical_keys.filter("size > 1").drop("size"), ["component"], "left"
    )


def _cell_masks(max_distance: int) -> dict[int, list[int]]:
    """Map each top-level cell's byte mask to the masks of the child cells it can be split into.

    With the bytes divided into ``max_distance`` + 2 groups, a near-duplicate pair matches in at least two whole groups.
    """

    def build_mask(positions: Sequence[int]) -> int:
        return int.from_bytes(
            bytes(255 * (index in positions) for index in range(_FINGERPRINT_BYTES)),
            "little",
            signed=True,
        )

    groups = np.array_split(np.arange(_FINGERPRINT_BYTES), max_distance + 2)
    child_masks = [
        build_mask(positions)
        for positions in combinations(
            range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance
        )
    ]
    parent_masks = [
        build_mask([*first, *second]) for first, second in combinations(groups, 2)
    ]
    return {
        parent: [child for child in child_masks if child & parent == parent]
        for parent in parent_masks
    }


def _bigint_array(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")


def _find_edges_in_cells(
    masks: np.ndarray, cells: pa.ListArray, max_distance: int
) -> pa.RecordBatch:
    """Find near-duplicate pairs within ``cells`` and return edges from matched values to their component's minimum."""
    members = cells.flatten().to_numpy()
    sizes = cells.value_lengths().to_numpy()
    cell_ids = np.repeat(np.arange(len(cells)), sizes)
    min_matches = _FINGERPRINT_BYTES - max_distance
    # Bytes fixed by the cell's mask count as matches without a lookup, but the last required match must use the index.
    is_fixed = masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) > 0
    is_known_match = is_fixed & (is_fixed.cumsum(axis=1) < min_matches)
    known_matches = is_known_match.sum(axis=1)[cell_ids]

    member_ids, positions = np.nonzero(~is_known_match[cell_ids])
    keys = (cell_ids[member_ids] * _FINGERPRINT_BYTES + positions) * 256 + members.view(
        np.uint8
    ).reshape(-1, _FINGERPRINT_BYTES)[member_ids, positions]
    postings = np.argsort(keys, kind="stable")
    hit_starts = np.argsort(postings) + 1
    hit_counts = np.searchsorted(keys[postings], keys, "right") - hit_starts

    values, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(values))
    entry_offsets = sizes_to_offsets(_FINGERPRINT_BYTES - known_matches)
    for batch in bounded_slices(
        np.add.reduceat(hit_counts, entry_offsets[:-1]), _MATCH_COUNT_BATCH_SIZE
    ):
        probes = slice(entry_offsets[batch.start], entry_offsets[batch.stop])
        matched_ids = member_ids[
            postings[concatenate_ranges(hit_starts[probes], hit_counts[probes])]
        ]
        pairs, match_counts = np.unique(
            np.repeat(member_ids[probes], hit_counts[probes]) * len(members)
            + matched_ids,
            return_counts=True,
        )
        left, right = np.divmod(pairs, len(members))
        is_candidate = match_counts + known_matches[left] >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        is_near_duplicate = (
            np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
            <= max_distance
        )
        roots = union_components(
            roots, node_ids[left[is_near_duplicate]], node_ids[right[is_near_duplicate]]
        )
    is_non_root = roots != np.arange(len(values))
    return pa.record_batch(
        {"high": values[is_non_root], "low": values[roots[is_non_root]]}
    )
