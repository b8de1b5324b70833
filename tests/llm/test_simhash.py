import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from rateflow.llm import queries
from rateflow.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from rateflow.operators.joins import MAX_BROADCAST_BYTES_CONF
from tests.llm.corpora import (
    collect_by_id,
    documents,
    reference_connected_components,
    make_numbered_documents,
    generate_text,
    with_clashing_columns,
)


def slow_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_clusters(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_fingerprints_match_reference():
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "a b c d",
        "É\xa0é\x1cx\vy\fz w",
        "a a a a a b",
        generate_text(1, 70_000),
    ]
    actual = collect_by_id(
        make_numbered_documents(texts).select("doc_id", fingerprint("text"))
    )
    assert [actual[doc_id][1] % 2**64 for doc_id in range(len(texts))] == list(
        map(slow_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(0, 99), (1, 2), (2, 2), (2, 20), (2, 9_999), (3, 20)]
)
def test_index_components_equal_brute_force_hamming_clusters(
    spark, distance, cell_size
):
    rng, fingerprints = random.Random(distance), []
    for cluster_size in [600, *[4] * 150]:
        centre = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 3])))
            for _ in range(cluster_size)
        )
        fingerprints += [(centre ^ mask) - 2**63 for mask in (0, 0, *flip_masks)]
    edges = build_fingerprint_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"),
        distance,
        cell_size,
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_simhash_clusters(dict(zip(fingerprints, fingerprints)), distance)


def test_groups_large_near_duplicate_cluster_without_broadcast_joins(configure):
    configure(MAX_BROADCAST_BYTES_CONF, 0)
    texts = [
        (
            generate_text(0, 900) + " " + generate_text(seed, seed % 3)
            if seed < 200
            else generate_text(seed, 30)
        )
        for seed in range(300)
    ]
    actual = {
        doc_id: row.component_id
        for doc_id, row in collect_by_id(
            find_near_duplicate_groups(make_numbered_documents(texts))
        ).items()
    }
    assert actual == reference_simhash_clusters(
        dict(enumerate(map(slow_fingerprint, texts))), 2
    )
    assert Counter(actual.values())[0] > 100


def test_keeps_one_row_per_group_for_edge_case_rows():
    text_a, text_b, text_c = (generate_text(seed, 60) for seed in range(3))
    rows = [
        (1, None),
        (2, ""),
        (3, text_a),
        (3, text_a),
        (4, text_a.upper()),
        (None, text_a),
        (4, text_b),
        (None, text_c),
    ]
    docs_df = with_clashing_columns(documents(rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(1, None), (3, text_a), (4, text_b), (None, text_c)]
    )
    groups = Counter(
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs_df).collect()
    )
    assert groups == Counter(
        [(1, 1), (2, 1), (3, 3), (3, 3), (4, 3), (None, 3), (4, 4), (None, None)]
    )


def test_empty_input_returns_no_rows():
    assert drop_near_duplicates(make_numbered_documents([])).collect() == []


def test_query_equals_brute_force(spark, medium_data):
    docs = queries.read_documents(spark, medium_data).collect()
    fingerprints = {doc.doc_id: slow_fingerprint(doc.text) for doc in docs}
    groups = reference_simhash_clusters(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert sorted(queries.simhash_groups(spark, medium_data).collect()) == expected
