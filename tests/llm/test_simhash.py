import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from skyledger.llm import queries
from skyledger.llm.pigeonring import Ring, find_hamming_edges
from skyledger.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    run_duckdb_query,
    generate_text,
    table,
    make_documents_df,
    values,
    with_conflicting_columns,
)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(s), seed=42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_reference_for_edge_cases_and_long_texts(spark):
    long_text = generate_text(random.Random(0), 90_000)
    texts = [None, "", " \t\n", "One", "one TWO", "a b c d", "É\xa0é\x0bx\x1cy z"]
    texts += ["x" * 300_000, long_text]
    fingerprints = values(make_documents_df(spark, texts), compute_fingerprint("text"))
    assert [value % 2**64 for value in fingerprints] == [
        compute_reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 6])
def test_pairs_within_distance_limit_share_key_and_pass_chain_checks(limit):
    ring, rng = Ring(limit), random.Random(limit)
    masks = [ring.key_masks(start) for start in range(ring.size)]
    checks = ring.later_checks()
    sampled_bits = (rng.sample(range(64), limit) for _ in range(20_000))
    for bits in combinations(range(64), limit) if limit <= 3 else sampled_bits:
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            any(not diff_mask & mask for mask in masks[start])
            and all(
                hamming_distance(diff_mask & int(chain[start]), 0) <= max_distance
                for chain, max_distance in checks
            )
            for start in range(ring.size)
        )


@pytest.mark.parametrize("bucket_size", [1024, 48])
def test_hamming_edges_yield_same_components_as_brute_force(spark, bucket_size):
    rng, fingerprints = random.Random(3), set()
    for cluster_size, max_flips in [(400, 4), (60, 6), (1, 0)]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            bits = rng.sample(range(64), rng.randint(0, max_flips))
            fingerprints.add((centre ^ sum(1 << bit for bit in bits)) - 2**63)
    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = find_hamming_edges(fingerprints_df, 3, bucket_size).collect()
    close_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 3
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )
    assert len(edges) < len(close_pairs) / 3


def test_report_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.01"
    fingerprints = {
        doc_id: compute_reference_simhash(text)
        for doc_id, text, *_ in run_duckdb_query(data_dir, "FROM documents")
    }
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = find_connected_components(fingerprints, close_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.near_duplicates(spark, str(data_dir)).collect()) == expected


def test_deduplication_keeps_one_row_per_group(spark, without_broadcast):
    a, b, c = (generate_text(random.Random(seed), 4000) for seed in range(3))
    rows = [
        (5, a),
        (2, a + " more"),
        (None, a),
        (3, b),
        (3, b),
        (None, c),
        (8, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(table(spark, "doc_id long, text string", rows))
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    expected = [(5, 2), (2, 2), (None, 2), (3, 3), (3, 3), (None, None), (8, 7), (7, 7)]
    assert sorted(map(tuple, groups), key=str) == sorted(expected, key=str)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == [
        rows[n] for n in (1, 3, 7, 5)
    ]


def test_empty_table_returns_no_rows(spark):
    assert not drop_near_duplicates(make_documents_df(spark, [])).collect()
