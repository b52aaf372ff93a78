import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from bindledger.llm.queries import simhash_groups
from bindledger.llm.simhash import (
    SimHashConfig,
    candidate_tile_pairs,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    reference_connected_components,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_clusters(fingerprints, radius=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def test_sample_documents_match_brute_force(spark, sample_data):
    docs = spark.read.parquet(f"{sample_data}/sf0.01/documents.parquet").collect()
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    clusters = reference_clusters(fingerprints)
    assert len(set(clusters.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", clusters[doc_id])
        for doc_id in fingerprints
    ]
    assert to_multiset(simhash_groups(spark, f"{sample_data}/sf0.01")) == to_multiset(
        expected
    )


def test_edge_case_and_very_long_texts_match_brute_force(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "a tie of votes", prose(Random(1), 70_000)], -3)
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    actual = find_near_duplicates(
        with_conflicting_columns(frame(spark, texts.items()))
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == reference_clusters(
        fingerprints
    )


@pytest.mark.parametrize(
    ("segments", "radius", "bundle_size"),
    [
        (1, 3, 4),
        (2, 5, 4),
        (4, 3, 4),
        (8, 2, 4),
        (4, 0, 4),
        (1, 3, 500),
        (3, 3, 500),
        (9, 3, 500),
    ],
)
def test_tile_pruning_preserves_connected_components(
    spark, segments, radius, bundle_size
):
    rng, fingerprints = Random(segments), [0, 2**64 - 1, 2**63, 2**16 - 1]
    fingerprints += [rng.getrandbits(64) for _ in range(10)]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    nodes = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}
    config = SimHashConfig(
        radius=radius, segments=segments, tile_size=4, bundle_size=bundle_size
    )
    edges = link_fingerprints(frame(spark, zip(nodes), "node long"), config)
    assert reference_connected_components(nodes, edges.collect()) == reference_clusters(
        {node: node for node in nodes}, radius
    )
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(edges))


@pytest.mark.parametrize("other_count", [2, 3, 4, 5])
def test_single_fingerprint_tiles_cover_all_pairs_within_radius(other_count):
    bits = [1 << bit for bit in (0, 1, 2, 7, 15, 16, 31, 32, 62, 63)]
    left, right = (
        [sum(set_bits) for set_bits in combinations(bits, popcount)]
        for popcount in (2, other_count)
    )
    tile_pairs = candidate_tile_pairs(
        np.array(left, np.uint64),
        np.array(right, np.uint64),
        1,
        SimHashConfig(tile_size=1),
    )
    candidate_pairs = {
        (left_tile.item(), right_tile.item()) for left_tile, right_tile in tile_pairs
    }
    assert candidate_pairs >= {
        (a, b) for a in left for b in right if (a ^ b).bit_count() <= 3
    }


def test_candidate_pair_fraction_decreases_with_corpus_size():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 640_000, np.uint64)

    def get_candidate_fraction(corpus):
        left, right = (
            corpus[np.bitwise_count(corpus) == popcount] for popcount in (31, 33)
        )
        num_candidates = sum(
            len(left_tile) * len(right_tile)
            for left_tile, right_tile in candidate_tile_pairs(
                left, right, 1, SimHashConfig()
            )
        )
        return num_candidates / (len(left) * len(right))

    assert (
        get_candidate_fraction(fingerprints)
        < get_candidate_fraction(fingerprints[:40_000]) / 4
    )


def test_dense_cluster_yields_only_spanning_tree_edges(spark):
    nodes = [(1 << a | 1 << b,) for a, b in combinations(range(16), 2)]
    assert link_fingerprints(frame(spark, nodes, "node long")).count() == len(nodes) - 1


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_deduplication_keeps_one_doc_id_per_cluster(spark, max_broadcast_ids):
    long_text = prose(Random(2), 3000)
    other_text = prose(Random(3), 50)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, " "),
    ]
    deduped = drop_near_duplicates(
        with_conflicting_columns(frame(spark, rows)),
        max_broadcast_ids=max_broadcast_ids,
    )
    assert to_multiset(deduped) == to_multiset(
        with_conflicting_columns(frame(spark, [rows[1], *rows[3:6]]))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(frame(spark, [])).collect()
        == drop_near_duplicates(frame(spark, [])).collect()
        == []
    )
