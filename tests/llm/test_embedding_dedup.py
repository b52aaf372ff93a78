import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bindledger.llm.embedding_dedup import (
    VectorEncoder,
    Quantisation,
    find_embedding_duplicates,
    learn_rotation,
    may_have_neighbour,
)
from bindledger.llm.queries import embedding_groups
from tests.llm.support import (
    frame,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import to_multiset

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate a random vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], i == component_ids[i])
        for i in range(len(vectors))
    ]


def test_sample_embeddings_with_injected_duplicate_chains_match_brute_force(
    spark, sample_data, tmp_path
):
    rows = (
        spark.read.parquet(f"{sample_data}/sf0.01/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    chain = [l2_normalize(np.array([row.embedding for row in rows]))]
    rng = np.random.default_rng(0)
    for _ in range(4):
        chain.append(make_vectors_at_cosine(chain[-1][:20], 0.985, rng))
    vectors = np.vstack(chain[::2])
    frame(spark, enumerate(vectors), EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = brute_force_dedup(vectors)
    assert sum(n_links for _, n_links, *_ in expected) >= 80
    assert to_multiset(embedding_groups(spark, str(tmp_path))) == to_multiset(expected)


@pytest.mark.parametrize(
    ("dimension", "offset", "decay"), [(64, 0.0, 0.0), (300, 0.15, 0.3)]
)
def test_high_recall_and_no_false_positives_near_threshold(
    spark, dimension, offset, decay
):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(
        rng.normal(size=(1000, dimension)) / np.arange(1, dimension + 1) ** decay
        + offset
    )
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:700], 0.950001, rng),
            make_vectors_at_cosine(base_vectors[700:], 0.949999, rng),
        ]
    )
    actual = dict(
        find_embedding_duplicates(frame(spark, enumerate(vectors), EMBEDDINGS_SCHEMA))
        .select("vec_id", "n_links")
        .collect()
    )
    expected = {vec_id: n_links for vec_id, n_links, *_ in brute_force_dedup(vectors)}
    assert all(actual[vec_id] <= n_links for vec_id, n_links in expected.items())
    assert sum(actual.values()) >= 0.95 * sum(expected.values())


def test_finds_high_dimensional_duplicates_with_low_rank_noise(spark):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.normal(size=(2000, 768)))
    noise = rng.normal(size=(2000, 8)) @ rng.normal(size=(8, 768))
    orthogonal = l2_normalize(
        noise - base_vectors * np.sum(noise * base_vectors, axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [base_vectors, 0.952 * base_vectors + np.sqrt(1 - 0.952**2) * orthogonal]
    )
    actual = find_embedding_duplicates(
        frame(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
    )
    assert actual.where(
        "n_links = 1 AND component_id = vec_id % 2000"
    ).count() >= 0.99 * len(vectors)


def test_exact_mode_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    base_vectors = l2_normalize(rng.normal(size=(400, 150)))
    perturbed = make_vectors_at_cosine(
        base_vectors[:300], 0.950001, rng
    ), make_vectors_at_cosine(base_vectors[300:], 0.949999, rng)
    vectors = np.vstack([base_vectors, *perturbed, base_vectors[:5]])
    df = frame(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
    actual = find_embedding_duplicates(df, Quantisation(recall=1, tile_size=100))
    assert to_multiset(actual) == to_multiset(brute_force_dedup(vectors))


def test_skewed_cluster_has_exact_counts_across_tiles(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(200, 32)))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 120, axis=0), 0.998, rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            np.repeat(cluster[:2], 30, axis=0),
            3 * base_vectors[5:6],
        ]
    )
    actual = find_embedding_duplicates(
        frame(spark, enumerate(vectors), EMBEDDINGS_SCHEMA), Quantisation(tile_size=16)
    )
    assert to_multiset(actual) == to_multiset(brute_force_dedup(vectors))


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 255)), max_size=30).map(sorted)
)
def test_prefilter_drops_only_entries_with_no_possible_neighbour(entries):
    buckets, signatures = np.array(entries, np.int64).reshape(-1, 2).T
    expected = [
        bucket in (entries[0][0], entries[-1][0])
        or sum(
            bucket == other_bucket and (signature ^ other_signature).bit_count() <= 2
            for other_bucket, other_signature in entries
        )
        > 1
        for bucket, signature in entries
    ]
    assert may_have_neighbour(buckets, signatures, 2).tolist() == expected


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2000, 16)) * np.linspace(0.2, 2, 16)
    initial, fitted = (
        points @ learn_rotation(points, steps, np.random.default_rng(0))
        for steps in (0, 30)
    )
    assert (
        np.square(np.sign(fitted) - fitted).sum()
        < np.square(np.sign(initial) - initial).sum()
    )
    assert np.linalg.norm(fitted, axis=1) == pytest.approx(
        np.linalg.norm(points, axis=1)
    )
    shifted = list(points + 0.7)
    assert (
        np.abs(
            VectorEncoder.fit(shifted, 2000, Quantisation()).bits(shifted).mean(axis=0)
            - 0.5
        ).max()
        < 0.1
    )


def test_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_rows = list(
        enumerate([None, [], [0, 0, -0.0], [1, None, 2], [1, nan, 2], [1, -inf, 2]] * 2)
    )
    duplicate_rows = [
        (20, [1, 2, 3]),
        (20, [1, 2, 3]),
        (None, [1e300, 2e300, 3e300]),
        (21, [1e-300, 2e-300, 3.1e-300]),
    ]
    mixed_dim_rows = [
        (30, [1, 2, 3, 0]),
        (31, [2, 4, 6, 0.1]),
        (32, [1.0] * 5000),
        (33, [-1, -2, -3]),
    ]
    actual = find_embedding_duplicates(
        with_conflicting_columns(
            frame(
                spark, invalid_rows + duplicate_rows + mixed_dim_rows, EMBEDDINGS_SCHEMA
            )
        )
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows + mixed_dim_rows[2:]
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicate_rows] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_empty_input(spark):
    assert (
        find_embedding_duplicates(frame(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )
