"""Near-duplicate detection for embeddings, using iterative quantisation and multi-index hashing.

1. Identical vectors are deduplicated, and their counts are added back at the end.
2. Iterative quantisation (ITQ; Gong and Lazebnik, 2011) learns rotations that binarise the centred
   vectors into balanced bits with low quantisation error. The bits are concatenated into one binary
   code. All directions are weighted equally, since near-duplicates may differ along any of them.
3. The code is split into substrings, each the key of one hash table (Norouzi, Punjani and Fleet, 2012).
   Key length grows with the number of vectors to keep random collisions rare, and the number of
   tables is chosen to meet the target recall.
4. Buckets are split into tiles. Only members with a neighbour within the Hamming radius become
   candidates and are joined to their vectors. They stay in blocks and are never exploded into pairs.
5. Each block is reranked by exact cosine similarity. A pair is counted only in the first table where
   it collides, and each block returns link counts and a spanning forest.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    assign_tiles,
    collect_tiles,
)
from bindledger.llm.groups import spanning_edges, with_component_ids
from bindledger.llm.workers import to_numpy_arrays, prepare_workers
from bindledger.operators.relational import join_lookup
from bindledger.sources.workspace import stage

# Bits of the code stored with each hash table entry, used to filter out random collisions.
_SIGNATURE_BITS = 63
# Cap on the centre's norm: centring balances the bits but widens the angle between near-duplicates.
_MAX_CENTRE = 0.7
# Learning a rotation takes cubic time, so larger spaces are split into subspaces of this many axes.
_AXES_PER_ROTATION = 128
# Maximum number of node ids to broadcast.
_MAX_BROADCAST_NODES = 2_000_000


@dataclass(frozen=True)
class Quantisation:
    """Index settings: the minimum cosine similarity ``threshold`` and the target ``recall`` at that value.

    The rotations are fitted in ``iterations`` steps on at most ``sample_size`` distinct vectors. All
    vectors are indexed. ``tile_size`` limits the work per block and does not affect results. A ``recall``
    of 1 runs an exact, quadratic-time search: all vectors share one bucket and all its tiles are compared.
    """

    threshold: float = 0.95
    recall: float = 0.99
    sample_size: int = 4096
    iterations: int = 20
    tile_size: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError(
                "threshold must be from 0.5 to 1, and recall above 0 and at most 1"
            )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when it is squared."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: Sequence[np.ndarray], dimension: int) -> np.ndarray:
    """Return L2-normalised rows of length ``dimension``, folding other lengths to fit (for encoding only)."""

    def fold_to_dimension(vector: np.ndarray) -> np.ndarray:
        return np.bincount(np.arange(len(vector)) % dimension, vector, dimension)

    resized = [
        vector if len(vector) == dimension else fold_to_dimension(vector)
        for vector in vectors
    ]
    matrix = _rescale(np.array(resized, np.float64).reshape(-1, dimension))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-300)


def learn_rotation(
    points: np.ndarray, iterations: int, rng: np.random.Generator
) -> np.ndarray:
    """Learn an ITQ rotation from a random start by alternately binarising the points and refitting."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def _random_subspaces(
    dimension: int, num_axes: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield random bases with ``num_axes`` axes in total, mutually orthogonal until they span the space."""
    for offset in range(0, num_axes, dimension):
        basis = np.linalg.qr(
            rng.standard_normal((dimension, min(dimension, num_axes - offset)))
        ).Q
        yield from np.array_split(
            basis, math.ceil(basis.shape[1] / _AXES_PER_ROTATION), axis=1
        )


@dataclass(frozen=True)
class VectorEncoder:
    """Encodes a vector as a signature and one key of ``key_bits`` bits per hash table."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls, sample: Sequence[np.ndarray], num_vectors: int, settings: Quantisation
    ) -> VectorEncoder:
        """Fit an encoder on ``sample``, sized for an index of ``num_vectors`` vectors."""
        [(dimension, _)] = Counter(map(len, sample)).most_common(1) or [(1, 0)]
        if settings.recall == 1:
            return cls(
                np.zeros(dimension),
                np.zeros((dimension, _SIGNATURE_BITS + 1)),
                key_bits=1,
                radius=0,
            )
        points = _to_unit_vectors(sample, dimension)
        # Drop near-duplicates so that one large cluster cannot dominate the centre and the leading axes.
        points_f32 = points.astype(np.float32)
        points = points[
            ~np.tril(points_f32 @ points_f32.T >= settings.threshold, -1).any(axis=1)
        ]
        centre = points.sum(axis=0) / (len(points) + dimension)
        centre *= _MAX_CENTRE / max(np.linalg.norm(centre), _MAX_CENTRE)
        points = points - centre

        # The probability that a bit differs between two vectors is their angle divided by pi.
        p_flip = (
            math.acos(max(0.0, 1 - (1 - settings.threshold) / (1 - centre @ centre)))
            / math.pi
        )
        key_bits = max(8, num_vectors.bit_length() + 1)
        num_tables = math.ceil(
            -math.log(1 - settings.recall) / (1 - p_flip) ** key_bits
        )
        radius = math.ceil(
            _SIGNATURE_BITS * p_flip
            + 4 * math.sqrt(_SIGNATURE_BITS * p_flip * (1 - p_flip))
        )

        num_bits = _SIGNATURE_BITS + num_tables * key_bits
        rng = np.random.default_rng(settings.seed)
        rotations = [
            basis @ learn_rotation(points @ basis, settings.iterations, rng)
            for basis in _random_subspaces(dimension, num_bits, rng)
        ]
        return cls(centre, np.hstack(rotations), key_bits, radius)

    def bits(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        """Return the binary code of each vector."""
        return (
            _to_unit_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.projection > 0

    def code(self, vector: Column) -> Column:
        """Encode a vector column as a struct of its ``signature`` and hash table ``keys``."""

        def pack_bits(bits: np.ndarray) -> np.ndarray:
            return bits @ (1 << np.arange(bits.shape[1]))

        @F.arrow_udf("signature long, keys array<long>")
        def encode(vectors: pa.Array) -> pa.Array:
            signature, key_codes = np.hsplit(
                self.bits(to_numpy_arrays(vectors)), [_SIGNATURE_BITS]
            )
            offsets = np.arange(len(key_codes) + 1, dtype=np.int32) * (
                key_codes.shape[1] // self.key_bits
            )
            keys = pa.ListArray.from_arrays(
                offsets, pack_bits(key_codes.reshape(-1, self.key_bits))
            )
            return pa.StructArray.from_arrays(
                [pack_bits(signature), keys], ["signature", "keys"]
            )

        return encode(vector)


def may_have_neighbour(
    bucket_ids: np.ndarray, signatures: np.ndarray, radius: int
) -> np.ndarray:
    """Return a mask of the entries with another signature within Hamming ``radius`` in their bucket.

    ``bucket_ids`` must be sorted ascending. The first and last buckets may extend beyond this batch,
    so all of their members are included.
    """
    mask = (bucket_ids == bucket_ids[:1]) | (bucket_ids == bucket_ids[-1:])
    a = b = np.flatnonzero(~mask)
    while len(a):
        same_bucket = bucket_ids[a] == bucket_ids[b + 1]
        a, b = a[same_bucket], b[same_bucket] + 1
        within_radius = np.bitwise_count(signatures[a] ^ signatures[b]) <= radius
        mask[a[within_radius]] = mask[b[within_radius]] = True
    return mask


def _drop_chance_collisions(tiled_df: DataFrame, radius: int) -> DataFrame:
    """Drop members of single-tile buckets that have no other signature within ``radius`` in the bucket.

    This removes nearly all rows, so the tables are shuffled once as flat rows and never aggregated in full.
    """
    bucket_cols = ["key", "table", "dimension"]

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = [
                np.diff(batch[name].to_numpy(), prepend=0) != 0
                for name in (*bucket_cols, "tile")
            ]
            bucket_ids = np.any(boundaries, axis=0).cumsum()
            is_candidate = may_have_neighbour(
                bucket_ids, batch["signature"].to_numpy(), radius
            )
            yield batch.filter(is_candidate | (batch["tiles"].to_numpy() > 1))

    flat_df = tiled_df.select("bucket.*", "member.*", "tile", "tiles")
    sorted_df = flat_df.repartition(*bucket_cols, "tile").sortWithinPartitions(
        *bucket_cols, "tile"
    )
    filtered_df = sorted_df.mapInArrow(filter_batches, flat_df.schema)
    member = F.struct("node", "signature").alias("member")
    return filtered_df.select(
        F.struct(bucket_cols).alias("bucket"), member, "tile", "tiles"
    )


def _candidate_blocks(encoded_df: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return blocks (table, lefts, rights) of nodes with a neighbour within ``radius`` in the same bucket.

    Each pair in a bucket belongs to one block. ``rights`` is empty when ``lefts`` is compared with itself.
    """
    entries = encoded_df.select(
        "node", "signature", "dimension", F.posexplode("keys").alias("table", "key")
    )
    entries = entries.selectExpr(
        "struct(table, key, dimension) AS bucket", "struct(node, signature) AS member"
    )
    tiles = collect_tiles(
        _drop_chance_collisions(assign_tiles(entries, tile_size), radius)
    )
    tiles = stage(tiles.where("tiles > 1 OR size(members) > 1"), "code-tiles")

    def candidates_sql(left_col: str, right_col: str) -> str:
        is_neighbour = f"one.node != other.node AND bit_count(one.signature ^ other.signature) <= {radius}"
        return f"filter({left_col}, one -> exists({right_col}, other -> {is_neighbour})).node"

    same_tile_blocks = tiles.selectExpr(
        "bucket.table",
        f"{candidates_sql('members', 'members')} AS lefts",
        "array() AS rights",
    )
    tile_pairs = tiles.where("tile > 0").selectExpr(
        "bucket", "members AS others", "explode(sequence(0, tile - 1)) AS tile"
    )
    cross_tile_blocks = (
        tiles.where("tiles > 1")
        .join(tile_pairs, ["bucket", "tile"])
        .hint("rebalance")
        .selectExpr(
            "bucket.table",
            candidates_sql("members", "others"),
            candidates_sql("others", "members"),
        )
    )
    # Near-duplicates collide in most tables, so deduplicate identical blocks and keep the first table.
    blocks = same_tile_blocks.union(cross_tile_blocks).where("size(lefts) > 0")
    return blocks.groupBy("lefts", "rights").agg(F.min("table").alias("table"))


def _with_vectors(
    blocks: DataFrame, encoded_df: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each staged block as (table, members), with each member's ``side``, code, copies and vector."""
    # A node is in one tile per table, so the first node of each side identifies a block.
    block_nodes = blocks.selectExpr(
        "struct(table, lefts[0], get(rights, 0)) AS block",
        "posexplode(array(lefts, rights)) AS (side, nodes)",
    ).selectExpr("block", "side", "explode(nodes) AS node")
    member = F.struct("side", "node", "copies", "signature", "keys", "vector")
    candidates = broadcast_if_small(
        block_nodes.select("node").distinct(), _MAX_BROADCAST_NODES, "candidates"
    )
    codes, vectors = (df.join(candidates, "node", "semi") for df in (encoded_df, nodes))
    enriched_df = block_nodes.join(codes.join(vectors, "node"), "node")
    enriched_df = enriched_df.groupBy("block").agg(
        F.collect_list(member).alias("members")
    )
    return enriched_df.select("block.table", "members")


def _find_close_pairs(
    vectors: Sequence[np.ndarray], sides: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a 2 x N index array of the block's pairs with cosine similarity of at least ``threshold``."""
    matrix = _rescale(np.array(vectors, np.float64))
    squared_norms = np.sum(matrix * matrix, axis=1)
    is_similar = (
        matrix @ matrix.T / np.sqrt(np.outer(squared_norms, squared_norms)) >= threshold
    )
    return np.argwhere(
        is_similar & (sides[:, None] < sides) if sides.any() else np.triu(is_similar, 1)
    ).T


def _rerank(blocks: DataFrame, threshold: float, radius: int) -> DataFrame:
    """Return (node, links, root) rows: each node's verified link count and component root within a block."""

    def rerank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            side, node, copies, signature = (
                members.field(i).to_numpy() for i in range(4)
            )
            keys = members.field("keys").flatten().to_numpy().reshape(len(members), -1)
            vectors = to_numpy_arrays(members.field("vector"))
            link_counts = np.zeros(len(members), np.int64)
            root = np.arange(len(members))
            end_offsets = np.cumsum(
                batch["members"].value_lengths().to_numpy()
            ).tolist()

            for table, start, end in zip(
                batch["table"].to_pylist(), [0, *end_offsets], end_offsets
            ):
                a, b = start + _find_close_pairs(
                    vectors[start:end], side[start:end], threshold
                )
                # Keep pairs within the Hamming radius that did not collide in an earlier table.
                is_new = np.bitwise_count(signature[a] ^ signature[b]) <= radius
                for earlier_keys in keys.T[:table]:
                    a, b = a[is_new], b[is_new]
                    is_new = earlier_keys[a] != earlier_keys[b]
                a, b = a[is_new], b[is_new]
                np.add.at(link_counts, a, copies[b])
                np.add.at(link_counts, b, copies[a])
                centres, leaves = spanning_edges(a, b)
                root[leaves] = centres

            linked = link_counts > 0
            yield pa.record_batch(
                [node[linked], link_counts[linked], node[root[linked]]],
                names=["node", "links", "root"],
            )

    return blocks.mapInArrow(rerank_batches, "node long, links long, root long")


def find_embedding_duplicates(
    embeddings: DataFrame,
    settings: Quantisation = Quantisation(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row of ``embeddings``.

    ``n_links`` counts the other rows found with a double-precision cosine similarity of at least
    ``threshold``; pairs below it are never linked. ``component_id`` is the minimum id in the connected
    component, and that row is ``kept``. Exact link counting is quadratic in time, but not in space, in
    the size of the largest group of distinct near-duplicates.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different lengths. Duplicate rows link to each other and are all returned. A null id is
    never the minimum of a component that has a non-null id. Other columns are ignored, and empty input
    returns an empty result.
    """
    prepare_workers(embeddings.sparkSession)
    df = embeddings.select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")
    )
    is_valid = "forall(vector, x -> abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
    # Identify each vector by two 64-bit hashes, so duplicates can be matched without shuffling it again.
    df = df.withColumn(
        "digest",
        F.expr(f"if({is_valid}, array(xxhash64(vector), xxhash64(1, vector)), NULL)"),
    )
    distinct_df = (
        df.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    # Ids may be null or duplicated, so give each distinct vector a surrogate key, staged to keep it stable.
    nodes = stage(
        distinct_df.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    sample = bounded_sample(
        nodes.select("digest", "vector"), "digest", settings.sample_size, settings.seed
    )
    encoder = VectorEncoder.fit(
        [np.array(row.vector) for row in sample], nodes.count(), settings
    )
    encoded_df = nodes.withColumn("code", encoder.code(F.col("vector")))
    encoded_df = stage(
        encoded_df.selectExpr("node", "size(vector) AS dimension", "code.*"), "codes"
    )

    blocks = stage(
        _candidate_blocks(encoded_df, encoder.radius, settings.tile_size), "blocks"
    )
    blocks = _with_vectors(blocks, encoded_df, nodes)
    matches = stage(_rerank(blocks, settings.threshold, encoder.radius), "links")
    edges = matches.where("node != root").selectExpr("root AS a", "node AS b")
    components = with_component_ids(nodes.drop("vector"), edges).join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    return (
        join_lookup(df.drop("vector"), components, ["digest"])
        .selectExpr(
            "vec_id",
            "nvl(copies - 1, 0) + nvl(links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )
