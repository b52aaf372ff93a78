"""SimHash near-duplicate detection using an exact, tiled Hamming distance search.

Flipping one bit changes the popcount by one, so two fingerprints whose popcounts differ by more
than the radius cannot match. The L1 distance between per-segment popcounts is a tighter lower
bound that prunes far more candidates. It is applied at two levels:

1. Spark groups distinct fingerprints into bundles by the popcounts of a few segments, and joins only
   the bundle pairs whose lower bound is within the radius.
2. Each task recursively halves segments to split two bundles into small tiles, prunes tile pairs
   outside the radius, and compares the rest exhaustively with XOR and popcount.

No matches are missed. Tile size stays constant and the segment count grows logarithmically with
the corpus size n, so the cost per fingerprint is O(log(n) ** radius).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bindledger.llm.frames import broadcast_if_small, split_into_tiles
from bindledger.llm.groups import spanning_edges, with_component_ids
from bindledger.llm.workers import to_numpy_arrays, prepare_workers, to_utf8_bytes
from bindledger.operators.relational import join_lookup
from bindledger.session import get_shuffle_partitions
from bindledger.sources.workspace import stage

# A bucket id encodes the per-segment popcounts as digits in this base.
_BASE = 128
# Maximum number of these digits that fit in a long.
_MAX_BUCKET_SEGMENTS = 9
_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for SimHash fingerprinting and matching.

    The last three settings only affect performance. Fingerprints are bucketed by the popcounts of ``segments``
    segments, shuffled in bundles of up to about ``bundle_size``, and compared in tiles of about ``tile_size``.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    segments: int | None = None
    tile_size: int = 256
    bundle_size: int = 65_536

    def __post_init__(self) -> None:
        if self.segments is not None and not 1 <= self.segments <= _MAX_BUCKET_SEGMENTS:
            raise ValueError(f"segments must be 1 to {_MAX_BUCKET_SEGMENTS}")
        if (
            not 0 <= self.radius < 64
            or min(self.shingle_words, self.tile_size, self.bundle_size) < 1
        ):
            raise ValueError(
                "radius must be 0 to 63, and shingle_words and the sizes positive"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the SimHash as a signed long, setting each bit that is set in over half the shingle hashes."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, start, None) for start in range(width)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


@cache
def _segment_masks(segments: int) -> tuple[int, ...]:
    """Return one bitmask per segment. Adding a segment splits the first mask and moves its halves to the end."""
    if segments == 1:
        return (2**64 - 1,)
    widest, *others = _segment_masks(segments - 1)
    low = widest & widest >> widest.bit_count() // 2
    return *others, low, widest ^ low


@dataclass
class _Tile:
    """Distinct unsigned fingerprints with matching popcounts in all ``segments``."""

    members: np.ndarray
    segments: int

    @cached_property
    def parts(self) -> list[tuple[int, int, _Tile]]:
        """The subtiles from halving the widest segment, as (low popcount, high popcount, subtile)."""
        *_, low_mask, high_mask = _segment_masks(self.segments + 1)
        total = (int(self.members[0]) & (low_mask | high_mask)).bit_count()
        popcounts = np.bitwise_count(self.members & np.uint64(low_mask))
        return [
            (
                popcount,
                total - popcount,
                _Tile(self.members[popcounts == popcount], self.segments + 1),
            )
            for popcount in np.flatnonzero(np.bincount(popcounts)).tolist()
        ]


def candidate_tile_pairs(
    left_bundle: np.ndarray,
    right_bundle: np.ndarray,
    segments: int,
    config: SimHashConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split two bundles into tiles and yield the pairs whose popcount lower bound is within the radius."""

    def split_and_prune(
        left: _Tile, right: _Tile, lower_bound: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(left.members) * len(right.members) <= config.tile_size**2:
            yield left.members, right.members
            return
        for (low, high, left_child), (right_low, right_high, right_child) in product(
            left.parts, right.parts
        ):
            # Tighten the bound: differences of opposite sign cancelled out before the segment was split.
            low, high = low - right_low, high - right_high
            child_bound = lower_bound + abs(low) + abs(high) - abs(low + high)
            if child_bound <= config.radius:
                yield from split_and_prune(left_child, right_child, child_bound)

    left, right = (
        _Tile(bundle.view(np.uint64), segments)
        for bundle in (left_bundle, right_bundle)
    )
    a, b = int(left.members[0]), int(right.members[0])
    lower_bound = sum(
        abs((a & mask).bit_count() - (b & mask).bit_count())
        for mask in _segment_masks(segments)
    )
    return split_and_prune(left, right, lower_bound)


def _choose_segment_count(n_fingerprints: int, bundle_size: int) -> int:
    """Return the minimum segment count at which a random fingerprint's bucket is expected to fit in one bundle."""
    for segments in range(1, _MAX_BUCKET_SEGMENTS):
        widths = map(int.bit_count, _segment_masks(segments))
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if n_fingerprints * collision_prob <= bundle_size:
            return segments
    return _MAX_BUCKET_SEGMENTS


def _bucket(fingerprint: Column, segments: int) -> Column:
    signed_masks = np.array(_segment_masks(segments), np.uint64).view(np.int64).tolist()
    popcounts = (
        F.bit_count(fingerprint.bitwiseAND(mask)).cast("long") for mask in signed_masks
    )
    return sum(popcount * _BASE**i for i, popcount in enumerate(popcounts))


def _bucket_offsets(segments: int, radius: int) -> list[int]:
    """Return the id offsets between buckets whose popcounts are within L1 distance ``radius``."""
    if not segments:
        return [0]
    return [
        delta + _BASE * rest
        for delta in range(-radius, radius + 1)
        for rest in _bucket_offsets(segments - 1, radius - abs(delta))
    ]


def _bundle_pairs(bundles: DataFrame, segments: int, radius: int) -> DataFrame:
    """Return each unordered bundle pair whose popcount lower bound is within ``radius``, as (members, others)."""
    offsets = sorted(
        {offset for offset in _bucket_offsets(segments, radius) if offset >= 0}
    )
    right_bundles = bundles.selectExpr(
        "bucket AS other_bucket", "tile AS other_tile", "members AS others"
    )
    pair_keys = (
        bundles.select("bucket", "tile", F.explode(F.lit(offsets)).alias("step"))
        .selectExpr("bucket", "tile", "bucket + step AS other_bucket")
        .join(right_bundles.drop("others"), "other_bucket")
        .where("bucket < other_bucket OR tile <= other_tile")
    )
    pairs = pair_keys.join(bundles, ["bucket", "tile"]).join(
        right_bundles, ["other_bucket", "other_tile"]
    )
    return pairs.select("members", "others")


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (a, b) that span the near-duplicate components of the distinct longs in column ``node``."""
    spark = fingerprints.sparkSession
    n_fingerprints = fingerprints.count()
    prepare_workers(spark)
    bundle_size = min(
        config.bundle_size,
        max(config.tile_size, n_fingerprints // get_shuffle_partitions(spark)),
    )
    segments = config.segments or _choose_segment_count(n_fingerprints, bundle_size)

    def find_edges(
        left_bundle: np.ndarray, right_bundle: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for left, right in candidate_tile_pairs(
            left_bundle, right_bundle, segments, config
        ):
            distance = np.bitwise_count(left[:, None] ^ right)
            # Exclude self-matches: subtracting 1 wraps a distance of 0 around to 255.
            matches = np.flatnonzero(distance - np.uint8(1) < config.radius)
            if len(matches):
                yield spanning_edges(
                    left[matches // len(right)], right[matches % len(right)]
                )

    def compare_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                to_numpy_arrays(batch["members"]), to_numpy_arrays(batch["others"])
            )
            if edge_lists := [
                edge_list for pair in pairs for edge_list in find_edges(*pair)
            ]:
                edges = spanning_edges(*np.hstack(edge_lists).view(np.int64))
                yield pa.record_batch(list(edges), names=["a", "b"])

    node = F.col("node")
    bucketed = fingerprints.select(
        _bucket(node, segments).alias("bucket"), node.alias("member")
    )
    bundles = stage(split_into_tiles(bucketed, bundle_size), "fingerprint-bundles")
    return _bundle_pairs(bundles, segments, config.radius).mapInArrow(
        compare_bundles, "a long, b long"
    )


def find_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. ``fingerprint`` is a long, and
    ``component_id`` is the minimum id in the document's connected component.

    Text is never truncated. A text shorter than one shingle is treated as a single shingle. Null or
    blank text has fingerprint 0 and is matched normally. Duplicate rows are preserved. A null id is
    never the component id of a group with a non-null id. Other columns are ignored, and empty input
    produces empty output.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(map(config.fingerprint, texts.to_pylist()), pa.int64())

    fingerprints = docs.select(
        F.col(id_col).alias("doc_id"),
        fingerprint(to_utf8_bytes(text_col)).alias("node"),
    )
    fingerprints = stage(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy("node").agg(F.min("doc_id").alias("least_id"))
    components = with_component_ids(nodes, link_fingerprints(nodes, config))
    return join_lookup(fingerprints, components, ["node"]).selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_ids: int = 2_000_000,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows with the same id, including null, count as one document and are all kept if that id is any
    group's component id. Text is only shuffled if more than ``max_broadcast_ids`` documents are dropped.
    See :func:`find_near_duplicates` for other edge cases.
    """
    keep_flags = (
        find_near_duplicates(docs, config, id_col, text_col)
        .groupBy(F.col("doc_id").alias("dropped_id"))
        .agg(F.expr("bool_or(doc_id <=> component_id) AS leads"))
    )
    dropped_ids = broadcast_if_small(
        keep_flags.where("NOT leads").drop("leads"), max_broadcast_ids, "near-copies"
    )
    return docs.join(
        dropped_ids, docs[id_col].eqNullSafe(dropped_ids["dropped_id"]), "left_anti"
    )
