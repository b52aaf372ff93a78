"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from bindledger.operators.relational import join_lookup
from bindledger.session import apply_defaults
from bindledger.sources.workspace import stage

# Approximate number of members sampled per full tile when estimating bucket sizes.
_SAMPLED_PER_TILE = 32


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full Parquet table ``name`` from ``data_dir``."""
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def bounded_sample(
    df: DataFrame, id_col: str, limit: int, seed: int, where: str = "true"
) -> list[Row]:
    """Collect a deterministic sample of at most ``limit`` rows, selected by a hash of their id."""
    id_hash = F.xxhash64(id_col, F.lit(seed))
    # Downsample first so that each task does not send its own ``limit`` rows.
    sampled_df = df.where(
        F.pmod(id_hash, F.lit(max(1, df.count() // (2 * limit)))) == 0
    )
    return sampled_df.where(where).orderBy(id_hash, F.xxhash64(*df.columns)).take(limit)


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``values``, with rows ordered by ``order_by``.

    The rows are range-partitioned and materialised so that task retries cannot change the partition
    boundaries. Each partition is summed independently. Only the totals, one row per shuffle
    partition, are moved to a single partition and broadcast back as offsets.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "slice", F.spark_partition_id()
    )
    partitioned_df = stage(partitioned_df, "slices")

    def sum_preceding(value: Column, window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))

    totals = partitioned_df.groupBy("slice").agg(
        *(F.sum(col).alias(name) for name, col in values.items())
    )
    offsets = F.struct(
        *(
            sum_preceding(F.col(name), Window.orderBy("slice")).alias(name)
            for name in values
        )
    )
    partition_window = Window.partitionBy("slice").orderBy(*order_by)
    return (
        partitioned_df.withColumns(
            {name: sum_preceding(col, partition_window) for name, col in values.items()}
        )
        .join(F.broadcast(totals.select("slice", offsets.alias("carried"))), "slice")
        .withColumns({name: F.col(name) + F.col("carried")[name] for name in values})
        .drop("slice", "carried")
    )


def broadcast_if_small(df: DataFrame, max_rows: int, label: str) -> DataFrame:
    """Materialise the narrow side of a join, adding a broadcast hint if it has at most ``max_rows`` rows."""
    df = stage(df, label)
    return F.broadcast(df) if df.count() <= max_rows else df


def with_stored_order(
    df: DataFrame, output_col: str, max_broadcast_files: int = 500_000
) -> DataFrame:
    """Add a 0-based row number in the write order of a Parquet directory, which a scan does not preserve.

    The row number is null for any other source. Up to ``max_broadcast_files`` files, only one row per
    file is shuffled; beyond that the data rows are shuffled too, with the same result.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn(output_col, F.lit(None).cast("long"))
    indexed_df = df.select(
        F.struct("*").alias("row"), metadata["file_path"], metadata["row_index"]
    )
    indexed_df = indexed_df.toDF("row", "file", "place")
    row_counts = indexed_df.groupBy("file").agg((F.max("place") + 1).alias("rows"))
    # Part file numbers can exceed their zero padding, so sort by path length first.
    offsets = with_prefix_sums(
        row_counts, [F.length("file"), "file"], start=F.col("rows")
    ).drop("rows")
    indexed_df = indexed_df.join(
        broadcast_if_small(offsets, max_broadcast_files, "file-starts"), "file"
    )
    numbered_row = (
        F.col("row").withField(output_col, F.col("start") + F.col("place")).alias("row")
    )
    return indexed_df.select(numbered_row).select("row.*")


def assign_tiles(
    entries: DataFrame, tile_size: int, max_broadcast_buckets: int = 500_000
) -> DataFrame:
    """Add a ``tile`` index and the bucket's tile count, ``tiles``, to each (bucket, member) row.

    Each bucket is hash-partitioned into enough tiles to keep each at roughly ``tile_size`` members or
    fewer. Members must be distinct within a bucket. Bucket sizes are estimated from a sample, which
    only affects how the work is divided. The rows themselves are not shuffled unless more than
    ``max_broadcast_buckets`` buckets need multiple tiles.
    """
    stride = max(1, tile_size // _SAMPLED_PER_TILE)
    sampled_df = entries.where(
        F.pmod(F.xxhash64(F.lit(stride), "member"), F.lit(stride)) == 0
    )
    tile_counts = sampled_df.groupBy("bucket").agg(
        F.ceil(F.count("*") * stride / tile_size).alias("tiles")
    )
    large_buckets = broadcast_if_small(
        tile_counts.where("tiles > 1"), max_broadcast_buckets, "large-buckets"
    )
    tiled_df = join_lookup(entries, large_buckets, ["bucket"]).fillna({"tiles": 1})
    return tiled_df.withColumn("tile", F.pmod(F.xxhash64("member"), "tiles"))


def collect_tiles(tiled_df: DataFrame) -> DataFrame:
    """Aggregate :func:`assign_tiles` output into (bucket, tile, tiles, members), with members sorted."""
    members = F.sort_array(F.collect_list("member")).alias("members")
    return tiled_df.groupBy("bucket", "tile", "tiles").agg(members)


def split_into_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Group (bucket, member) rows into tiles of up to roughly ``tile_size`` members, one row per tile."""
    return collect_tiles(assign_tiles(entries, tile_size))
