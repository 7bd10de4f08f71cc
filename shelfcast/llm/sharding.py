"""Uniform shuffling into exactly sized shards using Spark built-in functions; no Python runs on the executors.

Follows Gustedt, "Efficient Sampling of Random Permutations" (2008). Each partition is permuted locally,
a hypergeometric matrix sets how many of its rows go to each destination, and the rows are exchanged once
and permuted again. Large shards are split into several blocks, so no task holds an entire large shard.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.hypergeometric import sample_communication_matrix
from shelfcast.operators.frames import (
    ROW_BITS,
    broadcast_if_small,
    long_array,
    get_partition_sizes,
)
from shelfcast.sources.results import materialize_to_parquet
from shelfcast.sources.staging import staged
from shelfcast.workspace import checkpointed

# At four numbers per route, this many take about 100 MB as a hash table. Larger tables use a shuffle join.
_MAX_BROADCAST_ROUTES = 2_000_000


def split_evenly(total: int, n_parts: int) -> list[int]:
    """Split ``total`` into ``n_parts`` sizes that differ by at most one, largest first."""
    return [total // n_parts + (part < total % n_parts) for part in range(n_parts)]


@dataclass(frozen=True)
class _Blocks:
    """Block layout of all shards, in order: each block's row count and its starting slot within its shard."""

    per_shard: int
    sizes: list[int]
    first_slots: list[int]

    @classmethod
    def of(
        cls, partition_sizes: list[int], n_shards: int, max_block_rows: int
    ) -> "_Blocks":
        """Plan at least as many blocks as there are input partitions, so the exchange preserves parallelism."""
        n_rows = sum(partition_sizes)
        blocks_per_shard = -(
            -max(len(partition_sizes), -(-n_rows // max_block_rows)) // n_shards
        )
        sizes_by_shard = [
            split_evenly(size, blocks_per_shard)
            for size in split_evenly(n_rows, n_shards)
        ]
        first_slots = [
            slot
            for sizes in sizes_by_shard
            for slot in accumulate(sizes[:-1], initial=0)
        ]
        return cls(
            blocks_per_shard,
            [size for sizes in sizes_by_shard for size in sizes],
            first_slots,
        )


def _shuffle_within_partitions(docs: DataFrame, seed: int) -> DataFrame:
    """Permute each partition and return each ``row`` with a ``position`` encoding its partition and new index.

    The result is materialized so that the row counts and the exchange see the same partitions, even after retries.
    """
    indexed_df = docs.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("arrival")
    )
    permuted_df = indexed_df.sortWithinPartitions(
        F.xxhash64(F.lit(seed), F.lit("send"), "arrival")
    )
    return materialize_to_parquet(
        permuted_df.select("row", F.monotonically_increasing_id().alias("position")),
        "permuted",
    )


def _build_routing_table(matrix_df: DataFrame, bin_size: int) -> DataFrame:
    """Map each ``first`` to ``last`` position range to its ``block``, with a row per bin (``stretch``) it overlaps."""
    counts_df = matrix_df.withColumnRenamed("receiver", "block")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("sender").orderBy("block")
    )
    ranges_df = counts_df.withColumn(
        "last",
        F.shiftleft(F.col("sender").cast("bigint"), ROW_BITS) + cumulative_count - 1,
    )
    bins = F.expr(f"sequence(first div {bin_size}, last div {bin_size})")
    return ranges_df.selectExpr(
        "block", "last - count + 1 AS first", "last"
    ).withColumn("stretch", F.explode(bins))


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, max_block_rows: int = 250_000
) -> DataFrame:
    """Assign each row a random ``shard`` and a contiguous, zero-based ``slot`` within it, keeping all columns.

    Shard sizes differ by at most one row, and every permutation is equally likely. The same seed reproduces
    the order as long as the input partitioning is unchanged. Each output partition is one block:
    at most ``max_block_rows`` consecutive slots of one shard, in order.

    Assignment ignores column values, so nulls and empty or long texts get no special handling, and duplicate
    rows are assigned separately. Input columns named ``shard`` or ``slot`` are replaced. Empty input returns
    no rows, and with fewer rows than shards the last shards stay empty.
    """
    if min(n_shards, max_block_rows) < 1:
        raise ValueError(
            "There must be at least one shard, and room for a row in a block."
        )
    permuted_df = _shuffle_within_partitions(docs, seed)
    partition_sizes = get_partition_sizes(permuted_df, "position")
    blocks = _Blocks.of(partition_sizes, n_shards, max_block_rows)
    matrix_df = sample_communication_matrix(
        docs.sparkSession, partition_sizes, blocks.sizes, seed
    )

    # Size the range join bins to the average route length, so each row is compared with about two routes.
    bin_size = max(
        sum(partition_sizes) // (len(partition_sizes) * len(blocks.sizes)), 1
    )
    routes_df = broadcast_if_small(
        checkpointed(_build_routing_table(matrix_df, bin_size)), _MAX_BROADCAST_ROUTES
    )
    join_condition = F.expr(
        f"position div {bin_size} = stretch AND position BETWEEN first AND last"
    )
    shuffled_df = permuted_df.join(routes_df, join_condition).repartitionById(
        len(blocks.sizes), "block"
    )

    block_window = Window.partitionBy("block").orderBy(
        F.xxhash64(F.lit(seed), F.lit("receive"), "position"), "position"
    )
    slot = (
        F.get(long_array(blocks.first_slots), "block")
        + F.row_number().over(block_window)
        - 1
    )
    row = (
        F.col("row")
        .withField("shard", F.expr(f"int(block div {blocks.per_shard})"))
        .withField("slot", F.col("slot"))
    )
    return shuffled_df.withColumn("slot", slot).select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Overwrite ``path`` with a ``shard=<n>`` directory per shard, whose Parquet file names sort in slot order."""
    sharded_df = shuffle_into_shards(docs, n_shards, seed)
    with staged(docs.sparkSession, path) as staging_path:
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_path)
