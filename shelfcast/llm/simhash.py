"""Near-duplicate detection with SimHash fingerprints and exact radius search over vantage-point trees.

Fingerprints are deduplicated first, so even a large group of exact duplicates adds no search cost. The
distinct fingerprints are assigned to overlapping shards, each shard emits edges for its own close pairs,
and connected components merges the edges across shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.text import as_bytes, map_texts
from shelfcast.llm.vantage_tree import ShardTree, find_pairs_within_radius
from shelfcast.operators.frames import broadcast_if_small
from shelfcast.workspace import checkpointed

_SAMPLES_PER_SHARD = 32
# This many ids take about 100 MB as a hash table.
_MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class SimHashParams:
    """Near-duplicate matching criteria and sharding settings. Sharding never affects the result.

    Shards are sized for two per core, within the given bounds. The partitioning tree is fitted
    to a sample of at most ``max_sample`` fingerprints.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    min_shard_size: int = 4096
    max_shard_size: int = 250_000
    max_sample: int = 1_000_000


def compute_fingerprint(text: bytes, params: SimHashParams) -> np.int64:
    """Compute the SimHash of ASCII-lowercased text: the bits set in over half of its shingles' XXH64 hashes.

    A text shorter than one shingle is treated as a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(params.shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(params.seed)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _fit_shard_tree(nodes_df: DataFrame, params: SimHashParams) -> ShardTree:
    n_nodes = nodes_df.count()
    n_cores = nodes_df.sparkSession.sparkContext.defaultParallelism
    shard_size = min(
        max(n_nodes // (2 * n_cores), params.min_shard_size), params.max_shard_size
    )
    sample_modulus = max(
        shard_size // _SAMPLES_PER_SHARD, -(-n_nodes // params.max_sample), 1
    )
    sample_df = nodes_df.filter(
        F.pmod(F.xxhash64("fingerprint"), sample_modulus) == 0
    ).limit(params.max_sample)
    return ShardTree.fit(
        np.sort(_fingerprints_as_uint64(sample_df.toArrow())),
        _SAMPLES_PER_SHARD,
        params.max_distance,
    )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find roots of the given nodes, applying path compression in place."""
    while not np.array_equal(ancestors := parent[nodes], parent[ancestors]):
        parent[nodes] = parent[ancestors]
    return ancestors


def _link_shard(shard: pa.Table, radius: int) -> pa.Table:
    """Link each non-root node directly to the smallest node in its connected component within the shard."""
    shard = shard.sort_by("node")
    indices = np.arange(shard.num_rows)
    parent = indices.copy()
    for left, right in find_pairs_within_radius(_fingerprints_as_uint64(shard), radius):
        while len(left):
            left, right = np.sort(_find_roots(parent, np.stack([left, right])), axis=0)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parent, right, left)
    nodes = shard["node"].to_numpy()
    roots = _find_roots(parent, indices)
    return pa.table(
        {"node": nodes[roots != indices], "peer": nodes[roots[roots != indices]]}
    )


def link_fingerprints(
    nodes_df: DataFrame, params: SimHashParams = SimHashParams()
) -> DataFrame:
    """Return (``node``, ``peer``) edges with the same connected components as all pairs within ``max_distance``.

    ``nodes_df`` has one row per ``fingerprint``, identified by an integer ``node``, and is read three times.
    """
    broadcast_tree = nodes_df.sparkSession.sparkContext.broadcast(
        vars(_fit_shard_tree(nodes_df, params))
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, shard_ids in ShardTree(**broadcast_tree.value).deal(
                _fingerprints_as_uint64(batch)
            ):
                yield batch.take(row_indices).append_column(
                    "shard", pa.array(shard_ids)
                )

    sharded_df = nodes_df.select("node", "fingerprint").mapInArrow(
        assign_shards, "node bigint, fingerprint bigint, shard bigint"
    )
    shards = sharded_df.groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _link_shard(shard, params.max_distance),
        "node bigint, peer bigint",
    )


def near_duplicate_groups(
    docs: DataFrame, params: SimHashParams = SimHashParams()
) -> DataFrame:
    """Return ``doc_id``, its signed ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved; rows
    that share an id must be exact duplicates. Rows with a null id cannot be identified and are dropped. Other
    columns are ignored, and empty input returns no rows.
    """

    def compute_batch_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text, params) for text in as_bytes(texts)], pa.int64()
        )

    columns = F.col("doc_id").cast("bigint"), map_texts(
        lambda: compute_batch_fingerprints, "bigint"
    ).alias("fingerprint")
    fingerprints_df = checkpointed(
        docs.filter(F.col("doc_id").isNotNull()).select(*columns)
    )
    nodes_df = checkpointed(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components_df = nodes_df.join(
        connected_components(link_fingerprints(nodes_df, params)), "node", "left"
    )
    groups_df = components_df.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return fingerprints_df.join(groups_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, params: SimHashParams = SimHashParams()
) -> DataFrame:
    """Keep one row, with all its columns, for the document with the smallest id in each near-duplicate group.

    Only dropped or duplicated ids are joined to the documents, so the joins shuffle no text if those can be broadcast.
    """
    grouped_by_id = near_duplicate_groups(docs, params).groupBy(
        F.col("doc_id").alias("id")
    )
    id_status_df = grouped_by_id.agg(
        F.count("*").alias("n_rows"),
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
    )
    affected_ids_df = checkpointed(id_status_df.filter("n_rows > 1 OR NOT stays"))

    def filter_by_ids(ids_df: DataFrame, how: str) -> DataFrame:
        lookup_df = broadcast_if_small(ids_df.select("id"), _MAX_BROADCAST_IDS)
        return docs.filter(F.isnotnull("doc_id")).join(
            lookup_df, docs["doc_id"] == lookup_df["id"], how
        )

    unique_df = filter_by_ids(affected_ids_df, "left_anti")
    duplicate_ids_df = affected_ids_df.filter("stays")
    return (
        unique_df
        if duplicate_ids_df.isEmpty()
        else unique_df.union(
            filter_by_ids(duplicate_ids_df, "left_semi").dropDuplicates(["doc_id"])
        )
    )
