"""Anchor selection by winnowing, and the join that detects repeated anchor occurrences.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum-hash n-gram of ``anchor_words`` words
in each window of ``min_words`` words, so identical windows select the same anchor. A seed is an occurrence
of an anchor plus its flanks: the remaining words of the windows that selected that occurrence.

There is roughly one seed per seven words. Seeds are packed into binary blocks by bucket before the
shuffle, which is much cheaper than shuffling one row per seed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.text import (
    HASH_MULTIPLIER,
    Words,
    rolling_hashes,
    iter_chunk_slices,
    run_start_mask,
    to_struct_array,
)

# Seed roles assigned by the join. ``FIRST`` is the earliest occurrence of an anchor that recurs with different flanks.
# Later occurrences are ``WHOLE`` if they match an earlier seed including both flanks, and ``PARTIAL`` otherwise.
_UNCONTESTED, FIRST, PARTIAL, WHOLE = range(4)
SEEDS_SCHEMA = "array<struct<start int, position int, end int>>"

_POSITION_FIELDS = ("start", "position", "end")
_SEED_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("span", "u8"),
        ("doc_id", "i8"),
        *((n, "i4") for n in _POSITION_FIELDS),
        ("role", "i1"),
    ]
)
_TEXT_BYTES_PER_BUCKET = 16 << 20


@dataclass(frozen=True)
class RepeatParams:
    """Repeat detection settings. ``min_words`` is the minimum repeat length; the rest only affect performance."""

    min_words: int = 20
    anchor_words: int = 8
    text_bytes_per_task: int = 64 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError(
                "An anchor needs at least one word and at most as many as the shortest repeat."
            )

    @property
    def flank_words(self) -> int:
        """The number of words in a window outside its anchor."""
        return self.min_words - self.anchor_words


def _sliding_window_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window, doubling the covered width on each pass."""
    indices = np.arange(len(values), dtype=np.int32)
    width = 1
    while step := min(width, window_size - width):
        indices = indices[:-step] + (values[step:] < values[:-step]) * (
            indices[step:] - indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        width = width + step
    return indices


def _span_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent polynomial hash for each word span."""
    bases = HASH_MULTIPLIER, np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
    powers, inverse_powers = (
        np.cumprod(np.broadcast_to(base, len(hashes))) for base in bases
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]


def _winnow(docs: pa.RecordBatch, params: RepeatParams) -> np.ndarray:
    """Extract seeds from a chunk of documents by winnowing."""
    words = Words.of(docs["text"])
    hashes = words.hashes()
    window_starts = words.window_starts(params.min_words)
    ngram_hashes = rolling_hashes(hashes, params.anchor_words)
    anchor_positions = _sliding_window_argmin(ngram_hashes, params.flank_words + 1)[
        window_starts
    ]
    is_new = run_start_mask(anchor_positions)
    start = window_starts[is_new]
    position = anchor_positions[is_new]
    end = window_starts[np.roll(is_new, -1)] + params.min_words

    seeds = np.zeros(len(position), _SEED_DTYPE)
    doc_indices = words.owner[position]
    seeds["anchor"], seeds["span"] = ngram_hashes[position], _span_hashes(
        hashes, start, end
    )
    seeds["doc_id"] = docs["doc_id"].to_numpy()[doc_indices]
    for name, chunk_offsets in zip(_POSITION_FIELDS, (start, position, end)):
        seeds[name] = chunk_offsets - words.starts[doc_indices]
    return seeds


def _assign_seed_roles(seeds: np.ndarray) -> np.ndarray:
    """Assign roles by comparing seeds. Roles only increase, so this can also run as a partial aggregation."""
    seeds = seeds.take(
        np.lexsort([seeds["position"], seeds["doc_id"], seeds["anchor"]])
    )
    is_first = run_start_mask(seeds["anchor"])
    group_ids = np.cumsum(is_first) - 1
    has_span_mismatch = (seeds["span"] != seeds["span"][is_first][group_ids]) | (
        seeds["role"] == FIRST
    )
    roles = np.full(len(seeds), WHOLE)
    roles[np.unique(seeds["span"], return_index=True)[1]] = PARTIAL
    roles[is_first] = np.where(
        np.bincount(group_ids, has_span_mismatch) > 0, FIRST, _UNCONTESTED
    )
    seeds["role"] = np.maximum(seeds["role"], roles)
    # Deduplicate seeds from duplicate input rows so a document is not flagged as a repeat of itself.
    return seeds.compress(
        is_first | run_start_mask(seeds["doc_id"]) | run_start_mask(seeds["position"])
    )


def _partition_seeds(seeds: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Bucket a batch's first seed per anchor by anchor and the rest by ``doc_id``, to avoid hot-key skew."""
    bucket = (
        np.where(
            seeds["role"] <= FIRST, seeds["anchor"], seeds["doc_id"].astype(np.uint64)
        )
        * HASH_MULTIPLIER
    )
    bucket = (bucket >> np.uint64(32)).astype(np.int64) % n_buckets
    order = np.argsort(bucket)
    bucket_starts = np.flatnonzero(run_start_mask(bucket[order]))
    blocks = [
        block.tobytes() for block in np.split(seeds.take(order), bucket_starts)[1:]
    ]
    return pa.record_batch(
        {"bucket": bucket[order[bucket_starts]], "block": pa.array(blocks, pa.binary())}
    )


def _resolve_bucket_roles(blocks: pa.Table) -> pa.Table:
    seeds = _assign_seed_roles(
        np.frombuffer(b"".join(blocks["block"].to_pylist()), _SEED_DTYPE)
    )
    seeds = seeds.compress(seeds["role"] != _UNCONTESTED)
    seeds = seeds.take(np.lexsort([seeds["doc_id"], seeds["role"]]))
    group_starts = np.flatnonzero(
        run_start_mask(seeds["doc_id"]) | run_start_mask(seeds["role"])
    )
    seed_lists = pa.ListArray.from_arrays(
        np.append(group_starts, len(seeds)),
        to_struct_array(**{name: seeds[name] for name in _POSITION_FIELDS}),
    )
    return pa.table(
        {
            "doc_id": seeds["doc_id"][group_starts],
            "role": seeds["role"][group_starts],
            "seeds": seed_lists,
        }
    )


def find_shared_seeds(docs: DataFrame, n_bytes: int, params: RepeatParams) -> DataFrame:
    """Return ``doc_id``, ``role`` and a ``seeds`` array for shared anchors. A document may have multiple rows.

    A seed's anchor begins at word ``position``, and its flanks extend from ``start`` to ``end`` (exclusive).
    ``n_bytes`` is the total text size, used to choose the number of buckets.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_bytes // _TEXT_BYTES_PER_BUCKET, 8 * n_partitions)

    def build_seed_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = np.concatenate(
                [
                    _winnow(batch[chunk], params)
                    for chunk in iter_chunk_slices(batch["text"])
                ]
            )
            yield _partition_seeds(_assign_seed_roles(seeds), n_buckets)

    buckets = docs.mapInArrow(build_seed_blocks, "bucket bigint, block binary").groupBy(
        "bucket"
    )
    return buckets.applyInArrow(
        _resolve_bucket_roles, f"doc_id bigint, role tinyint, seeds {SEEDS_SCHEMA}"
    )
