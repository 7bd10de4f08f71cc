"""Resample sources to target mixture weights using Poisson replication.

Each document's copy count follows a Poisson distribution whose mean is its source's sampling rate.
The count is derived from a document hash, so sampling is stateless, needs no per-source sort, and is
deterministic across task retries. Large copy counts are split into ranges and distributed across tasks.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import run_start_mask
from shelfcast.operators.frames import broadcast_if_small
from shelfcast.workspace import checkpointed

_UNIFORM_BITS = 53
# Approximate maximum number of copies per range, and the fan-out per pass when splitting larger ranges.
_RUN_COPIES, _FAN_OUT = 16, 1024


def compute_mixing_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` of the mixture, and sampling ``rate`` for each ``source``.

    Size is the text length in bytes plus one per document, and the mixture is ``epochs`` times the corpus size.
    Shares are proportional to ``weights``, where missing sources default to 0. If ``weights`` is None, they are
    proportional to ``size ** exponent``, which downweights large sources. Null is treated as its own source.
    """
    if min([epochs, *(weights or {}).values()]) < 0:
        raise ValueError("Weights and epochs cannot be negative.")
    weight = F.pow("size", exponent) if weights is None else F.lit(0.0)
    if weights:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        )
        weight = F.coalesce(*weight_cases, weight)
    size = F.sum(F.zeroifnull(F.octet_length("text")) + 1)
    source_stats = checkpointed(
        docs.groupBy("source").agg(size.alias("size")).withColumn("weight", weight)
    )
    total_size, total_weight = source_stats.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_size or 0) / F.col("size")
    return source_stats.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _poisson_tail_radius(mean: float) -> float:
    """Return the distance from the mean beyond which Poisson tail probabilities are numerically negligible."""
    return 10 * np.sqrt(mean) + 20


def poisson_quantiles(mean: float, probabilities: np.ndarray) -> np.ndarray:
    """Return the smallest count at which the Poisson CDF exceeds each probability.

    The PMF is computed in log space around the mean, because ``exp(-mean)`` underflows to 0 for ``mean >= 746``.
    """
    if not mean > 0:
        return np.zeros(len(probabilities), np.int64)
    counts = np.arange(
        max(int(mean - _poisson_tail_radius(mean)), 0),
        int(mean + _poisson_tail_radius(mean)),
    )
    log_weights = np.cumsum(np.log(mean / np.maximum(counts, 1)))
    cumulative_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return counts[
        np.searchsorted(
            cumulative_weights / cumulative_weights[-1], probabilities, side="right"
        )
    ]


def _sample_copy_count(rate: Column, doc_hash: Column) -> Column:
    """Map a 64-bit hash to a Poisson-distributed copy count using inverse transform sampling."""

    @F.arrow_udf("bigint")
    def inverse_cdf(rates: pa.Array, probabilities: pa.Array) -> pa.Array:
        rates = rates.fill_null(0).to_numpy()
        probabilities = probabilities.to_numpy()
        order = np.argsort(rates)
        counts = np.zeros(len(rates), np.int64)
        for group_indices in np.split(
            order, np.flatnonzero(run_start_mask(rates[order]))
        )[1:]:
            counts[group_indices] = poisson_quantiles(
                rates[group_indices[0]], probabilities[group_indices]
            )
        return pa.array(counts)

    return inverse_cdf(
        rate.cast("double"),
        F.shiftrightunsigned(doc_hash, 64 - _UNIFORM_BITS) / float(1 << _UNIFORM_BITS),
    )


def _split_and_repartition_ranges(
    runs: DataFrame, max_copies: float, length: int = _RUN_COPIES
) -> DataFrame:
    """Split ``[first, end)`` copy ranges into chunks of at most ``length`` and repartition them across tasks."""
    if length * _FAN_OUT < max_copies:
        runs = _split_and_repartition_ranges(runs, max_copies, length * _FAN_OUT)
    starts = F.when(
        F.col("end") > 0, F.sequence("first", F.col("end") - 1, F.lit(length))
    )
    chunks = runs.withColumn("first", F.explode(starts)).withColumn(
        "end", F.least("end", F.col("first") + length)
    )
    # Set an explicit partition count to prevent AQE coalescing: ranges are far smaller than their exploded copies.
    return chunks.repartition(
        int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "draw", "first"
    )


def plan_copy_ranges(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return each ``row`` with its hash (``draw``) and ``[first, end)`` copy ranges, each expanded by one task."""
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    hashed_docs = docs.select(
        F.struct("*").alias("row"), F.xxhash64(F.lit(seed), doc_key).alias("draw")
    )
    bounds = F.lit(0).cast("bigint").alias("first"), _sample_copy_count(
        F.col("rate"), F.col("draw")
    ).alias("end")

    def build_unsplit_ranges(rate_filter: Column) -> DataFrame:
        lookup = broadcast_if_small(rates.filter(rate_filter).select("source", "rate"))
        return hashed_docs.join(
            lookup, F.col("row.source").eqNullSafe(F.col("source"))
        ).select("row", "draw", *bounds)

    ranges = build_unsplit_ranges(F.col("rate") <= _RUN_COPIES)
    max_rate = float(rates.agg(F.max("rate")).first()[0] or 0)
    if max_rate > _RUN_COPIES:
        ranges = ranges.union(
            _split_and_repartition_ranges(
                build_unsplit_ranges(F.col("rate") > _RUN_COPIES),
                max_rate + _poisson_tail_radius(max_rate),
            )
        )
    return ranges


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row by its source's ``rate`` on average, and shuffle all copies across the cluster.

    Adds a zero-based ``copy`` index and a ``shuffle_key``, replacing any input columns with those names. Each
    partition is sorted by ``shuffle_key``, which can also serve as a global sort key. Sources without a rate are
    dropped, and an empty table produces no rows. Rows with a null ``doc_id`` are sampled by their text hash.
    Duplicate rows are replicated identically, so their copies tie on ``shuffle_key`` and end up adjacent;
    deduplicate first to avoid this.
    """
    copy_indices = F.when(F.col("end") > 0, F.sequence("first", F.col("end") - 1))
    copies = plan_copy_ranges(docs, rates, seed).select(
        "row", "draw", F.explode(copy_indices).alias("copy")
    )
    shuffle_key = F.expr(
        "xxhash64(draw, int(copy % 2147483648), nullif(copy div 2147483648, 0))"
    )
    row = (
        F.col("row")
        .withField("copy", F.col("copy"))
        .withField("shuffle_key", shuffle_key)
    )
    keyed_copies = copies.select(row.alias("row")).select("row.*")
    return keyed_copies.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
