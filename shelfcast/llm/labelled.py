"""Build a size-bounded sample of labelled texts for classifier training."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import (
    HASH_MULTIPLIER,
    Words,
    as_bytes,
    rolling_hashes,
    map_texts,
    run_start_mask,
    sanitize_text,
)
from shelfcast.operators.frames import latest_per_key
from shelfcast.sources.results import materialize_to_parquet

_EXAMPLE_COLUMNS = ["doc_id", "label"]
_SHINGLE_WORDS = 5
# MinHash signature length, and the number of signature values a text must share to be downweighted.
_SKETCH_SHINGLES, _SHARED_SHINGLES = 24, 17


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature. The full text also counts as a shingle, so every text has at least one."""
    words = Words.of(texts)
    starts = words.window_starts(_SHINGLE_WORDS)
    text_offsets = np.searchsorted(words.owner[starts], np.arange(len(texts)))
    text_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes(texts)), np.uint64)
    hashes = np.insert(
        rolling_hashes(words.hashes(), _SHINGLE_WORDS)[starts],
        text_offsets,
        text_hashes,
    )
    min_hashes = []
    for _ in range(_SKETCH_SHINGLES):
        hashes = (hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER
        min_hashes.append(
            np.minimum.reduceat(hashes, text_offsets + np.arange(len(texts)))
        )
    return pa.array(
        list(np.column_stack(min_hashes).astype(np.int32)), pa.list_(pa.int32())
    )


def _near_duplicate_weights(examples: pa.Table) -> np.ndarray:
    """Weight each example by the inverse count of same-label examples that share most of its MinHash signature."""
    signatures = (
        pc.list_flatten(examples["sketch"]).to_numpy().reshape(-1, _SKETCH_SHINGLES)
    )
    bucket_keys = 2 * signatures.T.astype(np.int64) + examples["label"].to_numpy()
    bucket_sizes = [
        buckets.counts[buckets.inverse_indices]
        for buckets in map(np.unique_all, bucket_keys)
    ]
    return 1 / np.sort(bucket_sizes, axis=0)[-_SHARED_SHINGLES]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents and return ``text``, ``label`` and ``weight`` per distinct text.

    ``labels`` has ``doc_id`` and ``label``; labels other than 0 and 1 are ignored. Documents are sampled by a
    hash of their ID, and ``order`` is a sort key, so a model does not depend on the physical row layout.
    Near-duplicates are kept with a combined weight of about 1, so that heavily duplicated text does not bias training.
    The sample is materialized in the shared directory, so rereading it does not rescan the corpus.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("int"))
        .dropna()
        .distinct()
    )
    # Without this prefilter, every task would send a full-size sample to the single task that applies the limit.
    candidates = valid_labels.filter(
        F.pmod(F.xxhash64("doc_id"), max(valid_labels.count() // (2 * max_examples), 1))
        == 0
    )
    sampled_labels = candidates.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(
        max_examples
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    hash_columns = {
        "order": F.xxhash64("text", "label"),
        "sketch": map_texts(lambda: _minhash_signatures, "array<int>"),
    }
    examples = materialize_to_parquet(
        latest_per_key(texts, _EXAMPLE_COLUMNS, ["text"]).withColumns(hash_columns),
        "examples",
    )

    signatures = examples.drop("text").toArrow().sort_by("order")
    deduplicated = signatures.filter(run_start_mask(signatures["order"].to_numpy()))
    weights = (
        deduplicated.select(_EXAMPLE_COLUMNS)
        .append_column("weight", pa.array(_near_duplicate_weights(deduplicated)))
        .combine_chunks()
    )
    weighted_examples = examples.join(
        F.broadcast(docs.sparkSession.createDataFrame(weights)), _EXAMPLE_COLUMNS
    )
    return weighted_examples.select("text", "label", "weight", "order")
