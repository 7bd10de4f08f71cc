"""Exact substring deduplication: remove passages that occur earlier in the corpus, using seed-and-extend.

1. Join documents on winnowed anchors (see ``anchors``). Inside a repeated passage, both flanks of a seed
   match those of an earlier seed, which is detected by comparing hashes.
2. Where flanks differ, a match may end. Join each such seed to its anchor's first occurrence and extend
   it word by word in both directions. One comparison per seed keeps the work linear.
3. Windows not covered by the extension may still match those of another seed. Compare only these
   with each other, which makes the result exact.
4. Merge each document's matched windows into maximal repeats and remove them.

Texts are shuffled once by id, with the partition count based on their total size, and steps 2 and 4 reuse that
shuffle. If there are duplicate ids, an aggregation runs first so that no task receives every copy of a row.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.anchors import FIRST, PARTIAL, RepeatParams, find_shared_seeds
from shelfcast.llm.text import (
    WHITE_SPACE,
    as_bytes,
    iter_chunk_slices,
    concat_ranges,
    run_start_mask,
    sanitize_text,
)
from shelfcast.sources.results import materialize_to_parquet

_SIDES = ("before", "after")
_IS_WORD_BYTE = np.array([byte not in WHITE_SPACE for byte in range(256)])
_CLEANED_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, repeats array<struct<start int, end int>>, text string"
_REPEATS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def _profile_corpus(docs: DataFrame) -> tuple[int, bool]:
    """Return the total text size in bytes and whether any id is duplicated. Only ids and sizes are shuffled."""
    id_stats_df = docs.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.sum(F.octet_length("text")).alias("n_bytes")
    )
    return tuple(
        id_stats_df.agg(
            F.zeroifnull(F.sum("n_bytes")), F.count_if(F.col("n_rows") > 1) > 0
        ).first()
    )


def _merge_lists_by_document(
    df: DataFrame, n_partitions: int, *array_columns: str
) -> DataFrame:
    """Concatenate each array column per document. Array sizes are bounded by the document's word count."""
    aggregations = (
        F.flatten(F.collect_list(name)).alias(name) for name in array_columns
    )
    return df.repartition(n_partitions, "doc_id").groupBy("doc_id").agg(*aggregations)


def _with_seed_context(
    docs: DataFrame, seeds_df: DataFrame, params: RepeatParams
) -> DataFrame:
    """Return one row per seed, with its ``anchor`` hash and the words ``before`` and ``after`` it, nearest first."""

    def slice_words(start: Column, count: Column | int) -> Column:
        return F.slice("words", start + 1, count)

    position = F.col("position")
    all_words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    tokenized_df = docs.join(seeds_df.hint("merge"), "doc_id").withColumn(
        "words", all_words
    )
    n_before = position - F.col("start")
    n_after = F.col("end") - position - params.anchor_words
    return tokenized_df.select("doc_id", "words", F.inline_outer("seeds")).select(
        "doc_id",
        "position",
        F.xxhash64(slice_words(position, params.anchor_words)).alias("anchor"),
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        F.array_join(F.reverse(slice_words(F.col("start"), n_before)), " ").alias(
            "before"
        ),
        F.array_join(slice_words(position + params.anchor_words, n_after), " ").alias(
            "after"
        ),
    )


def _extend_seeds(seeds_df: DataFrame, first_occurrences_df: DataFrame) -> DataFrame:
    """Add ``reach_before`` and ``reach_after``: the match length, in words, against the anchor's first occurrence."""

    def compute_match_length(side: str) -> Column:
        word_matches = F.zip_with(
            side,
            F.split(f"first_{side}", " "),
            lambda left, right: left.eqNullSafe(right),
        )
        return F.array_position(F.array_append(word_matches, False), False) - 1

    reference_df = first_occurrences_df.select(
        "anchor", *(F.col(side).alias(f"first_{side}") for side in _SIDES)
    )
    joined_df = seeds_df.join(reference_df.hint("merge"), "anchor").withColumns(
        {side: F.split(side, " ") for side in _SIDES}
    )
    return joined_df.withColumns(
        {f"reach_{side}": compute_match_length(side) for side in _SIDES}
    )


def _find_unmatched_windows(extended_df: DataFrame, params: RepeatParams) -> DataFrame:
    """Return ``new_windows``: start offsets of windows that extend past a seed's match and occur in no earlier seed."""
    n_before = F.col("taken")
    n_after = params.flank_words - F.col("taken")
    flanks_hash = F.xxhash64(
        n_before, F.slice("before", 1, n_before), F.slice("after", 1, n_after)
    )
    # Grouping by the anchor itself would keep a hot anchor's windows in one task and stop Spark from splitting it.
    window_hash = F.xxhash64("anchor", "flanks")
    return (
        extended_df.withColumn(
            "taken",
            F.explode(F.sequence(params.flank_words - F.col("n_after"), "n_before")),
        )
        .filter((n_before > F.col("reach_before")) | (n_after > F.col("reach_after")))
        .select(
            "anchor",
            flanks_hash.alias("flanks"),
            "doc_id",
            (F.col("position") - n_before).alias("start"),
        )
        .groupBy(window_hash, "flanks")
        .agg(F.min(F.struct("doc_id", "start")).alias("earliest"))
        .select("earliest.doc_id", F.array("earliest.start").alias("new_windows"))
    )


def _merge_repeat_windows(
    seeds: pa.StructArray, new_windows: pa.Array, n_words: int, length: int
) -> np.ndarray:
    """Merge a document's seed windows, excluding ``new_windows``, into word ranges."""
    start = seeds.field("start").to_numpy()
    end = seeds.field("end").to_numpy()
    is_matched = np.zeros(end.max(), bool)
    is_matched[concat_ranges(start, end - start - length + 1)] = True
    is_matched[new_windows.to_numpy()] = False
    window_starts = np.flatnonzero(is_matched[: max(n_words - length + 1, 0)])
    is_range_start = np.diff(window_starts, prepend=-length - 1) > length
    return np.column_stack(
        [
            window_starts[is_range_start],
            window_starts[np.roll(is_range_start, -1)] + length,
        ]
    )


def _remove_word_ranges(text: bytes, repeats: np.ndarray) -> bytes:
    """Remove the given word ranges, including the whitespace that follows each one."""
    if not len(repeats):
        return text
    in_word = _IS_WORD_BYTE.take(np.frombuffer(text, np.uint8))
    offsets = np.append(np.flatnonzero(in_word & run_start_mask(in_word)), len(text))
    bounds = [0, *offsets[repeats.ravel()].tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _remove_repeats_from_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        texts = as_bytes(docs["text"])
        n_words = [len(text.split()) for text in texts]
        repeats = [
            (
                _merge_repeat_windows(
                    seeds.values, new_windows.values, word_count, length
                )
                if seeds.is_valid
                else np.empty((0, 2), int)
            )
            for seeds, new_windows, word_count in zip(
                docs["seeds"], docs["new_windows"], n_words
            )
        ]
        spans = [list(map(tuple, doc_repeats.tolist())) for doc_repeats in repeats]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": n_words,
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "repeats": pa.array(spans, _REPEATS_ARROW_TYPE),
                "text": pa.array(
                    map(_remove_word_ranges, texts, repeats), docs["text"].type
                ),
            }
        )


def remove_repeats(docs: DataFrame, params: RepeatParams = RepeatParams()) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Returns ``doc_id``, ``n_words``,
    ``n_removed``, the maximal ``repeats`` as half-open word ranges ``[start, end)``, and the remaining
    ``text``. Null text is treated as empty. Rows that share an id must be exact duplicates and are deduplicated;
    rows with a null id cannot be ordered and are dropped. Other columns are ignored, and empty input
    returns no rows.
    """
    valid_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).filter(F.col("doc_id").isNotNull())
    n_bytes, has_duplicate_ids = _profile_corpus(valid_df)
    seeds_df = materialize_to_parquet(
        find_shared_seeds(valid_df, n_bytes, params), "seeds"
    )
    role = F.col("role")

    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(-(-n_bytes // params.text_bytes_per_task), shuffle_partitions)
    deduplicated_df = (
        valid_df.groupBy("doc_id").agg(F.max("text").alias("text"))
        if has_duplicate_ids
        else valid_df
    )
    docs = deduplicated_df.repartition(n_partitions, "doc_id")
    seeds_by_role = (
        _merge_lists_by_document(
            seeds_df.filter(role == seed_role), n_partitions, "seeds"
        )
        for seed_role in (PARTIAL, FIRST)
    )
    extended_df = _extend_seeds(
        *(
            _with_seed_context(docs, role_seeds_df, params)
            for role_seeds_df in seeds_by_role
        )
    )
    windows_df = seeds_df.filter(role != FIRST).unionByName(
        _find_unmatched_windows(extended_df, params), allowMissingColumns=True
    )
    annotated_df = docs.join(
        _merge_lists_by_document(windows_df, n_partitions, "seeds", "new_windows").hint(
            "merge"
        ),
        "doc_id",
        "left",
    )
    return annotated_df.mapInArrow(
        partial(_remove_repeats_from_batches, params.min_words), _CLEANED_SCHEMA
    )
