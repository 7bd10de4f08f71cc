"""Detect benchmark items in training documents using passage-level BM25 retrieval and n-gram overlap verification.

Case, punctuation and whitespace are ignored, and terms are word bigrams, so a lightly edited item is
still retrieved. Items are broadcast in groups of bounded size. BM25 term statistics are computed
over all items, so the number of groups affects the cost but never the result.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.bm25 import FULL_SCORE, CollectionStats, InvertedIndex
from shelfcast.llm.text import Kernel, Words, rolling_hashes, map_texts, sanitize_text
from shelfcast.operators.frames import MAX_BROADCAST_ROWS
from shelfcast.sources.results import materialize_to_parquet
from shelfcast.workspace import checkpointed

_ITEM_PARTS = ("question", "answer")
_HASHED_ITEMS_SCHEMA = "group bigint, item_id bigint, parts array<array<bigint>>, entries array<array<bigint>>"
_HASH_LISTS_ARROW_TYPE = pa.list_(pa.list_(pa.int64()))
_SCORE_FIELDS = ["bm25_share", "question_overlap", "answer_overlap"]
_LEAKS_SCHEMA = f"array<struct<item_id bigint, {', '.join(f'{name} double' for name in _SCORE_FIELDS)}>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64()} | dict.fromkeys(_SCORE_FIELDS, pa.float64()))
)


@dataclass(frozen=True)
class LeakParams:
    """Parameters for leak detection.

    Passages of ``2 * stride`` words start every ``stride`` words, and items are indexed in chunks of at
    most ``stride`` words, so a copied chunk is fully contained in some passage. A chunk is retrieved if the
    passage reaches ``min_bm25_share`` of the chunk's self-score. A word overlaps if it is in an n-gram of
    ``overlap_words`` words that also occurs in the document. Shorter items are indistinguishable from chance
    matches; ``find_too_short_items`` lists them.

    An item has leaked if both its question and its answer reach ``min_overlap``, or if either does with at
    least ``telling_words`` overlapping words. Items are indexed in groups of about ``max_index_bytes`` of text.
    """

    term_words: int = 2
    stride: int = 64
    min_bm25_share: float = 0.3
    overlap_words: int = 5
    min_overlap: float = 0.5
    telling_words: int = 13
    max_index_bytes: int = 4 << 20

    @property
    def min_item_words(self) -> int:
        """Minimum number of words an item needs in order to be checked."""
        return max(self.overlap_words, self.term_words)


class _NgramHashCache(dict):
    """Cache of a document's sorted n-gram hashes, keyed by n-gram length and shared across items."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    def __missing__(self, length: int) -> np.ndarray:
        return self.setdefault(length, np.sort(rolling_hashes(self.words, length)))


def _count_overlapping_words(
    part: np.ndarray, ngram_cache: _NgramHashCache, length: int
) -> int:
    """Count the words of ``part`` in n-grams shared with the document. A part shorter than ``length`` is one n-gram."""
    if not len(part):
        return 0
    length = min(length, len(part))
    doc_ngrams = ngram_cache[length]
    part_ngrams = rolling_hashes(part, length)
    is_match = np.searchsorted(doc_ngrams, part_ngrams, "right") > np.searchsorted(
        doc_ngrams, part_ngrams
    )
    return np.count_nonzero(np.convolve(is_match, np.ones(length)))


def _verify_overlaps(
    parts: list[np.ndarray], ngram_cache: _NgramHashCache, params: LeakParams
) -> list[float | None] | None:
    """Return the question and answer overlap ratios for a leak, else None. An empty part passes with a null ratio."""
    counts = [
        _count_overlapping_words(part, ngram_cache, params.overlap_words)
        for part in parts
    ]
    meets_threshold = [
        count >= params.min_overlap * len(part) for count, part in zip(counts, parts)
    ]
    if all(meets_threshold) or any(
        ok and count >= params.telling_words
        for ok, count in zip(meets_threshold, counts)
    ):
        return [
            count / len(part) if len(part) else None
            for count, part in zip(counts, parts)
        ]
    return None


def _iter_index_entries(
    parts: list[np.ndarray], params: LeakParams
) -> Iterator[np.ndarray]:
    """Yield the term chunks to index, for the full item and for each part long enough to leak on its own."""
    item_words = np.concatenate(parts)
    for words in [
        item_words,
        *(
            part
            for part in parts
            if params.telling_words <= len(part) < len(item_words)
        ),
    ]:
        if len(terms := rolling_hashes(words, params.term_words).view(np.int64)):
            yield from np.array_split(terms, -(-len(terms) // params.stride))


def _hash_items(items: pa.Table, params: LeakParams) -> pa.Table:
    """Drop items that are too short and compute word hashes (``parts``) and index terms (``entries``) for the rest."""
    columns = [Words.normalized(items[name].combine_chunks()) for name in _ITEM_PARTS]
    is_long_enough = sum(words.counts for words in columns) >= params.min_item_words
    questions, answers = (
        np.split(words.hashes(), words.starts[1:]) for words in columns
    )
    parts, entries = [], []
    for item_idx in np.flatnonzero(is_long_enough):
        parts.append(
            [questions[item_idx].view(np.int64), answers[item_idx].view(np.int64)]
        )
        entries.append(
            list(_iter_index_entries([questions[item_idx], answers[item_idx]], params))
        )
    valid_items = items.select(["group", "item_id"]).filter(is_long_enough)
    with_parts = valid_items.append_column(
        "parts", pa.array(parts, _HASH_LISTS_ARROW_TYPE)
    )
    return with_parts.append_column(
        "entries", pa.array(entries, _HASH_LISTS_ARROW_TYPE)
    )


def _build_item_index(items: pa.Table, collection_stats: CollectionStats) -> dict:
    """Build the inverted index and item lookups for a group of hashed items, as plain data for broadcasting."""

    def to_uint64_arrays(
        hash_lists: pa.ChunkedArray | pa.ListScalar,
    ) -> list[np.ndarray]:
        return [hashes.values.to_numpy().view(np.uint64) for hashes in hash_lists]

    return {
        "index": vars(
            InvertedIndex.of(
                to_uint64_arrays(pc.list_flatten(items["entries"])), collection_stats
            )
        ),
        "item_of": pc.list_parent_indices(items["entries"]).to_pylist(),
        "parts": list(map(to_uint64_arrays, items["parts"])),
        "ids": items["item_id"].to_pylist(),
    }


def _iter_group_indexes(items: DataFrame, params: LeakParams) -> Iterator[dict]:
    """Compute term statistics over all items, then collect and index one size-bounded group at a time."""
    items = items.select(
        F.col("item_id").cast("bigint"),
        *(sanitize_text(name).alias(name) for name in _ITEM_PARTS),
    )
    n_bytes = (
        items.agg(
            F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
        ).first()[0]
        or 0
    )
    n_groups = n_bytes // params.max_index_bytes + 1
    groups = (
        items.distinct()
        .withColumn("group", F.pmod(F.xxhash64(*items.columns), n_groups))
        .groupBy("group")
    )
    hashed_items = checkpointed(
        groups.applyInArrow(
            lambda group: _hash_items(group, params), _HASHED_ITEMS_SCHEMA
        )
    )

    entries = hashed_items.select("group", F.explode("entries").alias("terms"))
    n_entries, mean_length = entries.agg(F.count("*"), F.avg(F.size("terms"))).first()
    postings = entries.select(
        "group", F.explode(F.array_distinct("terms")).alias("term")
    ).groupBy("term")
    term_stats = checkpointed(
        postings.agg(
            F.count("*").alias("holders"), F.collect_set("group").alias("groups")
        )
    )
    for group_id in range(n_groups):
        if group_items := hashed_items.filter(F.col("group") == group_id).toArrow():
            group_stats = (
                term_stats.filter(F.array_contains("groups", group_id))
                .drop("groups")
                .toArrow()
            )
            terms = group_stats["term"].to_numpy().view(np.uint64)
            doc_freqs = group_stats["holders"].to_numpy()
            yield _build_item_index(
                group_items, CollectionStats(n_entries, mean_length, terms, doc_freqs)
            )


def _retrieve_candidates(
    words: Words, hashes: np.ndarray, items: dict, params: LeakParams
) -> dict[int, dict[int, float]]:
    """Return each text's candidate items with their highest normalized BM25 score across its passages."""
    index = InvertedIndex(**items["index"])
    starts = words.window_starts(params.term_words)
    matched, term_ids = index.look_up(rolling_hashes(hashes, params.term_words)[starts])
    text_indices = words.owner[starts[matched]]
    n_passages = words.counts // params.stride + 1
    stride_idx = (starts[matched] - words.starts[text_indices]) // params.stride
    passages = (np.cumsum(n_passages) - n_passages)[text_indices] + np.stack(
        [stride_idx, np.maximum(stride_idx - 1, 0)]
    )
    passage_to_text = np.repeat(np.arange(len(n_passages)), n_passages).tolist()
    candidates = defaultdict(dict)
    threshold = max(round(params.min_bm25_share * FULL_SCORE), 1)
    for passage, entry, score in index.search(
        passages.ravel(), np.tile(term_ids, 2), threshold
    ):
        item_scores = candidates[passage_to_text[passage]]
        item_idx = items["item_of"][entry]
        item_scores[item_idx] = max(
            item_scores.get(item_idx, 0.0), min(score / FULL_SCORE, 1.0)
        )
    return candidates


def _make_leak_kernel(items: dict, params: LeakParams) -> Kernel:
    def detect_leaks(texts: pa.Array) -> pa.Array:
        words = Words.normalized(texts)
        hashes = words.hashes()
        starts = words.starts
        leaks = [[] for _ in range(len(texts))]
        for text_idx, item_scores in _retrieve_candidates(
            words, hashes, items, params
        ).items():
            ngram_cache = _NgramHashCache(
                hashes[starts[text_idx] : starts[text_idx] + words.counts[text_idx]]
            )
            for item_idx, score in sorted(item_scores.items()):
                if overlaps := _verify_overlaps(
                    items["parts"][item_idx], ngram_cache, params
                ):
                    leaks[text_idx].append((items["ids"][item_idx], score, *overlaps))
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    return detect_leaks


def _iter_leak_columns(items: DataFrame, params: LeakParams) -> Iterator[Column]:
    """Broadcast each item group's index and yield a column expression that detects its leaks in a text."""
    for group_index in _iter_group_indexes(items, params):
        index_bc = items.sparkSession.sparkContext.broadcast(group_index)
        yield map_texts(
            lambda index_bc=index_bc: _make_leak_kernel(index_bc.value, params),
            _LEAKS_SCHEMA,
        )


def _with_leaks(docs: DataFrame, items: DataFrame, params: LeakParams) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``leaks``.

    A task holds one index at a time. The first index is searched inline. Each additional index needs
    a separate scan, which materializes only its matches, keyed by the text's digest.
    """
    no_leaks = F.array().cast(_LEAKS_SCHEMA)
    digest = F.sha2(sanitize_text(), 256)
    rows = docs.select(F.struct("*").alias("row"), "text")
    leak_columns = _iter_leak_columns(items, params)
    leaks = next(leak_columns, no_leaks)
    scans = (
        docs.select(digest.alias("digest"), F.explode(column).alias("leak")).distinct()
        for column in leak_columns
    )
    if materialized := [materialize_to_parquet(matches, "leaks") for matches in scans]:
        matches = reduce(DataFrame.union, materialized)
        leaks_by_digest = checkpointed(
            matches.groupBy("digest").agg(F.collect_list("leak").alias("others"))
        )
        join_strategy = (
            "broadcast" if matches.count() <= MAX_BROADCAST_ROWS else "merge"
        )
        rows = rows.withColumn("digest", digest).join(
            leaks_by_digest.hint(join_strategy), "digest", "left"
        )
        leaks = F.concat(leaks, F.coalesce("others", no_leaks))
    return rows.select("row", F.sort_array(F.array_distinct(leaks)).alias("leaks"))


def find_leaks(
    docs: DataFrame, items: DataFrame, params: LeakParams = LeakParams()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``, sorted by ``item_id``, with normalized BM25 scores and overlaps.

    ``items`` has an integer ``item_id`` and nullable ``question`` and ``answer`` columns.
    Null and empty texts have no leaks. Duplicate documents are preserved, and items are deduplicated.
    Other columns are ignored, and empty input returns no rows.
    """
    return _with_leaks(docs.select("doc_id", "text"), items, params).select(
        "row.doc_id", "leaks"
    )


def find_too_short_items(
    items: DataFrame, params: LeakParams = LeakParams()
) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items that are too short for ``find_leaks`` to detect."""
    texts = items.select("item_id", F.concat_ws(" ", *_ITEM_PARTS).alias("text"))
    n_words = map_texts(
        lambda: lambda chunk: pa.array(Words.normalized(chunk).counts), "bigint"
    )
    return texts.select("item_id", n_words.alias("n_words")).filter(
        F.col("n_words") < params.min_item_words
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, params: LeakParams = LeakParams()
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, preserving all input columns."""
    return _with_leaks(docs, items, params).filter(F.size("leaks") == 0).select("row.*")
