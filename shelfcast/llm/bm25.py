"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). The cursors of
all queries in a chunk advance together, so each step takes a few vectorized operations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.text import run_start_mask

K1, B = 1.2, 0.75
# Score for matching every term of an entry. Scores are integers so that upper bounds sum exactly.
FULL_SCORE = 1_000_000
_POSTINGS_PER_BLOCK = 16
_PREFILTER_SHIFT = np.uint64(42)


@dataclass(frozen=True)
class CollectionStats:
    """Collection-wide statistics shared by index shards. ``holders[i]`` is the document frequency of ``terms[i]``."""

    n_entries: int
    mean_length: float
    terms: np.ndarray
    holders: np.ndarray

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        """Return the inverse document frequency (IDF) of the given collection terms."""
        order = np.argsort(self.terms)
        doc_freq = self.holders[order[np.searchsorted(self.terms, terms, sorter=order)]]
        return np.log1p((self.n_entries - doc_freq + 0.5) / (doc_freq + 0.5))


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists for hashed terms, stored contiguously.

    A posting's key is ``term_id * (n_entries + 1) + entry_id``, and each list ends with sentinel entry ``n_entries``.
    A posting's weight is the term's share of the entry's BM25 score against itself, so one threshold
    works for both short and long entries. Each block is identified by the key of its last posting.
    """

    n_entries: int
    terms: np.ndarray
    sieve: np.ndarray
    term_max: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    block_keys: np.ndarray
    block_max: np.ndarray

    @classmethod
    def of(cls, entries: list[np.ndarray], stats: CollectionStats) -> "InvertedIndex":
        """Build an index from one or more collection entries, each an array of term hashes."""
        n_entries = len(entries)
        lengths = np.array([len(entry) for entry in entries])
        terms, term_ids = np.unique(np.concatenate(entries), return_inverse=True)
        posting_keys = term_ids * (n_entries + 1) + np.repeat(
            np.arange(n_entries), lengths
        )
        sentinel_keys = np.arange(len(terms)) * (n_entries + 1) + n_entries
        keys, term_freq = np.unique(
            np.concatenate([posting_keys, sentinel_keys]), return_counts=True
        )
        term_ids, entry_ids = np.divmod(keys, n_entries + 1)

        idf = stats.rarity(terms)
        relative_length = np.append(lengths, 0)[entry_ids] / stats.mean_length
        scores = (
            idf[term_ids]
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * relative_length))
        )
        weights = np.ceil(
            FULL_SCORE * scores / np.bincount(entry_ids, scores)[entry_ids]
        ).astype(np.int64) * (entry_ids < n_entries)

        list_starts = np.flatnonzero(run_start_mask(term_ids))
        block_starts = np.flatnonzero(
            (np.arange(len(keys)) - list_starts[term_ids]) % _POSTINGS_PER_BLOCK == 0
        )
        prefilter = np.zeros(1 << (64 - int(_PREFILTER_SHIFT)), bool)
        prefilter[terms >> _PREFILTER_SHIFT] = True
        term_max = np.maximum.reduceat(weights, list_starts)
        block_max = np.maximum.reduceat(weights, block_starts)
        return cls(
            n_entries,
            terms,
            prefilter,
            term_max,
            keys,
            weights,
            keys[np.roll(block_starts, -1) - 1],
            block_max,
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term ids of the hashes found in the index."""
        candidates = np.flatnonzero(
            self.sieve[(hashes >> _PREFILTER_SHIFT).view(np.int64)]
        )
        term_ids = np.searchsorted(self.terms, hashes[candidates]) % len(self.terms)
        is_match = self.terms[term_ids] == hashes[candidates]
        return candidates[is_match], term_ids[is_match]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(query_id, entry_id, score)`` for scores at or above ``threshold``, which must be positive.

        Queries are parallel arrays of small integer query ids and term ids. Duplicate terms in a query count once.
        """
        sentinel = self.n_entries
        stride = self.n_entries + 1
        n_queries = query_ids.max(initial=0) + 1
        pair_keys = np.sort(query_ids * len(self.terms) + term_ids)
        query_ids, term_ids = np.divmod(
            pair_keys[run_start_mask(pair_keys)], len(self.terms)
        )
        entry_ids = self.keys[np.searchsorted(self.keys, term_ids * stride)] % stride
        while len(query_ids):
            # The pivot is the first entry where the cursors' cumulative upper bound reaches the threshold.
            order = np.argsort(query_ids * stride + entry_ids)
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            entry_ids = entry_ids[order]
            upper_bounds = np.bincount(query_ids, self.term_max[term_ids], n_queries)
            meets_threshold = (
                np.cumsum(self.term_max[term_ids])
                - (np.cumsum(upper_bounds) - upper_bounds)[query_ids]
                >= threshold
            )
            pivot = np.full(n_queries, sentinel)
            np.minimum.at(pivot, query_ids[meets_threshold], entry_ids[meets_threshold])
            is_active = pivot[query_ids] < sentinel
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
            entry_ids = entry_ids[is_active]

            # Score the pivot only if the tighter block-max upper bound also reaches the threshold.
            up_to_pivot = entry_ids <= pivot[query_ids]
            pivot_query_ids = query_ids[up_to_pivot]
            pivot_keys = term_ids[up_to_pivot] * stride + pivot[query_ids[up_to_pivot]]
            block_indices = np.searchsorted(self.block_keys, pivot_keys)
            is_candidate = (
                np.bincount(pivot_query_ids, self.block_max[block_indices], n_queries)
                >= threshold
            )
            should_score = is_candidate[pivot_query_ids]
            posting_indices = np.searchsorted(self.keys, pivot_keys[should_score])
            scores = np.bincount(
                pivot_query_ids[should_score],
                self.weights[posting_indices]
                * (self.keys[posting_indices] == pivot_keys[should_score]),
            )
            for query_id in np.flatnonzero(scores >= threshold).tolist():
                yield query_id, int(pivot[query_id]), int(scores[query_id])

            # If the pivot was pruned, skip ahead: nothing can qualify until a block ends or the next cursor is reached.
            next_entry_ids = np.where(is_candidate, pivot + 1, sentinel)
            np.minimum.at(
                next_entry_ids,
                pivot_query_ids,
                self.block_keys[block_indices] % stride + 1,
            )
            np.minimum.at(
                next_entry_ids, query_ids[~up_to_pivot], entry_ids[~up_to_pivot]
            )
            entry_ids[up_to_pivot] = (
                self.keys[
                    np.searchsorted(
                        self.keys,
                        term_ids[up_to_pivot] * stride
                        + next_entry_ids[pivot_query_ids],
                    )
                ]
                % stride
            )
            query_ids = query_ids[entry_ids < sentinel]
            term_ids = term_ids[entry_ids < sentinel]
            entry_ids = entry_ids[entry_ids < sentinel]
