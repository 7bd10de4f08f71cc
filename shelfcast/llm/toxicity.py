"""Toxicity scoring with a bag of subword embeddings, based on Joulin et al., "Bag of Tricks" (2017).

Each text is represented by the mean embedding of its words and their character n-grams, then scored by a
linear softmax classifier. A misspelled insult shares most n-grams with the original, so their embeddings are similar.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.labelled import sample_labelled_documents
from shelfcast.llm.model_files import load_model_fields, save_model_fields
from shelfcast.llm.text import (
    HASH_MULTIPLIER,
    Kernel,
    Words,
    as_list,
    rolling_hashes,
    iter_chunk_slices,
    split_long_texts,
    map_texts,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from shelfcast.sources.results import materialize_to_parquet

THRESHOLD = 0.5
NGRAM_LENGTHS = (3, 4, 5, 6)
_BUCKET_BITS = 22
# Counting materializes every subword in a chunk, which takes about 100x the chunk's size in memory.
_COUNTING_CHUNK_BYTES = 1 << 18
# Embedding row shared by all out-of-vocabulary (OOV) subwords.
_OOV_ROW = 0
# Pad each text with this many OOV subwords so that a single n-gram cannot dominate a short text's score.
_PADDING = 800
# Scale up mean embeddings during training, since a predictive subword is only a few thousandths of a text.
_GAIN = 600.0
# Subword counts are normalized to this text length (about 200 words) and capped per text.
_TYPICAL_SIZE, _MOST_USES = 4000, 3
# Counts are summed in fixed point with this resolution, so the sums do not depend on row order.
_USAGE_COUNT_UNIT = 1 / 256
# Number of batches collected to the driver at a time, and number of passes over all batch groups.
_BATCHES_PER_LOAD, _PASSES = 6, 3


@dataclass(frozen=True)
class ToxicityParams:
    """Model hyperparameters and training sample size.

    A subword gets its own embedding if it is overrepresented in toxic texts with a G statistic of at least
    ``min_evidence``. Training runs for at least ``min_steps`` steps, each on a batch of about ``batch_entries``
    (example, selected subword) pairs. Every example is in a batch, so only ``max_examples`` limits the training data.
    """

    max_examples: int = 24_000
    min_evidence: float = 10.0
    dimensions: int = 16
    batch_entries: int = 400_000
    min_steps: int = 300
    learning_rate: float = 0.05
    weight_decay: float = 0.1


def _hash_subwords(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and hash bucket of each subword: the word itself and the n-grams of ``<word>``."""
    joined_words = "".join([f"<{word}>" for word in as_list(words.vocabulary)])
    codepoints = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    vocab_ids = [np.arange(len(words.vocabulary))]
    hashes = [words.entry_hashes()]
    char_vocab_ids = np.repeat(
        vocab_ids[0], pc.utf8_length(words.vocabulary).to_numpy() + 2
    )
    for length in NGRAM_LENGTHS:
        end_vocab_ids = char_vocab_ids[length - 1 :]
        within_word = char_vocab_ids[: len(end_vocab_ids)] == end_vocab_ids
        vocab_ids.append(end_vocab_ids[within_word])
        hashes.append(rolling_hashes(codepoints, length)[within_word])
    buckets = np.concatenate(hashes) * HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)
    return np.concatenate(vocab_ids), buckets.astype(np.int64)


def _iter_word_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, Words]]:
    """Yield the source text indices and normalized words for each bounded chunk of text segments."""
    segments, text_ids = split_long_texts(texts, _COUNTING_CHUNK_BYTES)
    for chunk in iter_chunk_slices(segments, _COUNTING_CHUNK_BYTES):
        yield text_ids[chunk], Words.normalized(segments[chunk])


@dataclass(frozen=True)
class _Bags:
    """Sparse counts: ``bucket`` occurs ``count`` times in ``text``. ``sizes`` holds each text's total subword count."""

    text: np.ndarray
    bucket: np.ndarray
    count: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, wanted: np.ndarray | None = None) -> "_Bags":
        """Count all buckets, or those in the ``wanted`` mask. Memory scales with distinct buckets, not text length."""
        sizes = np.zeros(len(texts))
        keys = np.zeros(0, np.int64)
        counts = np.zeros(0)
        for text_ids, words in _iter_word_chunks(texts):
            vocab_ids, buckets = _hash_subwords(words)
            sizes += np.bincount(
                text_ids, words.total(np.bincount(vocab_ids)), len(texts)
            )
            if wanted is not None:
                selected = np.flatnonzero(wanted.take(buckets))
                vocab_ids = vocab_ids[selected]
                buckets = buckets[selected]
            vocab_buckets = buckets[np.argsort(vocab_ids, kind="stable")]
            lengths = np.bincount(vocab_ids, minlength=len(words.vocabulary))
            word_buckets = vocab_buckets[
                concat_ranges(
                    (np.cumsum(lengths) - lengths)[words.ids], lengths[words.ids]
                )
            ]
            chunk_keys = np.sort(
                np.repeat(text_ids[words.owner], lengths[words.ids]) << _BUCKET_BITS
                | word_buckets
            )
            starts = np.flatnonzero(run_start_mask(chunk_keys))
            keys = np.append(keys, chunk_keys[starts])
            counts = np.append(counts, np.diff(starts, append=len(chunk_keys)))
            if len(keys) > len(starts):
                order = np.argsort(keys, kind="stable")
                starts = np.flatnonzero(run_start_mask(keys[order]))
                keys = keys[order[starts]]
                counts = np.add.reduceat(counts[order], starts)
        return cls(*np.divmod(keys, 1 << _BUCKET_BITS), counts, sizes)


def _count_bucket_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's weighted counts in the clean and toxic texts of one partition.

    Long texts contain many subwords by chance, so their counts are scaled down to a typical text length.
    """
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _COUNTING_CHUNK_BYTES):
            bags = _Bags.of(batch["text"][chunk])
            labels, weights = (
                batch[name][chunk].to_numpy()[bags.text] for name in ("label", "weight")
            )
            scale = np.minimum(_TYPICAL_SIZE / (bags.sizes + _PADDING), 1)
            units = np.rint(
                weights
                * np.minimum(bags.count * scale[bags.text], _MOST_USES)
                / _USAGE_COUNT_UNIT
            )
            np.add.at(
                counts.ravel(),
                labels << _BUCKET_BITS | bags.bucket,
                units.astype(np.int32),
            )
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_dictionary(
    examples: DataFrame, params: ToxicityParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly overrepresented in toxic texts, and the toxic fraction of each one's count.

    Excluding other buckets reduces noise in the mean embedding. The bucket count bounds the rows collected
    to the driver.
    """
    weight = F.ceil(F.col("weight") * 1e6)
    prior = (
        examples.agg(F.sum(weight * F.col("label")) / F.sum(weight)).first()[0] or 0.0
    )
    coalesced = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    counts = coalesced.mapInArrow(
        _count_bucket_usage, "bucket bigint, clean int, toxic int"
    ).groupBy("bucket")
    clean = F.sum("clean") * _USAGE_COUNT_UNIT
    toxic = F.sum("toxic") * _USAGE_COUNT_UNIT

    def deviance(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / ((clean + toxic) * expected_rate)),
        ).otherwise(0)

    bucket_stats = counts.agg(
        F.when(
            toxic > prior * (clean + toxic),
            deviance(clean, 1 - prior) + deviance(toxic, prior),
        ).alias("evidence"),
        ((toxic + 0.5) / (clean + toxic + 1)).alias("purity"),
    )
    selected = (
        bucket_stats.filter(F.col("evidence") >= params.min_evidence)
        .drop("evidence")
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["purity"].to_numpy()


def _build_bucket_lookup(dictionary: np.ndarray) -> np.ndarray:
    bucket_to_row = np.full(
        1 << _BUCKET_BITS, _OOV_ROW, np.min_scalar_type(len(dictionary))
    )
    bucket_to_row[dictionary] = np.arange(1, len(dictionary) + 1)
    return bucket_to_row


def _make_subword_bag_kernel(dictionary: np.ndarray) -> Kernel:
    """Build a kernel returning each text's subword total and the ``rows`` and ``counts`` of its dictionary subwords."""
    bucket_to_row = _build_bucket_lookup(dictionary)

    def count_subwords(texts: pa.Array) -> pa.Array:
        bags = _Bags.of(texts, wanted=bucket_to_row)
        offsets = np.searchsorted(bags.text, np.arange(len(texts) + 1))
        return to_struct_array(
            size=bags.sizes.astype(np.int64),
            rows=pa.ListArray.from_arrays(
                offsets, bucket_to_row[bags.bucket].astype(np.int32)
            ),
            counts=pa.ListArray.from_arrays(offsets, bags.count.astype(np.int32)),
        )

    return count_subwords


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to class probabilities along the first axis."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class _Batch:
    """Training examples as a sparse matrix: ``share`` is the relative frequency of subword ``row`` in ``text``."""

    text: np.ndarray
    row: np.ndarray
    share: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, bags: pa.Table, n_batches: int) -> "_Batch":
        """Build a batch weighted to represent the full training set, appending an empty text as a clean example."""
        text_ids = pc.list_parent_indices(bags["rows"]).to_numpy()
        all_ids = np.arange(bags.num_rows + 1)
        frequencies = (
            pc.list_flatten(bags["counts"]).to_numpy()
            / (bags["size"].to_numpy() + _PADDING)[text_ids]
        )
        return cls(
            text=np.append(text_ids, all_ids),
            row=np.append(
                pc.list_flatten(bags["rows"]).to_numpy(),
                np.full(len(all_ids), _OOV_ROW),
            ),
            share=np.append(
                frequencies, 1 - np.bincount(text_ids, frequencies, len(all_ids))
            ),
            labels=np.append(bags["label"].to_numpy(), 0),
            weights=np.append(bags["weight"].to_numpy() * n_batches, 1),
        )

    def gradient(self, subword_logits: np.ndarray) -> np.ndarray:
        """Compute the cross-entropy gradient for each subword's logits. Projecting before averaging is cheaper."""
        logits = np.array(
            [
                np.bincount(self.text, self.share * column[self.row])
                for column in subword_logits.T
            ]
        )
        errors = (_softmax(logits)[1] - self.labels) * self.weights
        return np.outer(
            np.bincount(self.row, self.share * errors[self.text], len(subword_logits)),
            [-1, 1],
        )


def _iter_training_batches(
    bags: DataFrame, params: ToxicityParams
) -> Iterator[tuple[float, _Batch]]:
    """Yield the fraction of steps remaining and the batch for each step. All batches are used equally often."""
    n_batches = (
        bags.agg(F.sum(F.size("rows"))).first()[0] or 0
    ) // params.batch_entries + 1
    n_groups = -(-n_batches // _BATCHES_PER_LOAD)
    repeats = -(-params.min_steps // (_PASSES * n_batches))
    batch_groups = [
        tuple(range(start, n_batches, n_groups)) for start in range(n_groups)
    ]
    batched = bags.withColumn("batch", F.pmod("order", n_batches))

    @lru_cache(maxsize=1)
    def collect_batches(group: tuple[int, ...]) -> dict[int, _Batch]:
        rows = batched.filter(F.col("batch").isin(*group)).toArrow().sort_by("order")
        return {
            batch_id: _Batch.of(
                rows.filter(pc.equal(rows["batch"], batch_id)), n_batches
            )
            for batch_id in group
        }

    steps = [
        (group, batch_id)
        for group in batch_groups * _PASSES
        for batch_id in group * repeats
    ]
    for step, (group, batch_id) in enumerate(steps, 1):
        yield 1 - step / len(steps), collect_batches(group)[batch_id]


def _train(
    bags: DataFrame, purity: np.ndarray, params: ToxicityParams
) -> tuple[np.ndarray, np.ndarray]:
    """Jointly fit the embeddings and output layer with Adam, minimizing cross-entropy loss.

    Embeddings are scaled by ``purity``, so subwords that also occur in clean texts are regularized more strongly
    by weight decay.
    """
    rng = np.random.default_rng(0)
    n_rows = len(purity) + 1
    gain = np.insert(_GAIN * purity, _OOV_ROW, 1)[:, None]
    weights = [
        rng.normal(0, 0.01, (n_rows, params.dimensions)),
        rng.normal(0, 0.3, (params.dimensions, 2)),
    ]
    moments = [np.zeros((2, *matrix.shape)) for matrix in weights]
    embeddings, output = weights
    for step, (lr_scale, batch) in enumerate(_iter_training_batches(bags, params), 1):
        logit_grad = gain * batch.gradient(gain * embeddings @ output)
        lr = params.learning_rate * lr_scale
        for matrix, grad, (mean, mean_sq) in zip(
            weights, (logit_grad @ output.T, embeddings.T @ logit_grad), moments
        ):
            grad += params.weight_decay * matrix
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            matrix -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return gain * embeddings, output


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``embeddings[i + 1]`` embeds bucket ``dictionary[i]``; ``output`` maps means to logits."""

    dictionary: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        params: ToxicityParams = ToxicityParams(),
    ) -> "ToxicityModel":
        """Train on the full text of at most ``params.max_examples`` documents whose ``label`` is 0 or 1.

        Subword counting and dictionary selection run in Spark; sparse bags are collected in bounded groups of batches.
        An empty text is always added as a clean example, so a model trained without toxic examples rejects nothing.
        """
        examples = sample_labelled_documents(docs, labels, params.max_examples)
        dictionary, purity = _select_dictionary(examples, params)
        bag = map_texts(
            lambda: _make_subword_bag_kernel(dictionary),
            "size bigint, rows array<int>, counts array<int>",
        )
        bags = examples.withColumn("bag", bag).select(
            "order", "label", "weight", "bag.*"
        )
        return cls(
            dictionary, *_train(materialize_to_parquet(bags, "bags"), purity, params)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        fields = load_model_fields(spark, path, cls)
        return cls(
            np.array(fields["dictionary"], np.int64),
            np.array(fields["embeddings"]),
            np.array(fields["output"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        save_model_fields(spark, path, type(self), **vars(self))

    def kernel(self) -> Kernel:
        """Build a scoring kernel. The mean is linear, so each distinct word's logits are summed once per chunk."""
        bucket_to_row = _build_bucket_lookup(self.dictionary)
        subword_logits = (self.embeddings @ self.output).T

        def score_texts(texts: pa.Array) -> pa.Array:
            totals = np.outer(
                [1, *subword_logits[:, _OOV_ROW]], np.full(len(texts), float(_PADDING))
            )
            for text_ids, words in _iter_word_chunks(texts):
                vocab_ids, buckets = _hash_subwords(words)
                for total, values in zip(
                    totals,
                    [None, *subword_logits.take(bucket_to_row.take(buckets), axis=1)],
                ):
                    np.add.at(
                        total, text_ids, words.total(np.bincount(vocab_ids, values))
                    )
            return pa.array(_softmax(totals[1:] / totals[0])[1])

        return score_texts

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the text is toxic, for each row. Does not shuffle.

        Null or empty text scores the same as text with only OOV subwords. Very long texts are processed in segments.
        Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
        """
        return docs.select("doc_id", map_texts(self.kernel, "double").alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(map_texts(self.kernel, "double") < threshold)
