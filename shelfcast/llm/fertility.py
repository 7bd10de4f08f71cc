"""Document quality rules based on tokenizer fertility.

Prose in a given language has a stable token rate under a public vocabulary. Markup, all-caps text, mojibake
and filler produce more or fewer tokens, trigger byte fallback, or have low token entropy. A document is
rejected when a metric falls outside the expected band for its language and script. Bands for languages with
few documents are shrunk towards a reference band, so a few low-quality documents cannot set their own thresholds.
"""

import base64
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.plain_prose import REFERENCE_TEXTS
from shelfcast.llm.text import (
    Kernel,
    as_list,
    map_texts,
    concat_ranges,
    remembering,
    run_start_mask,
    to_struct_array,
)
from shelfcast.llm.text_stats import SYMBOLS, TextStats
from shelfcast.llm.vocabularies import broadcast_vocabulary
from shelfcast.operators.frames import broadcast_if_small, create_literal_table
from shelfcast.workspace import checkpointed

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
METRIC_COLUMNS = ["chars_per_token", "fallback_share", "token_entropy"]
# Entropy is averaged over windows of this many tokens so that it does not grow with text length.
ENTROPY_WINDOW_TOKENS = 128
NO_SCRIPT = "none"
# Reference band for each metric, derived from its minimum and maximum over a script's ``REFERENCE_TEXTS``.
REFERENCE_BANDS = {
    "chars_per_token": lambda min_value, max_value: (0.8 * min_value, 1.6 * max_value),
    "fallback_share": lambda min_value, max_value: (0 * min_value, max_value + 0.15),
    "token_entropy": lambda min_value, max_value: (0.75 * min_value, max_value + 1),
}

# UTF-8 lead bytes of each script's letters.
_SCRIPT_LEAD_BYTES = {
    NO_SCRIPT: [],
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD5)],
    "armenian": [0xD5, 0xD6],
    "hebrew": [0xD7],
    "arabic": [*range(0xD8, 0xDC)],
    "indic_or_thai": [0xE0],
    "georgian_to_khmer": [0xE1],
    "han_or_kana": [*range(0xE3, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
}
# Pre-tokenization pattern for the public byte-level BPE rank files.
_TIKTOKEN_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in BASE_COUNT_COLUMNS),
        "script string",
        *(f"{name} array<double>" for name in METRIC_COLUMNS),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A band extends ``spreads`` interquartile ranges from the median, and at least the metric's margin,
    so that a homogeneous corpus does not reject normal variation. It is then shrunk towards its script's
    reference band, which has a prior weight of ``stated_documents``. A group's first document has no weight,
    so a single-document group is checked against the reference band alone.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    spreads: float = 3.5
    chars_per_token_margin: float = 0.3
    fallback_share_margin: float = 0.1
    token_entropy_margin: float = 0.07
    stated_documents: float = 4.0


def _load_word_encoder(
    path: str, content: bytes
) -> tuple[Callable[[str], list[int]], np.ndarray]:
    """Return a function that encodes a word as token IDs, and a mask of the IDs that are byte-fallback tokens."""
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return processor.encode, np.array(
            processor.is_byte(list(range(len(processor))))
        )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        path, pat_str=_TIKTOKEN_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    is_fallback = np.zeros(encoding.n_vocab, bool)
    for token, rank in ranks.items():
        is_fallback[rank] = token.decode(errors="ignore").encode() != token
    return lambda word: encoding.encode_ordinary(f" {word}"), is_fallback


def _normalized_entropy(tokens: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Return each text's mean token entropy per window, as a fraction of the maximum possible entropy.

    The last window overlaps the previous one so that all windows have the same length.
    """
    n_windows = -(-n_tokens // ENTROPY_WINDOW_TOKENS)
    text_indices = np.repeat(np.arange(len(n_tokens)), n_windows)
    lengths = np.minimum(n_tokens, ENTROPY_WINDOW_TOKENS)[text_indices]
    starts = np.minimum(
        concat_ranges(np.zeros_like(n_windows), n_windows) * ENTROPY_WINDOW_TOKENS,
        n_tokens[text_indices] - lengths,
    )
    sliding_windows = sliding_window_view(
        np.pad(tokens, (0, ENTROPY_WINDOW_TOKENS)), ENTROPY_WINDOW_TOKENS
    )
    windows = sliding_windows[(np.cumsum(n_tokens) - n_tokens)[text_indices] + starts]
    is_short = lengths < ENTROPY_WINDOW_TOKENS
    # Pad short texts with unique tokens, which contribute nothing to the sum of count * log(count).
    positions = np.arange(ENTROPY_WINDOW_TOKENS)
    windows[is_short] = np.where(
        positions < lengths[is_short, None], windows[is_short], -1 - positions
    )
    windows.sort(axis=1)
    is_run_start = run_start_mask(windows.ravel())
    is_run_start[::ENTROPY_WINDOW_TOKENS] = True
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(run_starts, append=windows.size)
    count_log_sums = np.bincount(
        run_starts // ENTROPY_WINDOW_TOKENS, counts * np.log(counts), len(text_indices)
    )
    window_entropy = 1 - count_log_sums / (lengths * np.log(np.maximum(lengths, 2)))
    return np.bincount(text_indices, window_entropy, len(n_tokens)) / np.maximum(
        n_windows, 1
    )


def _compute_chunk_metrics(
    stats: TextStats, packed_ids: list[bytes], is_fallback: np.ndarray
) -> list[np.ndarray]:
    """Compute a chunk's ``METRIC_COLUMNS`` from the packed token IDs of each of its distinct words."""
    encoded_words = pa.array(packed_ids, pa.large_binary()).take(stats.words.ids)
    word_offsets = (
        np.append(0, np.cumsum(pc.binary_length(encoded_words).to_numpy())) // 4
    )
    text_offsets = word_offsets[np.append(stats.words.starts, len(encoded_words))]
    tokens = np.frombuffer(encoded_words.buffers()[2], np.int32, word_offsets[-1])
    n_tokens = np.diff(text_offsets)
    n_fallbacks = np.diff(
        np.searchsorted(np.flatnonzero(is_fallback.take(tokens)), text_offsets)
    )
    divisor = np.maximum(n_tokens, 1)
    return [
        stats.word_chars / divisor,
        n_fallbacks / divisor,
        _normalized_entropy(tokens, n_tokens),
    ]


def _make_metrics_kernel(vocab_files: list[tuple[str, bytes]]) -> Kernel:
    """Build the metrics kernel. Tokenization is per word, so whitespace adds no tokens, and results are cached."""
    encoders, fallback_masks = zip(
        *(_load_word_encoder(path, content) for path, content in vocab_files)
    )
    tokenize = remembering(
        lambda word: tuple([array("i", encode(word)).tobytes() for encode in encoders])
    )

    def compute_metrics(texts: pa.Array) -> pa.Array:
        stats = TextStats.of(texts)
        counts = (
            stats.words.counts,
            stats.word_chars,
            stats.count(SYMBOLS),
            stats.n_dup_lines,
            stats.n_repeat_words,
        )
        script = np.array(list(_SCRIPT_LEAD_BYTES))[
            np.argmax(
                [stats.count(lead_bytes) for lead_bytes in _SCRIPT_LEAD_BYTES.values()],
                axis=0,
            )
        ]
        packed_ids = list(
            chain.from_iterable(map(tokenize, as_list(stats.words.vocabulary)))
        )
        by_vocabulary = [
            _compute_chunk_metrics(stats, packed_ids[index :: len(vocab_files)], mask)
            for index, mask in enumerate(fallback_masks)
        ]
        metrics = np.stack(by_vocabulary, axis=-1).tolist()
        return to_struct_array(
            **dict(zip(BASE_COUNT_COLUMNS, counts)),
            script=script,
            **dict(zip(METRIC_COLUMNS, metrics)),
        )

    return compute_metrics


def compute_text_metrics(docs: DataFrame, vocabulary_paths: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``BASE_COUNT_COLUMNS``, the dominant ``script`` and ``METRIC_COLUMNS`` for each row.

    Each metric is an array with one value per vocabulary (a SentencePiece ``.model`` or a ``.tiktoken``
    rank file). All values are 0 for a text without words. Does not shuffle.
    """
    vocab_files = [
        (path, broadcast_vocabulary(docs.sparkSession, path))
        for path in vocabulary_paths
    ]
    metrics_col = map_texts(
        lambda: _make_metrics_kernel(
            [(path, content.value) for path, content in vocab_files]
        ),
        _METRICS_SCHEMA,
    )
    metrics_df = docs.select("doc_id", "lang", metrics_col.alias("measured"))
    return metrics_df.select("doc_id", "lang", "measured.*")


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    return (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )


def build_reference_bands(
    spark: SparkSession, vocabulary_paths: Sequence[str]
) -> DataFrame:
    """Build corpus-independent ``<metric>_stated`` bands per ``script``, with ``low`` and ``high`` per vocabulary."""
    rows = [
        (None, sentence, script)
        for script, sentences in REFERENCE_TEXTS.items()
        for sentence in sentences
    ]
    metrics_df = compute_text_metrics(
        create_literal_table(spark, rows, "doc_id INT, text STRING, lang STRING"),
        vocabulary_paths,
    )

    def build_band(metric: str, vocab_idx: int) -> Column:
        low, high = REFERENCE_BANDS[metric](
            F.min(F.col(metric)[vocab_idx]), F.max(F.col(metric)[vocab_idx])
        )
        return F.struct(low.alias("low"), high.alias("high"))

    vocab_indices = range(len(vocabulary_paths))
    bands = (
        F.array(*(build_band(metric, index) for index in vocab_indices)).alias(
            f"{metric}_stated"
        )
        for metric in METRIC_COLUMNS
    )
    return metrics_df.groupBy(F.col("lang").alias("script")).agg(*bands)


def fit_bands(
    metrics_df: DataFrame,
    vocabulary_paths: Sequence[str],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Fit a ``<metric>_band`` of ``low`` and ``high`` per vocabulary for each ``lang`` and ``script`` with letters.

    The row with a null ``lang`` covers its entire script. Uses all documents that pass the base rules, with
    duplicates counted once. Metrics are rounded to three decimals, so exact quartiles need only a small histogram.
    """
    valid_df = metrics_df.filter(~_fails_base_rules(rules)).drop("doc_id").distinct()
    exploded_df = valid_df.withColumn(
        "lang", F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    )

    def compute_quartiles(metric: str) -> Column:
        values = (
            F.rint(F.col(metric)[index] * 1000) / 1000
            for index in range(len(vocabulary_paths))
        )
        return F.array(
            *(F.percentile(value, [0.25, 0.5, 0.75]) for value in values)
        ).alias(metric)

    data_weight = (F.col("count") - 1) / (F.col("count") - 1 + rules.stated_documents)

    def fit_metric_bands(metric: str) -> Column:
        def fit_band(quartiles: Column, reference: Column) -> Column:
            half_width = F.greatest(
                rules.spreads * (quartiles[2] - quartiles[0]),
                F.lit(getattr(rules, f"{metric}_margin")),
            )
            empirical = {
                "low": quartiles[1] - half_width,
                "high": quartiles[1] + half_width,
            }
            return F.struct(
                *(
                    (data_weight * bound + (1 - data_weight) * reference[side]).alias(
                        side
                    )
                    for side, bound in empirical.items()
                )
            )

        return F.zip_with(metric, f"{metric}_stated", fit_band).alias(f"{metric}_band")

    quartiles_df = exploded_df.groupBy("script", "lang").agg(
        F.count("*").alias("count"), *map(compute_quartiles, METRIC_COLUMNS)
    )
    reference_bands = F.broadcast(
        build_reference_bands(metrics_df.sparkSession, vocabulary_paths)
    )
    return quartiles_df.join(reference_bands, "script").select(
        "script", "lang", *map(fit_metric_bands, METRIC_COLUMNS)
    )


def apply_quality_rules(
    docs: DataFrame,
    vocabulary_paths: Sequence[str],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns plus ``base_failed``, the ``out_of_band`` metric names and ``kept``.

    Short, null or mostly repetitive texts fail the base rules. The rest are kept if they contain letters
    and every metric is within its band for every vocabulary. Rows with a null ``lang`` use the script-level
    band. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    metrics_df = checkpointed(compute_text_metrics(docs, vocabulary_paths))
    bands = checkpointed(fit_bands(metrics_df, vocabulary_paths, rules))
    bands = broadcast_if_small(
        bands.withColumnsRenamed({"script": "band_script", "lang": "band_lang"})
    )
    join_condition = (F.col("script") == F.col("band_script")) & F.col(
        "lang"
    ).eqNullSafe(F.col("band_lang"))

    def flag_out_of_band(metric: str) -> Column:
        in_band = F.zip_with(
            metric,
            f"{metric}_band",
            lambda value, band: value.between(band["low"], band["high"]),
        )
        return F.when(F.array_contains(in_band, False), metric)

    flagged_df = metrics_df.join(bands, join_condition, "left").select(
        *metrics_df.columns,
        _fails_base_rules(rules).alias("base_failed"),
        F.array_compact(F.array(*map(flag_out_of_band, METRIC_COLUMNS))).alias(
            "out_of_band"
        ),
    )
    passes_band_rules = (F.col("script") != NO_SCRIPT) & (F.size("out_of_band") == 0)
    return flagged_df.withColumn("kept", ~F.col("base_failed") & passes_band_rules)
