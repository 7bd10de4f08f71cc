"""An interpretable text quality classifier with a human-readable lookup table for each feature."""

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.additive_model import AdditiveModel, BoostingParams
from shelfcast.llm.labelled import sample_labelled_documents
from shelfcast.llm.model_files import load_model_fields, save_model_fields
from shelfcast.llm.text import map_texts, run_start_mask
from shelfcast.llm.text_stats import SYMBOLS, TextStats

# Each of these features is the fraction of characters in words that belong to the given class.
_CHARACTER_CLASSES = {
    "symbol_share": SYMBOLS,
    "digit_share": digits.encode(),
    "capital_share": ascii_uppercase.encode(),
    "punctuation_share": punctuation.encode(),
    "exclamation_share": b"!?",
    "full_stop_share": b".",
    "non_ascii_share": bytes(range(0xC2, 0xF5)),
}
FEATURES = [
    *_CHARACTER_CLASSES,
    "n_words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "stutter_share",
    "repeat_word_share",
    "words_per_line",
    "duplicate_line_share",
    "byte_entropy",
]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    stats = TextStats.of(texts)
    words = stats.words
    n_words, n_chars, n_lines = (
        np.maximum(count, 1)
        for count in (words.counts, stats.word_chars, stats.n_lines)
    )
    doc_word_keys = words.owner * len(words.vocabulary) + words.ids
    byte_probs = stats.byte_counts / np.maximum(
        stats.byte_counts.sum(axis=1, keepdims=True), 1
    )
    features = {
        name: stats.count(char_class) / n_chars
        for name, char_class in _CHARACTER_CLASSES.items()
    } | {
        "n_words": words.counts,
        "mean_word_length": stats.word_chars / n_words,
        "short_word_share": words.total(
            pc.utf8_length(words.vocabulary).to_numpy() <= 3
        )
        / n_words,
        "distinct_word_share": np.bincount(
            words.owner, run_start_mask(np.sort(doc_word_keys)), len(texts)
        )
        / n_words,
        "stutter_share": np.bincount(
            words.owner, ~run_start_mask(doc_word_keys), len(texts)
        )
        / n_words,
        "repeat_word_share": stats.n_repeat_words / n_words,
        "words_per_line": words.counts / n_lines,
        "duplicate_line_share": stats.n_dup_lines / n_lines,
        "byte_entropy": -(
            byte_probs * np.log2(np.where(byte_probs > 0, byte_probs, 1))
        ).sum(axis=1),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _extract_features_arrow(texts: pa.Array) -> pa.Array:
    return pa.array(extract_text_features(texts).tolist())


@dataclass(frozen=True)
class QualityModel:
    """An additive model over ``FEATURES``. Scores depend only on the document text."""

    additive: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        params: BoostingParams = BoostingParams(),
    ) -> "QualityModel":
        """Train on the full text of at most ``max_examples`` documents whose ``label`` is 0 or 1.

        Features are computed in Spark, so no text is collected to the driver. With no examples, every score is 0.5.
        """
        features = map_texts(lambda: _extract_features_arrow, "array<double>").alias(
            "features"
        )
        sample = sample_labelled_documents(docs, labels, max_examples).select(
            "order", "label", "weight", features
        )
        sample = sample.toArrow().sort_by("order")
        feature_matrix = (
            pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
        )
        return cls(
            AdditiveModel.fit(
                feature_matrix,
                sample["label"].to_numpy(),
                params,
                sample["weight"].to_numpy(),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        fields = load_model_fields(spark, path, cls)
        if fields["features"] != FEATURES:
            raise ValueError(f"The model at {path} was fitted to other features.")
        tables = {tuple(term): np.array(table) for term, table in fields["tables"]}
        return cls(
            AdditiveModel(
                list(map(np.array, fields["edges"])), fields["intercept"], tables
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        fields = vars(self.additive) | {"tables": list(self.additive.tables.items())}
        save_model_fields(spark, path, type(self), features=FEATURES, **fields)

    def tables(self) -> dict[tuple[str, ...], np.ndarray]:
        """Return the per-bin log-odds contribution of each feature or feature pair."""
        return {
            tuple(FEATURES[index] for index in term): table
            for term, table in self.additive.tables.items()
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality.

        Requires no shuffle. Null or empty text is scored with all features set to 0. Duplicate rows are
        preserved, other columns are ignored, and empty input returns no rows.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.additive.predict(extract_text_features(texts)))

        return docs.select(
            "doc_id", map_texts(lambda: score_batch, "double").alias("score")
        )
