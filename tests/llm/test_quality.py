"""Tests for the quality classifier: held-out accuracy, feature interactions and data leakage."""

import math
import string
from bisect import bisect_left
from collections import Counter
from itertools import pairwise
from pathlib import Path
from statistics import mean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import queries
from shelfcast.llm.additive_model import AdditiveModel, BoostingParams
from shelfcast.llm.quality import FEATURES, QualityModel, extract_text_features
from tests.llm.corpus import (
    make_documents,
    collect_by_doc_id,
    generate_text,
    read_table_rows,
    split_words,
)


def test_extracts_features_from_short_text():
    features = dict(
        zip(
            FEATURES,
            extract_text_features(pa.array(["", "Go go go 42!\nGo go go 42!"]))[1],
        )
    )
    assert features["n_words"] == 8 and features["words_per_line"] == 4
    assert (
        features["stutter_share"] == 2 / 8 and features["distinct_word_share"] == 3 / 8
    )
    assert features["digit_share"] == 4 / 18 and features["duplicate_line_share"] == 0.5
    assert not extract_text_features(pa.array([""])).any()


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def fit_and_evaluate(n_pairs):
        model = AdditiveModel.fit(
            features[:3000], labels[:3000], BoostingParams(rounds=20, n_pairs=n_pairs)
        )
        return model, np.mean((model.predict(features[3000:]) > 0.5) == labels[3000:])

    model, accuracy = fit_and_evaluate(1)
    assert (1, 3) in model.tables and accuracy > 0.9
    assert fit_and_evaluate(0)[1] < 0.6


def test_held_out_accuracy(spark, medium_dir):
    label_by_doc_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in rows
                if row.held_out and label_by_doc_id.get(row.doc_id) == label
            )
            > 0.9
        )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_scores_ignore_held_out_labels_other_columns_and_row_order(
    spark, small_dir, tmp_path, query, label
):
    scores = collect_by_doc_id(query(spark, small_dir))
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    modified_tables = {
        "labels": [
            row | {label: row[label] ^ (row["doc_id"] in held_out_ids)}
            for row in read_table_rows(small_dir, "labels")
        ],
        "documents": [
            row | {"lang": "xx", "source": "other"}
            for row in read_table_rows(small_dir, "documents")
        ],
    }
    for name, rows in modified_tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows[::-1]), Path(tmp_path, f"{name}.parquet")
        )
    assert collect_by_doc_id(query(spark, str(tmp_path))) == scores


def test_scores_default_to_half_without_valid_labels(spark):
    docs = make_documents(spark, [None, generate_text(50, 0)])
    model = QualityModel.fit(
        docs,
        spark.createDataFrame(
            [(0, None), (None, 1), (1, 7)], "doc_id BIGINT, label INT"
        ),
    )
    assert [row.score for row in model.score(docs).collect()] == [0.5, 0.5]
    assert ("symbol_share",) in model.tables()


def reference_features(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    chars = "".join(words)
    n_bytes = len(text.encode())
    char_classes = [
        "#*$%&|<>",
        string.digits,
        string.ascii_uppercase,
        string.punctuation,
        "!?",
        ".",
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    word_counts = (
        sum(len(word) <= 3 for word in words),
        len(set(words)),
        sum(a == b for a, b in pairwise(words)),
    )
    return [
        *(
            sum(char in char_class for char in chars) / len(chars)
            for char_class in char_classes
        ),
        sum(not char.isascii() for char in chars) / len(chars),
        len(words),
        len(chars) / len(words),
        *(count / len(words) for count in (*word_counts, len(repeated_positions))),
        len(words) / len(lines),
        (len(lines) - len(set(lines))) / len(lines),
        -sum(
            count / n_bytes * math.log2(count / n_bytes)
            for count in Counter(text.encode()).values()
        ),
    ]


def test_quality_scores_match_reference_implementation(spark, small_dir):
    labels = queries.QUALITY_SPLIT.training_labels(spark, small_dir)
    model = QualityModel.fit(queries.documents(spark, small_dir), labels).additive
    scores = {
        row.doc_id: row.score
        for row in queries.quality_scores(spark, small_dir).collect()
    }
    for row in read_table_rows(small_dir, "documents"):
        bins = [
            bisect_left(edges, value - 1e-12)
            for edges, value in zip(model.edges, reference_features(row["text"]))
        ]
        cells = {
            term: tuple(bins[feature] // 4 ** (len(term) - 1) for feature in term)
            for term in model.tables
        }
        logit = model.intercept + sum(
            model.tables[term][cell] for term, cell in cells.items()
        )
        assert scores[row["doc_id"]] == pytest.approx(1 / (1 + math.exp(-logit)))
