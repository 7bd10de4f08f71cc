"""Tests for the toxicity model: held-out accuracy and generalization to unseen misspellings."""

import math
import re
import tracemalloc
from collections import Counter
from statistics import mean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfcast.llm import queries, toxicity
from shelfcast.llm.text import HASH_MULTIPLIER
from shelfcast.llm.toxicity import ToxicityModel, ToxicityParams
from tests.llm.corpus import (
    make_documents,
    collect_by_doc_id,
    generate_text,
    read_table_rows,
)

# Synthetic insults for testing.
INSULTS = ["grobnitwit", "flumphead", "zwackjob"]


def make_toxic_text(seed, insult):
    return " ".join(f"{generate_text(30, (seed, part))} {insult}" for part in range(3))


def make_labels(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id BIGINT, label INT")


def test_detects_unseen_misspellings_via_shared_subwords(spark):
    texts = [generate_text(90, seed) for seed in range(150)] + [
        make_toxic_text(seed, INSULTS[seed % 3]) for seed in range(45)
    ]
    model = ToxicityModel.fit(
        make_documents(spark, texts), make_labels(spark, [0] * 150 + [1] * 45)
    )
    misspelled_texts = [
        make_toxic_text("new", word)
        for word in ("grobnitwitt", "FLUMPHEADS!", "zzwackjob")
    ]
    clean_texts = [
        None,
        "",
        "word",
        generate_text(90, "new"),
        generate_text(20_000, "long"),
    ]
    docs = make_documents(spark, misspelled_texts + clean_texts)
    assert [row.score >= 0.5 for row in collect_by_doc_id(model.score(docs))] == [
        True
    ] * 3 + [False] * 5
    assert [
        row.text for row in collect_by_doc_id(model.drop_toxic(docs))
    ] == clean_texts


def test_word_in_both_classes_is_scored_by_relative_frequency(spark):
    clean_texts = [f"{generate_text(600, seed)} {INSULTS[0]}" for seed in range(100)]
    texts = clean_texts + [make_toxic_text(seed, INSULTS[0]) for seed in range(12)]
    model = ToxicityModel.fit(
        make_documents(spark, texts), make_labels(spark, [0] * 100 + [1] * 12)
    )
    docs = make_documents(
        spark,
        [
            make_toxic_text("new", INSULTS[0]),
            f"{generate_text(600, 'new')} {INSULTS[0]}",
            generate_text(90, "new"),
        ],
    )
    assert [row.score >= 0.5 for row in collect_by_doc_id(model.score(docs))] == [
        True,
        False,
        False,
    ]


def test_fit_is_independent_of_partitioning(spark):
    docs = make_documents(
        spark,
        [generate_text(300, seed) for seed in range(40)]
        + [make_toxic_text(0, word) for word in INSULTS],
    )
    labels = make_labels(spark, [0] * 40 + [1] * 3)
    baseline_model, repartitioned_model = (
        ToxicityModel.fit(docs.repartition(n_partitions), labels)
        for n_partitions in (1, 7)
    )
    assert (
        len(baseline_model.dictionary)
        and baseline_model.embeddings.tolist()
        == repartitioned_model.embeddings.tolist()
    )


def test_held_out_accuracy(spark, medium_dir):
    label_by_doc_id = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (
        mean(
            row.predicted
            for row in rows
            if row.held_out and label_by_doc_id.get(row.doc_id) == 1
        )
        >= 0.6
    )
    assert (
        mean(
            row.predicted
            for row in rows
            if row.held_out and label_by_doc_id.get(row.doc_id) == 0
        )
        < 0.03
    )


def test_drops_no_rows_when_trained_without_toxic_labels(spark):
    docs = make_documents(spark, [generate_text(50, 0), make_toxic_text(0, INSULTS[0])])
    for labels in ([], [0, None]):
        assert (
            ToxicityModel.fit(docs, make_labels(spark, labels)).drop_toxic(docs).count()
            == 2
        )


def reference_hash_buckets(text):
    """Yield the hash buckets for each word in the text and its character n-grams."""
    for word in re.findall(r"[^\W_]+", (text or "").lower()):
        ngrams = [
            f"<{word}>"[start : start + n]
            for n in (3, 4, 5, 6)
            for start in range(len(word) + 3 - n)
        ]
        hashes = [
            sum(
                ord(char) * int(HASH_MULTIPLIER) ** power
                for power, char in enumerate(ngram[::-1])
            )
            for ngram in ngrams
        ]
        yield from (
            hash_value * int(HASH_MULTIPLIER) % 2**64 >> 42
            for hash_value in [xxhash.xxh3_64_intdigest(word.encode()), *hashes]
        )


def test_toxicity_scores_match_reference_implementation(spark, medium_dir):
    model = queries.train_toxicity_model(spark, medium_dir)
    index_by_bucket = {
        bucket: index for index, bucket in enumerate(model.dictionary.tolist(), 1)
    }
    scores = {
        row.doc_id: row.score
        for row in queries.toxicity_scores(spark, medium_dir).collect()
    }
    docs = [
        row
        for row in read_table_rows(medium_dir, "documents")
        if len(row["text"]) < 700
    ]
    for row in docs:
        vectors = model.embeddings[
            [0] * 800
            + [
                index_by_bucket.get(bucket, 0)
                for bucket in reference_hash_buckets(row["text"])
            ]
        ]
        clean_logit, toxic_logit = vectors.mean(axis=0) @ model.output
        assert scores[row["doc_id"]] == pytest.approx(
            1 / (1 + math.exp(clean_logit - toxic_logit))
        )
    assert {scores[row["doc_id"]] > 0.5 for row in docs} == {True, False}


def test_chunked_counting_matches_reference_and_bounds_memory(monkeypatch):
    texts = [
        "",
        generate_text(900, 0),
        "short",
        generate_text(300, 1).replace(" ", "\n"),
    ]
    monkeypatch.setattr(toxicity, "_COUNTING_CHUNK_BYTES", 500)
    bags = toxicity._Bags.of(pa.array(texts))
    expected = Counter(
        (text_index, bucket)
        for text_index, text in enumerate(texts)
        for bucket in reference_hash_buckets(text)
    )
    assert dict(zip(zip(bags.text, bags.bucket), bags.count)) == expected

    monkeypatch.undo()
    long_text = pa.array([generate_text(20_000, 0) * 50])
    tracemalloc.start()
    toxicity._Bags.of(long_text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 60 << 20


def test_mini_batch_training_learns_all_insults_with_same_dictionary(spark):
    # Additional synthetic insults, each too rare to appear in every batch.
    insults = [
        "".join(np.random.default_rng(seed).choice(list("zxqkjhy"), 9))
        for seed in range(30)
    ]
    texts = [generate_text(90, seed) for seed in range(300)] + [
        make_toxic_text(seed, insults[seed % 30]) for seed in range(120)
    ]
    docs = make_documents(spark, texts)
    labels = make_labels(spark, [0] * 300 + [1] * 120)
    full_batch_model, mini_batch_model = (
        ToxicityModel.fit(docs, labels, ToxicityParams(batch_entries=size))
        for size in (10**6, 300)
    )
    assert (
        len(full_batch_model.dictionary) > 700
        and mini_batch_model.dictionary.tolist() == full_batch_model.dictionary.tolist()
    )
    unseen_texts = pa.array(
        [make_toxic_text("new", insult) for insult in insults]
        + [generate_text(90, -seed) for seed in range(1, 31)]
    )
    assert (mini_batch_model.kernel()(unseen_texts).to_numpy() >= 0.5).tolist() == [
        True
    ] * 30 + [False] * 30
