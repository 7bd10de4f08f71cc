"""Tests that the training sample is size-limited, deduplicated and independent of partitioning."""

from collections import Counter

import pytest

from shelfcast.llm.labelled import sample_labelled_documents
from tests.llm.corpus import make_documents, generate_text

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def test_removes_exact_duplicates_and_downweights_near_duplicates(spark):
    unique_texts = [generate_text(80, seed) for seed in range(20)]
    near_duplicates = [f"{generate_text(2000, 'shared')} ending{i}" for i in range(40)]
    docs = make_documents(
        spark,
        [
            *unique_texts,
            *[unique_texts[0]] * 40,
            *near_duplicates,
            "unlabelled",
            "mislabelled",
        ],
    )
    labels = spark.createDataFrame(
        list(enumerate([0] * 60 + [1] * 40 + [None, 2])) * 2, LABELS_SCHEMA
    )
    sample = sample_labelled_documents(
        docs.union(docs), labels, max_examples=1000
    ).collect()
    assert Counter(row.text for row in sample if row.label == 0) == Counter(
        unique_texts
    )
    assert sorted(row.text for row in sample if row.label == 1) == sorted(
        near_duplicates
    )
    assert [
        sum(row.weight for row in sample if row.label == label) for label in (0, 1)
    ] == pytest.approx([20, 1])


def test_texts_with_shared_footer_are_retained_and_keep_their_weight(spark):
    texts = [
        f"{generate_text(100, doc_id)} {generate_text(100, ('footer', doc_id % 10))}"
        for doc_id in range(500)
    ] + ["", "a", "b"]
    labels = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(len(texts))], LABELS_SCHEMA
    )
    sample = sample_labelled_documents(
        make_documents(spark, texts), labels, max_examples=len(texts)
    ).collect()
    assert (
        sorted(row.text for row in sample) == sorted(texts)
        and sum(row.weight for row in sample) > 0.9 * 503
    )


def test_sample_respects_max_examples_and_is_independent_of_partitioning(spark):
    docs = make_documents(spark, [generate_text(30, seed) for seed in range(300)])
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(300)], LABELS_SCHEMA
    )
    sample, repartitioned_sample = (
        sorted(sample_labelled_documents(df, labels, 25).collect())
        for df in (docs, docs.repartition(5))
    )
    assert len(sample) == 25 and sample == repartitioned_sample
