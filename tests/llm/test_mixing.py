"""Tests that Poisson resampling matches the target source shares, is deterministic and shuffles its output."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import mixing, queries
from shelfcast.llm.mixing import (
    plan_copy_ranges,
    compute_mixing_rates,
    poisson_quantiles,
    resample_documents,
)
from tests.llm.corpus import read_table_rows


@pytest.fixture
def docs(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' END AS source"
    )
    return spark.range(21_000).selectExpr(
        "id AS doc_id", "'some text' AS text", source_expr
    )


@pytest.mark.parametrize("mean", [0.01, 1.0, 7.5])
def test_poisson_quantiles_invert_cdf(mean):
    cdf = list(
        accumulate(
            math.exp(-mean) * mean**count / math.factorial(count) for count in range(60)
        )
    )
    probabilities = np.linspace(0, 0.9999, 500)
    assert poisson_quantiles(mean, probabilities).tolist() == [
        sum(cdf_value <= p for cdf_value in cdf) for p in probabilities
    ]


def test_poisson_quantiles_handle_extreme_means():
    probabilities = (np.arange(10_000) + 0.5) / 10_000
    counts = poisson_quantiles(50_000.0, probabilities)
    assert (counts.mean(), counts.var()) == pytest.approx((50_000, 50_000), rel=0.01)
    assert not poisson_quantiles(0.0, probabilities).any()


def test_temperature_sampling_shares_scale_with_sqrt_of_source_size(docs):
    rates = {row.source: row for row in compute_mixing_rates(docs).collect()}
    assert [
        rates[source].target_share for source in ("web", "books", None)
    ] == pytest.approx([4 / 7, 2 / 7, 1 / 7])
    assert [rates[source].rate for source in ("web", "books", None)] == pytest.approx(
        [0.75, 1.5, 3]
    )


def test_mixture_matches_explicit_weights_and_is_shuffled(docs):
    mixture = resample_documents(
        docs, compute_mixing_rates(docs, {"web": 1, None: 3}, epochs=2)
    ).collect()
    assert Counter(row.source for row in mixture) == pytest.approx(
        {"web": 10_500, None: 31_500}, rel=0.03
    )
    assert len({(row.doc_id, row["copy"]) for row in mixture}) == len(mixture)
    assert sum(row.source == "web" for row in mixture[:1000]) == pytest.approx(
        250, abs=60
    )


def test_resampling_depends_on_seed_but_not_partitioning(docs):
    rates = compute_mixing_rates(docs)
    baseline = set(resample_documents(docs, rates).collect())
    assert set(resample_documents(docs.repartition(5), rates).collect()) == baseline
    assert set(resample_documents(docs, rates, seed=1).collect()) != baseline


def test_source_mixture_preserves_approximate_row_count(spark, medium_dir):
    assert queries.source_mixture(spark, medium_dir).count() == pytest.approx(
        1000, rel=0.12
    )


def test_zero_and_negative_weights(docs):
    assert resample_documents(
        docs, compute_mixing_rates(docs, {"absent": 1.0})
    ).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        compute_mixing_rates(docs, {"web": -1})


def test_source_mixture_matches_reference_implementation(spark, small_dir):
    def hash_int(value, n_bytes, seed):
        return xxhash.xxh64_intdigest(value.to_bytes(n_bytes, "little"), seed)

    rows = read_table_rows(small_dir, "documents")
    source_sizes = Counter()
    expected = []
    for row in rows:
        source_sizes[row["source"]] += len(row["text"].encode()) + 1
    for row in rows:
        rate = (
            source_sizes.total()
            / math.sqrt(source_sizes[row["source"]])
            / sum(map(math.sqrt, source_sizes.values()))
        )
        doc_hash = hash_int(row["doc_id"], 8, hash_int(0, 4, 42))
        cdf = accumulate(
            math.exp(-rate) * rate**count / math.factorial(count) for count in range(60)
        )
        copies = range(sum(cdf_value <= doc_hash / 2**64 for cdf_value in cdf))
        expected += [
            (*row.values(), copy, hash_int(copy, 4, hash_int(doc_hash, 8, 42)))
            for copy in copies
        ]
    actual = [
        (*row[:-1], row.shuffle_key % 2**64)
        for row in queries.source_mixture(spark, small_dir).collect()
    ]
    assert sorted(actual) == sorted(expected)


def test_heavily_upsampled_source_is_spread_across_partitions(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "_FAN_OUT", 8)
    docs = docs.union(spark.sql("SELECT -1L, 'some text', 'tiny'"))
    rates = compute_mixing_rates(docs, {"tiny": 9, "web": 1})
    copy_ranges = (
        plan_copy_ranges(docs, rates)
        .withColumn("task", F.spark_partition_id())
        .filter("row.source = 'tiny'")
    )
    partition_stats = (
        copy_ranges.groupBy("task")
        .agg(F.expr("sum(end - first)"), F.expr("max(end - first)"))
        .collect()
    )
    assert len(partition_stats) == 8 and all(
        1500 < total < 3500 and max_range_size == 16
        for _, total, max_range_size in partition_stats
    )
    copies = [
        row["copy"]
        for row in resample_documents(docs, rates).filter("source = 'tiny'").collect()
    ]
    assert sorted(copies) == list(range(len(copies))) and len(copies) == pytest.approx(
        18_901, rel=0.03
    )


def test_copies_of_duplicate_rows_are_adjacent(docs):
    duplicated_df = docs.filter("doc_id < 50").union(docs.filter("doc_id < 50"))
    mixture = resample_documents(
        duplicated_df, compute_mixing_rates(duplicated_df)
    ).collect()
    assert mixture and mixture[::2] == mixture[1::2]
