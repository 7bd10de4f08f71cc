"""Tests for column expressions against hand-computed values and Python reference implementations."""

import csv
import io
from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import arrays, metrics, text
from shelfcast.functions.numbers import clip_at_zero, finite_or_null


def apply_column_function(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def compute_scores(spark, pairs):
    return (
        spark.createDataFrame(pairs, "sales BIGINT, sales_pred DOUBLE")
        .agg(*metrics.error_metrics())
        .first()
    )


def test_metrics_ignore_pairs_with_nulls(spark):
    pairs = [(0, 1.0), (2, 2.0), (4, 2.0), (10, 7.0), (None, 5.0), (100, None)]
    assert tuple(compute_scores(spark, pairs)) == pytest.approx(
        (4, 1.870829, 1.5, 0.375)
    )


def test_wape_is_null_when_sales_are_zero(spark):
    assert tuple(compute_scores(spark, [(0, 2.0)])) == (1, 2.0, 2.0, None)


def test_fill_gaps_handles_all_null_patterns(spark):
    def fill_gaps_reference(values):
        non_null = [value for value in values if value is not None]
        result = []
        for value in values if non_null else []:
            result.append(value if value is not None else (result or non_null[:1])[-1])
        return result

    patterns = [
        pattern
        for length in range(6)
        for pattern in product([True, False], repeat=length)
    ]
    cases = [
        [position if has_value else None for position, has_value in enumerate(pattern)]
        for pattern in patterns
    ]
    assert apply_column_function(spark, arrays.fill_gaps, cases, "ARRAY<INT>") == [
        fill_gaps_reference(case) for case in cases
    ]


def test_take_last_returns_short_arrays_unchanged(spark):
    assert apply_column_function(
        spark, lambda v: arrays.take_last(v, 2), [[], [1], [1, 2, 3]], "ARRAY<INT>"
    ) == [[], [1], [2, 3]]


def test_clip_at_zero_and_finite_or_null_preserve_nulls(spark):
    values = [-1.5, 2.0, None, float("nan"), float("inf"), float("-inf")]
    cleaned = apply_column_function(
        spark, lambda value: clip_at_zero(finite_or_null(value)), values, "DOUBLE"
    )
    assert cleaned == [0.0, 2.0, None, None, None, None]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trips_with_csv_writer(spark, quoting):
    records = [
        list(fields)
        for fields in product(["", "a", " é ", ",", '"', '","', "\\"], repeat=3)
    ]
    records.append(
        ['long, "quoted"' * 2000] + [str(number) for number in range(20_000)]
    )
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        apply_column_function(
            spark, text.csv_fields, buffer.getvalue().splitlines(), "STRING"
        )
        == records
    )


def test_csv_fields_returns_null_for_malformed_quoting(spark):
    # These lines are intentionally malformed.
    assert (
        apply_column_function(
            spark,
            text.csv_fields,
            ['"open,1', 'a"b,1', '"a"b,1', ' "a",1', '"""'],
            "STRING",
        )
        == [None] * 5
    )


def test_integers_are_parsed_strictly(spark):
    values = [
        "-9223372036854775808",
        "007",
        "9223372036854775808",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "-",
        "٣",
    ]
    assert (
        apply_column_function(spark, text.signed_integer, values, "STRING")
        == [-(2**63), 7] + [None] * 7
    )
