"""Tests for order statistics across partitions and the error bounds of approximate jobs."""

import math

import numpy as np
import pytest

from shelfcast.definitions import prepend_shared_ctes
from shelfcast.operators.distributions import exact_median, compute_histograms
from shelfcast.operators.frames import number_distinct
from shelfcast.plans import accuracy, profiling
from tests.comparison import run_sql


@pytest.mark.parametrize(
    ("count", "value"),
    [
        (50_001, "exp(hash(id) / 1e8)"),
        (50_000, "hash(id)"),
        (50_000, "id % 2"),
        (50_000, "if(id % 3 = 0, 0, hash(id))"),
        (50_000, "if(id % 5 = 0, NULL, 7)"),
        (2, "id"),
    ],
)
def test_median_is_exact_after_range_narrowing(spark, count, value):
    df = spark.range(count, numPartitions=7).selectExpr(f"double({value}) AS x")
    assert exact_median(df, "x", max_sorted=20) == np.nanmedian(
        df.toArrow()["x"].to_numpy()
    )


def test_median_of_all_null_column_is_none(spark):
    assert exact_median(spark.range(3).selectExpr("double(NULL) AS x"), "x") is None


def test_histogram_keeps_empty_bins_and_widens_range_for_constant_column(spark):
    df = spark.createDataFrame(
        [(x, 2.0, None) for x in (0.0, 1.0, 4.0)], "x DOUBLE, same DOUBLE, none DOUBLE"
    )
    bins_df = (
        compute_histograms(df, ["x", "same", "none"], 4)
        .orderBy("measure", "bin")
        .select("bin_low", "n_values")
    )
    assert bins_df.collect() == [
        (1.5, 0),
        (1.75, 0),
        (2, 3),
        (2.25, 0),
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_number_distinct_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_distinct(
        session.range(9000).selectExpr("string(id % 3000) AS id"), "id", "code"
    )
    assert dict(numbered_df.collect()) == {
        key: code for code, key in enumerate(sorted(map(str, range(3000))))
    }


def assert_percentiles(estimates_df, values_sql: str, data_dir: str) -> None:
    """Assert that each estimated percentile is within the rank error tolerance.

    ``estimates_df`` must have the grouping columns first, followed by percentile, count and estimate.
    """
    query = f"SELECT * EXCLUDE (x), list(x ORDER BY x) FROM ({values_sql}) WHERE x IS NOT NULL GROUP BY ALL"
    exact_rows = [
        tuple(row.values())
        for row in run_sql(prepend_shared_ctes(query), data_dir).to_pylist()
    ]
    values_by_group = {row[:-1]: row[-1] for row in exact_rows}
    estimate_rows = estimates_df.collect()
    assert {tuple(row[:-3]) for row in estimate_rows} == set(values_by_group)
    for *group, percentile, count, estimate in estimate_rows:
        values = values_by_group[tuple(group)]
        rank = count * percentile / 100
        tolerance = count * 1e-4 + 1
        min_rank = max(math.floor(rank - tolerance), 1)
        max_rank = min(math.ceil(rank + tolerance), count)
        assert count == len(values)
        assert values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9


def test_series_percentiles(spark, medium_dir):
    query = "SELECT unnest(['mean', 'cv', 'zero_share']) AS measure, unnest([mean, cv, zero_share]) AS x FROM profiles"
    assert_percentiles(
        profiling.approx_series_percentiles(spark, medium_dir), query, medium_dir
    )


def test_residual_quantiles(spark, medium_dir):
    query = "SELECT model, segment, error AS x FROM pairs JOIN profiles USING (store_id, item_id)"
    assert_percentiles(
        accuracy.approx_residual_quantiles(spark, medium_dir), query, medium_dir
    )


def test_assortment_counts_stay_within_five_percent(spark, tmp_path):
    spark.range(400_000).selectExpr(
        "string(id % 7) AS store_id",
        "string(id % 50021) AS item_id",
        "date_add(DATE'2020-11-15', int(id % 80)) AS date",
        "id % 11 - 1 AS sales",
    ).write.parquet(f"{tmp_path}/daily_sales.parquet")
    exact_df = spark.sql(f"""
        SELECT period, count(DISTINCT item_id), count(DISTINCT store_id, item_id)
        FROM parquet.`{tmp_path}/daily_sales.parquet`
        LATERAL VIEW explode(array(left(string(date), 7), left(string(date), 4), 'all')) AS period
        WHERE sales > 0 GROUP BY period
    """)
    estimates = {
        row[0]: row[1:]
        for row in profiling.approx_assortment_counts(spark, str(tmp_path)).collect()
    }
    assert estimates == {
        row[0]: pytest.approx(row[1:], rel=0.05) for row in exact_df.collect()
    }
