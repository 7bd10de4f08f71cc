"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import JOBS
from shelfcast.operators.frames import broadcast_if_small
from shelfcast.operators.series import filter_series
from shelfcast.plans.inputs import InputTables
from shelfcast.plans.preparation import START_DATE, WATCH_LIST


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("wide_to_long", 1),
        ("lag_rolling_features", 1),
        ("series_intermittency", 1),
        ("seasonal_components", 1),
        ("daily_prices", 2),
        ("price_response", 2),
        ("training_table", 2),
        ("forecast_readiness", 2),
    ],
)
def test_each_fact_table_is_shuffled_once_after_partial_aggregation(
    spark, small_dir, plan_of, name, shuffles
):
    plan = plan_of(JOBS[name](spark, small_dir))
    exchanges = re.findall(r"- Exchange (\w+\(\w+).*\n.*?- (\w+)", plan)
    assert len(exchanges) == shuffles
    assert all(
        key == "hashpartitioning(store_id" and child.endswith("Aggregate")
        for key, child in exchanges
    )
    assert not re.search("Cartesian|NestedLoop|Window|BatchEvalPython", plan)


def test_forecasts_are_aggregated_by_run_before_joining_sales(
    spark, small_dir, plan_of
):
    plan = plan_of(JOBS["series_accuracy"](spark, small_dir))
    exchanges = re.findall(r"- Exchange \w+\((\w+).*\n.*?- (\w+)", plan)
    assert sorted(key for key, _ in exchanges) == ["model", "store_id", "store_id"]
    assert all(child.endswith("Aggregate") for _, child in exchanges)
    assert not re.search("Cartesian|NestedLoop|Window|BatchEvalPython", plan)


@pytest.mark.parametrize("name", ["weekly_total_accuracy"])
def test_sales_and_forecasts_are_scanned_once(spark, small_dir, plan_of, name):
    assert plan_of(JOBS[name](spark, small_dir)).count("FileScan") == 2


def test_series_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    filtered_df = filter_series(
        InputTables(spark, small_dir).wide_series(START_DATE), *WATCH_LIST
    )
    assert re.search(
        r"PushedFilters: .*In\(store_id.*In\(item_id", plan_of(filtered_df, "formatted")
    )


def test_scoring_pushes_down_date_filter_and_prunes_columns(spark, small_dir, plan_of):
    plan = plan_of(JOBS["forecast_accuracy"](spark, small_dir), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date", plan)
    assert "loaded_at" not in plan


def test_top_items_applies_partial_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(JOBS["top_items"](spark, small_dir))
    )


def test_each_series_is_fitted_once(spark, small_dir, plan_of):
    assert (
        plan_of(JOBS["seasonal_components"](spark, small_dir)).count("ArrowEvalPython")
        == 1
    )


def test_feature_codegen_stays_below_jit_method_size_limit(spark, small_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        plan_of(JOBS["training_table"](session, small_dir), "codegen"),
    )
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize(
    ("lookup_rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of, lookup_rows, join):
    lookup_df = broadcast_if_small(
        spark.range(lookup_rows).withColumn("found", F.lit(True)), max_rows=10
    )
    assert join in plan_of(spark.range(100).join(lookup_df, "id", "left"))


def test_spike_detection_avoids_sort_and_window(spark, awkward_dir, plan_of):
    assert not re.search(
        r"- (Sort|Window) ", plan_of(JOBS["sales_spikes"](spark, awkward_dir))
    )
