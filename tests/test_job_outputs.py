"""Tests for the tables and reports that jobs write in addition to the DataFrame they return."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.definitions import load_sql_definition
from shelfcast.jobs import JOBS
from shelfcast.plans import (
    deliveries,
    features,
    preparation,
    profiling,
    quality,
    recursive,
)
from shelfcast.sources.results import read_result
from tests import made_up
from tests.comparison import (
    assert_same_rows,
    read_csv_folder,
    read_parquet_folder,
    run_sql,
)


def report(out_dir: str, name: str) -> list[dict]:
    return read_csv_folder(f"{out_dir}/reports/{name}")


def assert_reports_match_sql(out_dir: str, data_dir: str, names: str) -> None:
    for name in names.split():
        expected = run_sql(load_sql_definition(JOBS[name]), data_dir)
        actual = run_sql(
            f"FROM read_csv('{out_dir}/reports/{name}/*.csv', allow_quoted_nulls = false)",
            data_dir,
        )
        assert_same_rows(actual.cast(expected.schema), expected)


def test_modeling_table_matches_full_panel_filtered_to_scope(
    spark, awkward_dir, tmp_path, out_dir
):
    raw_dir = made_up.write_raw_files(tmp_path / "raw", made_up.make_edge_case_tables())
    modeling_df = preparation.prepare_modeling_table(spark, raw_dir, out_dir)
    scope_filter = "store_id IN ('CA_1', 'TX_1') AND item_id NOT IN ('a', 'b')"
    expected = run_sql(
        f"FROM ({load_sql_definition(preparation.prepare_full_panel)}) WHERE {scope_filter}",
        awkward_dir,
    )
    assert_same_rows(modeling_df, expected)

    keys = [
        (row["store_id"], row["item_id"], row["date"])
        for row in read_parquet_folder(f"{out_dir}/modeling_table")
    ]
    assert keys == sorted(keys)
    assert (
        report(out_dir, "panel_quality")[0].items()
        >= {"n_series": "11", "duplicate_rows": "0"}.items()
    )
    assert {"column_name": "sales", "n_missing": "179"} in report(
        out_dir, "missing_values"
    )


def test_modeling_table_applies_custom_scope(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    scope = preparation.AssortmentScope("FOODS_3", ("NV_5",), date(2013, 6, 1), 2)
    modeling_df = preparation.prepare_modeling_table(
        spark, made_up.write_raw_files(tmp_path / "raw", tables), scope=scope
    )
    june_units = {
        row[0]: sum(row[-30:-1]) for row in tables["sales_wide"] if row[2] == "NV_5"
    }
    top_items = sorted(june_units, key=june_units.get)[-2:]
    actual = (
        modeling_df.groupBy("store_id", "item_id")
        .agg(F.min("date"), F.count("snap"))
        .collect()
    )
    assert sorted(actual) == [
        ("NV_5", item, date(2013, 6, 1), 29) for item in sorted(top_items)
    ]


@pytest.mark.parametrize(
    ("job", "stores"),
    [
        (preparation.prepare_full_panel, ["TX_41"]),
        (preparation.calendar_features, ["TX_41", "WI_1", "ca_1"]),
    ],
)
def test_stores_without_snap_flag_are_reported(
    spark, awkward_dir, out_dir, job, stores
):
    job(spark, awkward_dir, out_dir)
    assert (
        sorted(
            row["store_id"] for row in report(out_dir, "stores_without_benefit_flag")
        )
        == stores
    )


def test_invalid_sales_lines_are_quarantined_and_unknown_labels_reported(
    spark, awkward_dir, out_dir
):
    sales_df = deliveries.load_sales_files(spark, awkward_dir, out_dir)
    assert dict(sales_df.groupBy("item_id").count().collect()) == {
        "A_9": 8,
        'x,"y"': 3,
        "B_1": 2,
    }
    reasons = Counter(
        row["status"]
        for row in read_parquet_folder(f"{out_dir}/quarantined_sales_lines")
    )
    assert reasons == {"bad_number": 4, "missing_key": 2, "bad_shape": 2}
    assert report(out_dir, "unknown_day_labels") == [{"file_id": "1", "d": "d_9000"}]


def test_every_price_line_is_accepted_or_quarantined(spark, awkward_dir, out_dir):
    deliveries.load_price_files(spark, awkward_dir, out_dir)
    reasons = Counter(
        row["status"]
        for row in read_parquet_folder(f"{out_dir}/quarantined_price_lines")
        if row["line_text"]
    )
    assert reasons == {"bad_number": 8, "missing_key": 2, "bad_shape": 4}
    assert len(read_parquet_folder(f"{out_dir}/delivered_prices")) == 8


def test_validation_writes_accepted_reports_and_quarantines_full_invalid_records(
    spark, awkward_dir, out_dir
):
    status_counts = Counter(
        row.status
        for row in quality.validate_sales_reports(spark, awkward_dir, out_dir).collect()
    )
    assert {
        row["status"]: int(row["count"]) for row in report(out_dir, "reports_by_status")
    } == status_counts
    assert (
        len(read_parquet_folder(f"{out_dir}/accepted_reports"))
        == status_counts["accepted"]
    )
    notes = {
        row["status"]: row["note"]
        for row in read_parquet_folder(f"{out_dir}/quarantined_reports")
    }
    assert (
        notes["missing_sales"] == "invalid, so it replaces nothing" and len(notes) == 4
    )


def test_profile_reports_match_standalone_jobs(spark, awkward_dir, out_dir):
    segments_df = profiling.profile_demand(spark, awkward_dir, out_dir)
    assert_same_rows(read_result(spark, f"{out_dir}/segments"), segments_df)
    assert (
        report(out_dir, "overview")[0].items()
        >= {"first_date": "2013-01-01", "n_stores": "6"}.items()
    )
    names = """daily_totals weekday_profile month_profile event_effect event_type_effect
               volatility_threshold segment_summary intermittency_summary series_histograms price_response"""
    assert_reports_match_sql(out_dir, awkward_dir, names)


def test_weight_search_output_is_sorted_by_rank(spark, awkward_dir, out_dir):
    recursive.recursive_weight_search(
        spark, awkward_dir, out_dir, weights_pct=(10, 90), folds=2
    )
    assert [row["rank"] for row in read_csv_folder(f"{out_dir}/weight_search")] == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_every_series_is_forecast_recursively_or_reported(spark, awkward_dir, out_dir):
    forecast_keys = {
        row[:2]
        for row in recursive.recursive_forecast(spark, awkward_dir, out_dir).collect()
    }
    skipped_keys = {
        (row["store_id"], row["item_id"])
        for row in report(out_dir, "unforecastable_series")
    }
    assert forecast_keys ^ skipped_keys == {
        row[:2] for row in made_up.make_edge_case_tables()["daily_sales"]
    }


def test_incomplete_covariates_are_reported(spark, awkward_dir, out_dir):
    incomplete_rows = (
        features.horizon_covariates(spark, awkward_dir, out_dir)
        .filter("NOT complete")
        .collect()
    )
    reported_keys = [
        tuple(row.values()) for row in report(out_dir, "incomplete_covariates")
    ]
    assert sorted(reported_keys) == sorted(
        (row.store_id, row.item_id, str(row.date)) for row in incomplete_rows
    )
