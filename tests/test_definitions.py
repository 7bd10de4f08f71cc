"""Tests that every job with an exact result returns the same rows as its SQL definition."""

import pytest

from shelfcast.definitions import has_sql_definition, load_sql_definition
from shelfcast.jobs import JOBS
from tests import made_up
from tests.comparison import assert_same_rows, run_sql

EXACT_JOBS = [name for name, job in JOBS.items() if has_sql_definition(job)]


def check(spark, job_name: str, data_dir: str) -> None:
    assert_same_rows(
        JOBS[job_name](spark, data_dir),
        run_sql(load_sql_definition(JOBS[job_name]), data_dir),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_definition(spark, request, name, folder):
    check(spark, name, request.getfixturevalue(folder))


@pytest.mark.parametrize(
    "name",
    [
        "panel_quality_report",
        "intermittency_summary",
        "weekday_profile",
        "upsert_daily_sales",
        "date_series_matrix",
        "publish_series_tables",
        "panel_lookup",
    ],
)
def test_empty_tables(spark, tmp_path, name):
    check(
        spark,
        name,
        made_up.write_tables(
            tmp_path, dict.fromkeys(made_up.make_edge_case_tables(), [])
        ),
    )


@pytest.mark.parametrize("n_days", [20, 70])
@pytest.mark.parametrize(
    "name", ["holdout_split", "recursive_forecast", "forecast_readiness"]
)
def test_short_history_with_holdout_day_missing_from_calendar(
    spark, tmp_path, name, n_days
):
    tables = made_up.make_edge_case_tables()
    tables["daily_sales"] = [
        row for row in tables["daily_sales"] if row[2] >= made_up.SALES_DAYS[-n_days]
    ]
    tables["retail_calendar"] = [
        row for row in tables["retail_calendar"] if row[0] != made_up.HOLDOUT[5]
    ]
    check(spark, name, made_up.write_tables(tmp_path, tables))
