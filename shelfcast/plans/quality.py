"""Data quality and forecast readiness checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import reports
from shelfcast.operators.horizons import (
    HORIZON_DAYS,
    build_forecast_origins,
    get_holdout_horizon,
)
from shelfcast.operators.quality import find_date_gaps, count_nulls, summarize_quality
from shelfcast.operators.readiness import build_readiness_report
from shelfcast.plans.inputs import InputTables
from shelfcast.sources.results import write_reports, write_table
from shelfcast.workspace import checkpointed, run_in_parallel, new_scratch_path

__all__ = [
    "panel_quality_report",
    "missing_value_counts",
    "series_gaps",
    "forecast_readiness",
    "validate_sales_reports",
]


def panel_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily sales as stored: size, date range, duplicate keys, incomplete series and zeros."""
    return summarize_quality(InputTables(spark, data_dir).sales)


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls remaining in each panel column after the joins and the price fill."""
    return count_nulls(InputTables(spark, data_dir).panel())


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps within each series. Lags are row-based, so gaps distort them."""
    return find_date_gaps(InputTables(spark, data_dir).sales)


def forecast_readiness(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Report whether a recursive model can forecast each series' holdout, with the reason if it cannot."""
    inputs = InputTables(spark, data_dir)
    return build_readiness_report(
        build_forecast_origins(
            inputs.packed_panel(), get_holdout_horizon(inputs.dates, horizon)
        )
    )


def validate_sales_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each report in the sales feed a status: accepted, superseded, or the check it failed.

    Writes ``accepted_reports``, ``quarantined_reports`` and the count per status.
    """
    out_dir = out_dir or new_scratch_path(spark, "validated_reports")
    checked_reports = InputTables(spark, data_dir).checked_reports()
    accepted_reports, _ = run_in_parallel(
        spark,
        [
            partial(
                write_table,
                reports.select_latest_valid_reports(checked_reports),
                f"{out_dir}/accepted_reports",
            ),
            partial(
                write_table,
                reports.filter_invalid_reports(checked_reports).distinct(),
                f"{out_dir}/quarantined_reports",
            ),
        ],
    )
    statuses = checkpointed(reports.classify_reports(checked_reports, accepted_reports))
    write_reports(out_dir, reports_by_status=statuses.groupBy("status").count())
    return statuses
