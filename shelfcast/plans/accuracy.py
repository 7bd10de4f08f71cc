"""Accuracy evaluation and error analysis jobs for issued forecasts.

Every job accepts a ``forecasts_path`` to evaluate saved runs, such as ``tree_forecasts``, instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.operators import accuracy
from shelfcast.operators.calendar import with_event_flag
from shelfcast.operators.distributions import compute_approx_percentiles
from shelfcast.operators.horizons import collect_distinct_dates, get_holdout_horizon
from shelfcast.operators.runs import (
    RUN_KEY,
    RUN_SERIES_KEY,
    join_actuals,
    filter_valid_pairs,
    summarize_models,
    with_latest_cutoff,
)
from shelfcast.operators.segments import with_profile, with_segments
from shelfcast.operators.series import keep_last_days
from shelfcast.plans.inputs import InputTables

__all__ = [
    "forecast_residuals",
    "forecast_accuracy",
    "wape_breakdown",
    "series_accuracy",
    "forecast_vs_actual",
    "representative_series",
    "gain_over_moving_average",
    "accuracy_by_horizon_step",
    "weekly_total_accuracy",
    "accuracy_by_planning_level",
    "accuracy_drift",
    "approx_residual_quantiles",
]


def forecast_residuals(
    spark: SparkSession, data_dir: str, *, forecasts_path: str = ""
) -> DataFrame:
    """Join each issued forecast to its actual sales and add the residual, segment and event flag."""
    inputs = InputTables(spark, data_dir, forecasts_path)
    matched = with_event_flag(
        inputs.segmented_matches().filter("matched"), inputs.calendar
    )
    residual = metrics.residual().alias("residual")
    return matched.select(
        *RUN_SERIES_KEY, "date", "sales", "sales_pred", residual, "segment", "is_event"
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, *, forecasts_path: str = ""
) -> DataFrame:
    """Compute pooled RMSE, MAE and WAPE per run. Metrics are null for runs with no actuals yet."""
    matches = InputTables(spark, data_dir, forecasts_path).matches()
    return matches.groupBy(*RUN_KEY).agg(
        F.count("*").alias("n_forecasts"), *metrics.error_metrics()
    )


def wape_breakdown(
    spark: SparkSession, data_dir: str, *, forecasts_path: str = ""
) -> DataFrame:
    """Break down each run's WAPE by event day, segment and store to identify sources of error."""
    inputs = InputTables(spark, data_dir, forecasts_path)
    return accuracy.breakdown(
        with_event_flag(filter_valid_pairs(inputs.segmented_matches()), inputs.calendar)
    )


def series_accuracy(
    spark: SparkSession, data_dir: str, *, forecasts_path: str = ""
) -> DataFrame:
    """Compute metrics per run and series, omitting them if any of the series' days cannot be scored."""
    return accuracy.per_series(InputTables(spark, data_dir, forecasts_path).matches())


def forecast_vs_actual(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: int = accuracy.CHART_ROWS,
    forecasts_path: str = ""
) -> DataFrame:
    """Compare each series' last eight weeks of sales with each model's latest forecast as of the holdout start."""
    inputs = InputTables(spark, data_dir, forecasts_path)
    eligible = inputs.forecasts.filter(
        F.col("cutoff") <= F.lit(get_holdout_horizon(inputs.dates).cutoff)
    )
    latest = with_latest_cutoff(eligible, summarize_models(eligible)).filter(
        F.col("cutoff") == F.col("latest_cutoff")
    )
    series = inputs.series()
    return accuracy.beside_actuals(
        join_actuals(latest, series), keep_last_days(series, rows)
    )


def representative_series(
    spark: SparkSession, data_dir: str, *, forecasts_path: str = ""
) -> DataFrame:
    """Select the best-predicted, worst-predicted and most intermittent items for each run and store."""
    return accuracy.pick_examples(
        filter_valid_pairs(
            InputTables(spark, data_dir, forecasts_path).matches_with_zero_share()
        )
    )


def gain_over_moving_average(
    spark: SparkSession, data_dir: str, *, window: int = 28, forecasts_path: str = ""
) -> DataFrame:
    """Measure each run's improvement over a moving-average baseline at its cutoff, overall and by segment."""
    inputs = InputTables(spark, data_dir, forecasts_path)
    cutoffs = collect_distinct_dates(inputs.forecasts, "cutoff")
    series = accuracy.with_trailing_means(
        with_profile(inputs.series()), cutoffs, window
    )
    segmented = with_segments(inputs.on_forecast_dates(series))
    return accuracy.gain_over_baseline(
        filter_valid_pairs(join_actuals(inputs.forecasts, segmented))
    )


def accuracy_by_horizon_step(
    spark: SparkSession, data_dir: str, *, forecasts_path: str = ""
) -> DataFrame:
    """Compute each model's error and bias at each step of the forecast horizon."""
    return accuracy.by_step(
        filter_valid_pairs(InputTables(spark, data_dir, forecasts_path).matches())
    )


def weekly_total_accuracy(
    spark: SparkSession, data_dir: str, *, forecasts_path: str = ""
) -> DataFrame:
    """Compare weekly and daily accuracy, since even good forecasts have high daily error on intermittent series."""
    return accuracy.weekly_against_daily(
        filter_valid_pairs(
            InputTables(spark, data_dir, forecasts_path).matches_with_zero_share()
        )
    )


def accuracy_by_planning_level(
    spark: SparkSession, data_dir: str, *, forecasts_path: str = ""
) -> DataFrame:
    """Evaluate runs at the aggregation levels used for ordering and staffing: item, store and chain."""
    return accuracy.by_planning_level(
        filter_valid_pairs(InputTables(spark, data_dir, forecasts_path).matches())
    )


def accuracy_drift(
    spark: SparkSession, data_dir: str, *, forecasts_path: str = ""
) -> DataFrame:
    """Track WAPE and bias per model and store across runs to detect degradation early."""
    return accuracy.drift(
        filter_valid_pairs(InputTables(spark, data_dir, forecasts_path).matches())
    )


def approx_residual_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    points: tuple[int, ...] = (1, 5, 50, 95, 99),
    forecasts_path: str = ""
) -> DataFrame:
    """Estimate residual percentiles per model and segment to check the normality assumption behind safety stock."""
    valid_pairs = filter_valid_pairs(
        InputTables(spark, data_dir, forecasts_path).segmented_matches()
    )
    estimates = compute_approx_percentiles(
        valid_pairs.withColumn("residual", metrics.residual()),
        ["model", "segment"],
        "residual",
        points,
    )
    return estimates.withColumnsRenamed({"n_values": "n_pairs", "estimate": "residual"})
