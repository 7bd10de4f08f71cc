"""Readiness checks and horizon inputs for recursive forecasting models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.functions.numbers import all_not_null
from shelfcast.operators.features import COVARIATES, LOOKBACK
from shelfcast.operators.horizons import explode_forecasts, filter_origins_with_history
from shelfcast.operators.series import SERIES_KEY, SERIES_DAY_KEY, raise_on_error
from shelfcast.sources.results import materialize_series

STATUS_READY = "ready"


def with_recent_history(origins: DataFrame) -> DataFrame:
    """Trim each origin's history to the lookback window used by recursive models."""
    return origins.withColumn("history", arrays.take_last(F.col("history"), LOOKBACK))


def materialize_origins(origins: DataFrame) -> DataFrame:
    """Materialize origins with trimmed history, recording the full history length in ``history_rows``."""
    return materialize_series(
        with_recent_history(origins.withColumn("history_rows", F.size("history")))
    )


def get_history_error() -> Column:
    """Return the reason an origin's history cannot seed a recursive forecast, or null if it is valid."""
    recent_history = arrays.take_last(F.col("history"), LOOKBACK)
    return F.when(F.size("history") < LOOKBACK, "short_history").when(
        F.exists(recent_history, lambda sales: sales.isNull()), "null_history"
    )


def status() -> Column:
    """Return ``STATUS_READY``, or the first reason an origin of the packed panel cannot be forecast."""

    def has_nulls(covariate: str) -> Column:
        return F.exists("future", lambda day: day[covariate].isNull())

    covariate_error = (
        F.when(F.size("future") < F.size("dates"), "missing_days")
        .when(has_nulls("wday"), "no_calendar")
        .when(has_nulls("snap"), "no_snap")
        .when(has_nulls("sell_price"), "no_price")
    )
    return F.coalesce(get_history_error(), covariate_error, F.lit(STATUS_READY))


def filter_ready_origins(origins: DataFrame) -> DataFrame:
    """Keep the origins that have a complete lookback window and all covariates on every forecast date."""
    return origins.filter(status() == STATUS_READY)


def build_readiness_report(origins: DataFrame) -> DataFrame:
    """Report each series' history and holdout row counts and its readiness status."""
    history_rows = (
        F.col("history_rows")
        if "history_rows" in origins.columns
        else F.size("history")
    )
    return origins.select(
        *SERIES_KEY,
        history_rows.cast("bigint").alias("history_rows"),
        F.size("future").cast("bigint").alias("holdout_rows"),
        status().alias("status"),
    )


def get_covariates_by_step(origins: DataFrame, strict: bool = False) -> DataFrame:
    """Return the covariates and a ``complete`` flag per forecast date for each series with history.

    If ``strict`` is set, the job fails on the first row with a missing covariate.
    """
    is_complete = all_not_null(*COVARIATES).alias("complete")
    daily_covariates = explode_forecasts(
        filter_origins_with_history(origins), {}
    ).select(*SERIES_DAY_KEY, "step", *COVARIATES, is_complete)
    missing_covariates = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in COVARIATES)
    )
    error_message = F.when(
        ~F.col("complete"),
        F.format_string(
            "no %s on %s", missing_covariates, F.col("date").cast("string")
        ),
    )
    return (
        raise_on_error(daily_covariates, error_message) if strict else daily_covariates
    )
