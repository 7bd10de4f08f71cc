"""Jobs that fit a separate trend and seasonality model to each series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models import seasonal
from shelfcast.operators.horizons import HORIZON_DAYS, Horizon, get_holdout_horizon
from shelfcast.operators.series import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    days_before,
    rank_top_series,
)
from shelfcast.plans.inputs import InputTables
from shelfcast.plans.preparation import NUM_TOP_SERIES
from shelfcast.sources.results import write_reports, write_table
from shelfcast.workspace import checkpointed, new_scratch_path

__all__ = [
    "seasonal_top_series_forecast",
    "seasonal_all_series_forecast",
    "seasonal_components",
]


def write_top_series_forecasts(
    series_df: DataFrame, horizon: Horizon, out_dir: str, count: int = NUM_TOP_SERIES
) -> DataFrame:
    """Write forecasts for the top series by sales before the horizon, limited to dates present in each series."""
    top_series_df = rank_top_series(series_df, days_before(horizon.cutoff), count)
    forecasts_df = seasonal.forecast(
        top_series_df.withColumn("own_dates", F.col("days.date")), horizon
    )
    forecasts_df = forecasts_df.filter(F.array_contains("own_dates", F.col("date")))
    return write_table(
        forecasts_df.select(*SERIES_DAY_KEY, "sales_pred", "sales"),
        f"{out_dir}/top_series_forecasts",
    )


def seasonal_top_series_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    count: int = NUM_TOP_SERIES,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit trend, weekly and yearly terms per top series and write holdout forecasts to ``top_series_forecasts``."""
    inputs = InputTables(spark, data_dir)
    out_dir = out_dir or new_scratch_path(spark, "top_series_forecasts")
    return write_top_series_forecasts(
        inputs.series(), get_holdout_horizon(inputs.dates, horizon), out_dir, count
    )


def seasonal_all_series_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit the seasonal model to every series and write holdout forecasts to ``seasonal_forecasts``.

    Priors regularize the terms that a short history cannot determine. Series with fewer than two
    observations are written to the ``series_too_short`` report instead.
    """
    out_dir = out_dir or new_scratch_path(spark, "seasonal_forecasts")
    inputs = InputTables(spark, data_dir)
    forecasts_df = seasonal.forecast(
        inputs.series(), get_holdout_horizon(inputs.dates, horizon)
    )
    forecasts_df = checkpointed(
        forecasts_df.select(*SERIES_DAY_KEY, "n_history", "sales_pred", "sales")
    )
    is_too_short = F.col("n_history") < seasonal.MIN_VALUES
    write_reports(
        out_dir,
        series_too_short=forecasts_df.filter(is_too_short)
        .select(*SERIES_KEY, "n_history")
        .distinct(),
    )
    return write_table(
        forecasts_df.filter(~is_too_short), f"{out_dir}/seasonal_forecasts"
    )


def seasonal_components(
    spark: SparkSession,
    data_dir: str,
    *,
    min_values: int = seasonal.TWO_YEARS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Decompose each series with enough history into trend, weekly, yearly and residual components."""
    inputs = InputTables(spark, data_dir)
    return seasonal.decompose(
        inputs.series(), get_holdout_horizon(inputs.dates, horizon).cutoff, min_values
    )
