"""Baseline forecasts as column expressions that map an origin's ``history`` to an array for ``explode_forecasts``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.functions.metrics import residual
from shelfcast.functions.numbers import TOLERANCE
from shelfcast.operators.horizons import (
    NO_FOLD,
    explode_forecasts,
    filter_origins_with_history,
)
from shelfcast.operators.series import SERIES_KEY

MOVING_AVERAGE = "28-day Moving Average"
WEEKLY_NAIVE = "Naive (t-7)"
SEASONAL_NAIVE = "Seasonal Naive (t-364)"


def repeat_last(lag: int = 7) -> Column:
    """Forecast by repeating the last ``lag`` values, oldest first, or the whole history if it is shorter."""
    return arrays.take_last(F.col("history"), lag)


def moving_average(window: int = 28) -> Column:
    """Return a constant forecast equal to the mean of the last ``window`` values, ignoring nulls."""
    return F.array(arrays.mean(repeat_last(window)))


def seasonal_naive(lag: int = 364, fallback_lag: int = 28) -> Column:
    """Forecast by repeating the last ``lag`` values, or the last ``fallback_lag`` if the history is too short."""
    return F.when(F.size("history") >= lag, repeat_last(lag)).otherwise(
        repeat_last(fallback_lag)
    )


def tsb_forecast(
    probability_smoothing: float = 0.05, size_smoothing: float = 0.1
) -> Column:
    """Return a constant forecast equal to the smoothed demand probability times the smoothed demand size.

    Implements Teunter, Syntetos and Babai (2011), normalising the weights to sum to 1 instead of using
    initial values. Nulls are ignored and days with net returns count as zero demand.
    """

    def ewma(values: Column, alpha: float) -> Column:
        weighted_sum = F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc * (1 - alpha) + x
        )
        return F.try_divide(
            weighted_sum * alpha, 1 - F.pow(F.lit(1 - alpha), F.size(values))
        )

    def estimate_demand(sales: Column) -> Column:
        probability = ewma(
            F.transform(sales, lambda units: (units > 0).cast("int")),
            probability_smoothing,
        )
        return probability * F.zeroifnull(
            ewma(F.filter(sales, lambda units: units > 0), size_smoothing)
        )

    return F.array(arrays.bind_once(F.array_compact("history"), estimate_demand))


def standard_baselines() -> dict[str, Column]:
    """Return the three standard baselines keyed by name, in tie-breaking order."""
    return {
        MOVING_AVERAGE: moving_average(),
        WEEKLY_NAIVE: repeat_last(),
        SEASONAL_NAIVE: seasonal_naive(),
    }


def select_best_baseline(origins: DataFrame) -> DataFrame:
    """Select the baseline with the lowest backtest MAE for each series and report its holdout MAE.

    Baselines are compared only on the backtest days that all of them can forecast.
    """
    baselines = standard_baselines()
    is_holdout = F.col("fold") == NO_FOLD
    is_comparable = ~is_holdout & sum(residual(name) for name in baselines).isNotNull()

    def compute_maes(condition: Column) -> Column:
        return F.array(
            *[F.avg(F.when(condition, F.abs(residual(name)))) for name in baselines]
        )

    errors_df = (
        explode_forecasts(filter_origins_with_history(origins), baselines)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count_if(is_comparable).alias("n_compared"),
            compute_maes(is_comparable).alias("backtest"),
            compute_maes(is_holdout).alias("holdout"),
        )
    )
    is_lowest = F.transform(
        "backtest", lambda error: error <= F.array_min("backtest") + TOLERANCE
    )
    best_index = F.greatest(F.array_position(is_lowest, True).cast("int") - 1, F.lit(0))
    return errors_df.withColumn("choice", best_index).select(
        *SERIES_KEY,
        F.get(F.lit(list(baselines)), "choice").alias("model"),
        "n_compared",
        F.get("backtest", "choice").alias("backtest_mae"),
        F.get("holdout", "choice").alias("holdout_mae"),
    )
