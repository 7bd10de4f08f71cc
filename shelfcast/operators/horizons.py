"""Time-based splits: the holdout, validation folds and per-series forecast origins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.operators.series import days_before, days_between

HORIZON_DAYS = 28
DEFAULT_NUM_FOLDS = 3
NO_FOLD = -1


@dataclass(frozen=True)
class Horizon:
    """The dates to forecast, in ascending order. All earlier dates are history."""

    dates: tuple[date, ...]
    fold: int = NO_FOLD

    @property
    def cutoff(self) -> date | None:
        """The first forecast date, or ``None`` if the table has too few dates for this horizon."""
        return self.dates[0] if self.dates else None


def collect_distinct_dates(df: DataFrame, column: str = "date") -> list[date]:
    """Collect the distinct dates in ascending order. The result size depends on the date range, not the row count."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def get_holdout_horizon(
    dates: Sequence[date], horizon_days: int = HORIZON_DAYS
) -> Horizon:
    """Return the last ``horizon_days`` dates as the holdout shared by all series."""
    if horizon_days < 1:
        raise ValueError("A horizon needs at least one day.")
    return Horizon(tuple(dates[-horizon_days:]))


def get_validation_folds(
    dates: Sequence[date],
    horizon_days: int = HORIZON_DAYS,
    folds: int = DEFAULT_NUM_FOLDS,
) -> list[Horizon]:
    """Return consecutive, non-overlapping horizons preceding the holdout. Fold 0 is the most recent."""
    return [
        Horizon(
            tuple(dates[-horizon_days * (fold + 2) : -horizon_days * (fold + 1)]), fold
        )
        for fold in range(folds)
    ]


def get_future_horizon(
    dates: Sequence[date], horizon_days: int = HORIZON_DAYS
) -> Horizon:
    """Return the horizon covering the ``horizon_days`` days after the last date."""
    return Horizon(
        tuple(dates[-1] + timedelta(step + 1) for step in range(horizon_days))
        if dates
        else ()
    )


def with_split_labels(df: DataFrame, horizon: Horizon) -> DataFrame:
    """Label each row's ``split`` as history or holdout, and number the holdout dates as ``step``."""
    step = F.nullif(
        F.array_position(arrays.date_array(horizon.dates), F.col("date")), F.lit(0)
    )
    in_holdout = F.col("date") >= F.lit(horizon.cutoff)
    return df.select(
        "*",
        F.when(in_holdout, "holdout").otherwise("history").alias("split"),
        F.when(in_holdout, step.cast("int")).alias("step"),
    )


def build_forecast_origins(series: DataFrame, *horizons: Horizon) -> DataFrame:
    """Build the input for all forecasters, with one row per packed series and horizon.

    ``history`` holds the sales before the horizon, oldest first, and is the only sales data a forecaster
    may use. ``future`` holds the series' records on the horizon's ``dates``.
    """
    horizon_structs = [
        F.struct(
            F.lit(horizon.fold).alias("fold"),
            arrays.date_array(horizon.dates).alias("dates"),
        )
        for horizon in horizons
    ]
    first_date = F.get("dates", 0)
    last_date = arrays.last_element(F.col("dates"))
    splits = {
        "history": days_before(first_date)["sales"],
        "future": days_between(first_date, last_date),
    }
    origins = series.select("*", F.inline(F.array(*horizon_structs))).withColumns(
        splits
    )
    # The single-row generator blocks predicate pushdown, so filters on history or future do not slice the days again.
    return origins.select(
        *origins.drop("days", *splits).columns, F.inline(F.array(F.struct(*splits)))
    )


def filter_origins_with_history(origins: DataFrame) -> DataFrame:
    """Keep the origins that have at least one history row."""
    return origins.filter(F.size("history") > 0)


def explode_forecasts(origins: DataFrame, forecasts: Mapping[str, Column]) -> DataFrame:
    """Explode to one row per origin and date, with its ``step`` and actual values (null if missing).

    Each entry in ``forecasts`` is an array of predictions by step and becomes a column. Arrays shorter than
    the horizon repeat cyclically.
    """
    position = F.col("position")
    actual = F.get(
        "future", F.array_position(F.col("future_dates"), F.col("date")).cast("int") - 1
    )
    actual_fields = [
        name
        for name in origins.schema["future"].dataType.elementType.names
        if name != "date"
    ]
    return (
        origins.withColumns({**forecasts, "future_dates": F.col("future.date")})
        .select("*", F.posexplode("dates").alias("position", "date"))
        .withColumns({"step": position + 1, "actual": actual})
        .withColumns(
            {
                name: arrays.cyclic_element_at(F.col(name), position).cast("double")
                for name in forecasts
            }
        )
        .withColumns({name: F.col("actual")[name] for name in actual_fields})
        .drop("dates", "history", "future", "future_dates", "position", "actual")
    )


def summarize_folds(origins: DataFrame) -> DataFrame:
    """Return each fold's date range, training row and series counts, and test row count."""
    return origins.groupBy("fold").agg(
        F.min(F.array_min("dates")).alias("fold_start"),
        F.max(F.array_max("dates")).alias("fold_end"),
        F.sum(F.size("history")).alias("train_rows"),
        F.count_if(F.size("history") > 0).alias("train_series"),
        F.sum(F.size("future")).alias("test_rows"),
    )
