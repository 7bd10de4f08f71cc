"""Recursive forecasts from predefined one-step-ahead models that require no training."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.recursive import LinearModel, OneDayModel, recursive_path
from shelfcast.operators.backtest import rank_candidates, score_groups, stack_forecasts
from shelfcast.operators.calendar import is_event
from shelfcast.operators.features import WINDOWS
from shelfcast.operators.horizons import (
    DEFAULT_NUM_FOLDS,
    HORIZON_DAYS,
    build_forecast_origins,
    collect_distinct_dates,
    get_holdout_horizon,
    explode_forecasts,
    get_validation_folds,
)
from shelfcast.operators.readiness import get_history_error, with_recent_history
from shelfcast.operators.series import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.plans.inputs import InputTables
from shelfcast.sources.results import write_csv, write_reports
from shelfcast.workspace import checkpointed, new_scratch_path

__all__ = ["recursive_forecast", "recursive_weight_search"]

DEFAULT_MODEL = LinearModel(
    weights={
        "lag_7": 0.3,
        "lag_14": 0.2,
        "lag_28": 0.1,
        "roll_mean_7": 0.2,
        "roll_mean_28": 0.25,
        "roll_std_7": -0.1,
        "roll_std_28": 0.05,
        "is_event": 0.3,
    },
    intercept=-0.1,
)


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: OneDayModel = DEFAULT_MODEL,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast the holdout recursively, feeding each one-step-ahead prediction back as that day's sales.

    The model receives the lag and rolling features and ``is_event``. Series without a complete recent
    history are skipped and reported.
    """
    inputs = InputTables(spark, data_dir)
    holdout = get_holdout_horizon(inputs.dates, horizon)
    origins = checkpointed(
        with_recent_history(build_forecast_origins(inputs.series(), holdout))
    )
    skipped_series = origins.select(
        *SERIES_KEY, get_history_error().alias("status")
    ).dropna()
    write_reports(
        out_dir or new_scratch_path(spark, "recursive_forecast"),
        unforecastable_series=skipped_series,
    )

    event_dates = set(collect_distinct_dates(inputs.calendar.filter(is_event())))
    event_flags = F.lit([float(day in event_dates) for day in holdout.dates]).cast(
        "array<double>"
    )
    forecast_paths = {"sales_pred": recursive_path(model, {"is_event": event_flags})}
    return explode_forecasts(
        origins.filter(get_history_error().isNull()), forecast_paths
    ).select(*SERIES_DAY_KEY, "step", "sales_pred")


def recursive_weight_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weights_pct: tuple[int, ...] = (0, 25, 50, 75),
    horizon: int = HORIZON_DAYS,
    folds: int = DEFAULT_NUM_FOLDS,
) -> DataFrame:
    """Backtest weighted averages of the 7-day lag and a rolling mean, and rank them in ``weight_search``.

    All candidates and folds are forecast in one pass over the packed series.
    """
    out_dir = out_dir or new_scratch_path(spark, "weight_search")
    inputs = InputTables(spark, data_dir)
    horizons = get_validation_folds(inputs.dates, horizon, folds)
    origins = with_recent_history(
        build_forecast_origins(inputs.series(), *horizons)
    ).filter(get_history_error().isNull())
    forecast_paths = {
        f"{pct} {window}": recursive_path(
            LinearModel({"lag_7": pct / 100, f"roll_mean_{window}": 1 - pct / 100})
        )
        for pct, window in product(weights_pct, WINDOWS)
    }
    scores = score_groups(
        stack_forecasts(explode_forecasts(origins, forecast_paths), forecast_paths),
        model=list(forecast_paths),
        fold=range(folds),
    )
    param_values = F.split("model", " ").cast("array<int>")
    param_columns = {"weight_pct": param_values[0], "window_rows": param_values[1]}
    ranking = rank_candidates(
        scores.withColumns(param_columns), list(param_columns), horizons
    )
    ranking = checkpointed(ranking.select(*param_columns, "mean_cv_wape", "rank"))
    write_csv(ranking.orderBy("rank"), f"{out_dir}/weight_search")
    return ranking
