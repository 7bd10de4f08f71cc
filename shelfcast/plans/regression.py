"""Tune and train regression models with a configurable estimator."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.models.estimators import ForecastTask, RegressionForecaster
from shelfcast.models.ridge import RidgeRegression
from shelfcast.models.validator import ParamMap, RollingOriginValidator
from shelfcast.operators.horizons import (
    DEFAULT_NUM_FOLDS,
    build_forecast_origins,
    get_holdout_horizon,
    get_validation_folds,
)
from shelfcast.operators.readiness import STATUS_READY, build_readiness_report
from shelfcast.operators.runs import RUN_KEY
from shelfcast.operators.series import SERIES_DAY_KEY
from shelfcast.plans.boosting import panel_and_holdout
from shelfcast.plans.inputs import InputTables
from shelfcast.sources.results import (
    materialize_series,
    write_csv,
    write_reports,
    write_table,
)
from shelfcast.workspace import checkpointed, run_in_parallel, new_scratch_path

__all__ = ["tuned_linear_forecast", "train_regression_model"]


def tuned_linear_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    penalties: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0),
    learner: Estimator | None = None,
    grid: Sequence[ParamMap] | None = None,
    folds: int = DEFAULT_NUM_FOLDS,
    save_model: bool = False,
) -> DataFrame:
    """Tune a ridge regression on the validation folds, refit the best model and forecast the holdout recursively.

    Any other MLlib ``learner`` and its ``grid`` can replace the ridge regression and its ``penalties``. Every
    row includes the best parameters and their ``mean_cv_wape``. A rerun with the same ``out_dir`` resumes the
    search, skipping fits already in ``fold_scores``. Writes ``tuning_results`` (best first), the forecast run
    ``tuned_forecasts``, its pooled accuracy and the series that cannot be forecast. With ``save_model``, the
    best model is saved as ``model`` for use by ``forecast_from_saved_model``.
    """
    if learner is None:
        learner = RidgeRegression()
        grid = grid or ParamGridBuilder().addGrid(learner.penalty, penalties).build()
    validator = RollingOriginValidator(learner, grid or [{}])
    out_dir = out_dir or new_scratch_path(spark, "tuned_forecasts")
    inputs = InputTables(spark, data_dir)
    series = materialize_series(inputs.packed_panel())
    holdout = get_holdout_horizon(inputs.dates)
    run_search = partial(
        validator.rank,
        series,
        get_validation_folds(inputs.dates, folds=folds),
        f"{out_dir}/fold_scores",
    )
    ranking, task = run_in_parallel(
        spark,
        [lambda: checkpointed(run_search()), partial(ForecastTask.of, series, holdout)],
    )
    write_csv(ranking.orderBy("rank"), f"{out_dir}/tuning_results")

    best_row = ranking.filter(F.col("rank") == 1).first()
    dtypes = dict(ranking.dtypes)
    tuning_columns = [
        F.lit(best_row[name]).cast(dtypes[name]).alias(name)
        for name in (*validator.parameters, "mean_cv_wape")
    ]
    run_key_columns = F.lit(type(learner).__name__).alias("model"), F.lit(
        holdout.cutoff
    ).cast("date").alias("cutoff")
    forecasts = task.forecast(
        validator.best(ranking), f"{out_dir}/model" if save_model else ""
    )
    output_columns = [
        *run_key_columns,
        *SERIES_DAY_KEY,
        "sales_pred",
        "sales",
        *tuning_columns,
    ]
    saved_forecasts = write_table(
        forecasts.select(output_columns), f"{out_dir}/tuned_forecasts"
    )

    statuses = build_readiness_report(build_forecast_origins(series, holdout))
    if not task.n_examples:
        statuses = statuses.replace(STATUS_READY, "no_training_rows", "status")
    write_reports(
        out_dir,
        tuned_accuracy=saved_forecasts.agg(
            *metrics.error_metrics(), F.lit(task.n_examples).alias("n_training_rows")
        ),
        unforecastable_series=statuses.filter(F.col("status") != STATUS_READY),
    )
    return saved_forecasts.drop(*RUN_KEY)


def train_regression_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    penalty: float = 0.01,
    learner: Estimator | None = None,
) -> DataFrame:
    """Train a ridge regression, save it as ``model``, and reload it to forecast each holdout day one day ahead.

    Any MLlib ``learner`` whose model can be saved may replace the ridge regression and its ``penalty``. The output
    directory can be used as the ``model_dir`` of ``forecast_from_saved_model``. Raises ``ValueError`` if the
    history has no complete training rows, leaving any previously saved model in place.
    """
    model_path = f"{out_dir or new_scratch_path(spark, 'regression_model')}/model"
    series, holdout = panel_and_holdout(spark, data_dir)
    ForecastTask.of(series, holdout).fit(learner or RidgeRegression(penalty)).save(
        model_path
    )
    predictions = RegressionForecaster.load(spark, model_path).one_day_ahead(
        series, holdout.cutoff
    )
    return predictions.select(*SERIES_DAY_KEY, "sales_pred", "sales")
