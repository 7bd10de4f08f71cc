"""Scheduled retraining and promotion of the serving model as new sales arrive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.models.baselines import moving_average
from shelfcast.models.boosted import BoostedForecaster
from shelfcast.models.trees import TreeParams
from shelfcast.operators import reports
from shelfcast.operators.horizons import (
    Horizon,
    build_forecast_origins,
    collect_distinct_dates,
    get_holdout_horizon,
)
from shelfcast.operators.panel import build_packed_panel
from shelfcast.operators.series import (
    SERIES_DAY_KEY,
    upsert_days,
    pack_series,
    cluster_within_partitions,
    unpack_series,
)
from shelfcast.plans.inputs import InputTables
from shelfcast.sources.catalog import open_table
from shelfcast.sources.results import materialize_series
from shelfcast.workspace import checkpointed, run_in_parallel, new_scratch_path

__all__ = ["scheduled_retraining"]


def _get_model_dir(out_dir: str, cutoff: date) -> str:
    return f"{out_dir}/models/{cutoff.isoformat()}"


def _read_last_trial(spark: SparkSession, out_dir: str) -> tuple[date, date] | None:
    """Return the serving model's cutoff and the latest trial's end date, or ``None`` if no trial has run."""
    serving_cutoff = F.when(F.col("promoted"), F.col("trial_start")).otherwise(
        F.col("serving_cutoff")
    )
    trials_df = open_table(spark, out_dir, "model_trials").read()
    return (
        trials_df.select(serving_cutoff, "trial_end")
        .orderBy(F.desc("trial_end"))
        .first()
    )


def load_serving_model(spark: SparkSession, out_dir: str) -> BoostedForecaster:
    """Load the serving model selected by the latest trial in ``out_dir``."""
    last_trial = _read_last_trial(spark, out_dir)
    if last_trial is None:
        raise FileNotFoundError(f"No model has been tried in {out_dir} yet.")
    return BoostedForecaster.load(spark, _get_model_dir(out_dir, last_trial[0]))


def _build_current_panel(inputs: InputTables) -> DataFrame:
    """Upsert the report feed into the settled sales and build the packed panel.

    Reports dated after their arrival are data entry errors and are dropped so they cannot trigger a trial.
    """
    reports_df = reports.select_latest_valid_reports(
        inputs.checked_reports().filter(F.col("date") <= F.to_date("received_at"))
    )
    merged_df = upsert_days(
        pack_series(cluster_within_partitions(inputs.sales)), pack_series(reports_df)
    )
    return build_packed_panel(merged_df, inputs.calendar, inputs.stores, inputs.prices)


def _compare_models(
    origins_df: DataFrame, serving: BoostedForecaster, candidate: BoostedForecaster
) -> DataFrame:
    """Return one row scoring both models on the same days. The serving model uses its fallback for unseen items."""
    serving_df = serving.forecast_or_fall_back(origins_df).select(
        *SERIES_DAY_KEY, F.col("sales_pred").alias("served")
    )
    return (
        candidate.forecast(origins_df, baseline=moving_average())
        .join(serving_df.hint("merge"), SERIES_DAY_KEY)
        .agg(
            metrics.n_pairs().alias("n_pairs"),
            metrics.wape("served").alias("serving_wape"),
            metrics.wape().alias("candidate_wape"),
            metrics.wape("baseline").alias("baseline_wape"),
        )
    )


def scheduled_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    params: TreeParams = TreeParams(),
    trial_days: int = 14,
    tolerance: float = 0.01,
) -> DataFrame:
    """Retrain as new dates arrive in the feed, and promote candidates that outperform the serving model.

    Each window of ``trial_days`` new dates is one trial. A candidate is trained on all earlier data,
    both models forecast the window, and the candidate is promoted if the serving model's WAPE exceeds
    its own by more than the relative ``tolerance``. The initial serving model is the one validated on
    the settled holdout. Models are saved under ``models/<cutoff>`` and trial results in ``model_trials``,
    which is returned. Trials that are already recorded are skipped.
    """
    out_dir = out_dir or new_scratch_path(spark, "retraining")
    inputs = InputTables(spark, data_dir)
    trials_table = open_table(spark, out_dir, "model_trials")
    if not inputs.dates:
        return trials_table.read()

    series_df = materialize_series(_build_current_panel(inputs))
    last_trial = _read_last_trial(spark, out_dir)
    serving_cutoff, last_trial_end = last_trial or (
        get_holdout_horizon(inputs.dates).cutoff,
        inputs.dates[-1],
    )
    new_dates = [
        day
        for day in collect_distinct_dates(unpack_series(series_df))
        if day > last_trial_end
    ]
    pending_trials = [
        Horizon(tuple(new_dates[end - trial_days : end]))
        for end in range(trial_days, len(new_dates) + 1, trial_days)
    ]
    if not pending_trials:
        return trials_table.read()

    # Candidates do not depend on earlier trial results, so train them in parallel.
    cutoffs = [trial.cutoff for trial in pending_trials] + (
        [] if last_trial else [serving_cutoff]
    )
    fit_tasks = [
        partial(BoostedForecaster.fit, series_df, cutoff, params) for cutoff in cutoffs
    ]
    models = dict(zip(cutoffs, run_in_parallel(spark, fit_tasks)))
    if last_trial:
        models[serving_cutoff] = load_serving_model(spark, out_dir)
    else:
        models[serving_cutoff].save(_get_model_dir(out_dir, serving_cutoff))

    should_promote = F.coalesce(
        F.col("serving_wape") > F.col("candidate_wape") * (1 + tolerance), F.lit(False)
    )
    for trial in pending_trials:
        scores_df = _compare_models(
            build_forecast_origins(series_df, trial),
            models[serving_cutoff],
            models[trial.cutoff],
        )
        date_columns = {
            "trial_start": trial.cutoff,
            "trial_end": trial.dates[-1],
            "serving_cutoff": serving_cutoff,
        }
        trial_df = scores_df.withColumns(
            {name: F.lit(day) for name, day in date_columns.items()}
        )
        result_df = checkpointed(trial_df.withColumn("promoted", should_promote))
        # Save the model before the trial result that references it, so a failure in between is safe.
        if result_df.first().promoted:
            serving_cutoff = trial.cutoff
            models[serving_cutoff].save(_get_model_dir(out_dir, serving_cutoff))
        trials_table.add(result_df)
    return trials_table.read()
