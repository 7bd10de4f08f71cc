"""Test the per-series trend and seasonality model."""

import numpy as np
import pyarrow as pa
import pytest
from shelfcast.operators.series import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.plans import seasonal as jobs
from shelfcast.plans.preparation import top_series_history
from tests.comparison import assert_same_rows, read_csv_folder
from tests.frames import day


def test_top_series_are_selected_and_fitted_without_holdout_leakage(
    spark, awkward_dir, other_holdout_dir
):
    forecasts = jobs.seasonal_top_series_forecast(spark, other_holdout_dir)
    assert_same_rows(
        forecasts.drop("sales"),
        jobs.seasonal_top_series_forecast(spark, awkward_dir).drop("sales"),
    )
    top_series_df = top_series_history(spark, awkward_dir).filter("item_id <> 'ended'")
    assert_same_rows(
        forecasts.select(SERIES_KEY).distinct(),
        top_series_df.select(SERIES_KEY).distinct(),
    )


def test_series_too_short_to_fit_are_reported(spark, awkward_dir, out_dir):
    forecasts = jobs.seasonal_all_series_forecast(spark, awkward_dir, out_dir).toArrow()
    short_series = {
        row["item_id"]: row["n_history"]
        for row in read_csv_folder(f"{out_dir}/reports/series_too_short")
    }
    assert short_series == {"one row": "1", "all null": "0", "a fifth zero": "0"}
    assert (
        forecasts.num_rows == (31 - 3) * 28
        and np.isfinite(forecasts["sales_pred"].to_numpy()).all()
    )


def fit_single_series(days, sales, forecast_days):
    """Fit a reference model to one series, using its own design matrix and estimating noise from its residuals."""
    t = np.concatenate([days, forecast_days])[:, None]
    n_obs = len(days)
    span = days[-1] - days[0]
    cutoff_idx = int(n_obs * 0.8) - 1
    damping = min(n_obs / 28, 1) ** 6
    knots = days[
        np.linspace(0, cutoff_idx, min(25, cutoff_idx) + 1).round().astype(int)[1:]
    ]
    terms = [
        (0, np.inf, t**0),
        (0, 5 * damping, (t - days[0]) / span),
        (0, 0.05 * damping, (t - knots).clip(0) / span),
    ]
    for component, period, order in ((1, 7, 3), (2, 365.25, 10)):
        angles = t % period * np.arange(1, order + 1) * 2 * np.pi / period
        terms.append(
            (
                component,
                10 * min(n_obs / period / 2, 1) ** 6,
                np.hstack([np.sin(angles), np.cos(angles)]),
            )
        )
    components, term_scales, blocks = zip(*terms)
    term_idx = np.repeat(range(5), [block.shape[1] for block in blocks])
    x_train, x_pred = np.vsplit(np.hstack(blocks), [n_obs])
    y_scale = np.abs(sales).max() or 1
    prior_scale = np.take(term_scales, term_idx)
    prior_var = prior_scale**2
    noise_var = np.var(sales / y_scale)
    for _ in range(12):
        weights = np.linalg.solve(
            x_train.T @ x_train + np.diag(max(noise_var, 1e-6) / prior_var),
            x_train.T @ sales / y_scale,
        )
        noise_var = np.mean((sales / y_scale - x_train @ weights) ** 2)
        prior_var = np.where(
            term_idx == 2, prior_scale * (np.abs(weights) + 1e-9), prior_var
        )
    return [
        x_pred @ (weights * (np.take(components, term_idx) == component)) * y_scale
        for component in range(3)
    ]
