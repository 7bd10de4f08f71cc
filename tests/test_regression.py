"""Test recursive forecasting and hyperparameter tuning with MLlib regressors against a NumPy reference."""

import re
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor

from shelfcast.definitions import prepend_shared_ctes
from shelfcast.models.ridge import RidgeRegression
from shelfcast.operators.features import COVARIATES
from shelfcast.operators.series import SERIES_DAY_KEY
from shelfcast.plans.accuracy import forecast_accuracy
from shelfcast.plans.inputs import InputTables
from shelfcast.plans.regression import tuned_linear_forecast
from shelfcast.workspace import checkpointed
from tests import made_up
from tests.comparison import read_csv_folder, run_sql


def reference_ridge(features, labels, penalty):
    """Return ridge weights and intercept by solving the normal equations on standardised features."""
    stds = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    scaled = (features - features.mean(axis=0)) / stds
    normal_matrix = scaled.T @ scaled / len(labels) + penalty * np.eye(len(stds))
    weights = np.linalg.solve(normal_matrix, scaled.T @ labels / len(labels)) / stds
    return weights, labels.mean() - features.mean(axis=0) @ weights


def reference_forecasts(panel, dates, penalties):
    """For each penalty, yield (forecast, actual) pairs for all forecastable series, keyed by series and date."""
    history = {
        key: past
        for key, days in panel.items()
        if (past := [day for day in days if day["date"] < dates[0]])
    }
    categories = [sorted(set(ids)) for ids in zip(*history)]

    def build_features(key, sales, day):
        rolling_stats = [
            (np.mean(sales[-size:]), np.std(sales[-size:], ddof=1)) for size in (7, 28)
        ]
        exogenous = [*map(day.get, COVARIATES), *map(list.index, categories, key)]
        return np.array(
            [
                sales[-7],
                sales[-14],
                sales[-28],
                *rolling_stats[0],
                *rolling_stats[1],
                *exogenous,
            ],
            float,
        )

    examples = []
    for key, days in history.items():
        sales = np.array([day["sales"] for day in days], float)
        examples += [
            [sales[n], *build_features(key, sales[:n], days[n])]
            for n in range(28, len(days))
        ]
    examples = np.array(examples)[~np.isnan(examples).any(axis=1)]
    for penalty in penalties:
        (weights, intercept), forecasts = (
            reference_ridge(examples[:, 1:], examples[:, 0], penalty),
            {},
        )
        for key, days in history.items():
            sales, future = [day["sales"] for day in days[-28:]], [
                day for day in panel[key] if day["date"] in dates
            ]
            if len(sales) == len(future) == 28 and None not in sales + [
                day[c] for day in future for c in COVARIATES
            ]:
                for day in future:
                    sales.append(
                        max(build_features(key, sales, day) @ weights + intercept, 0)
                    )
                    forecasts[*key, day["date"]] = sales[-1], day["sales"]
        yield forecasts


def plain_wape(forecasts):
    pairs = np.array([pair for pair in forecasts.values() if None not in pair])
    return np.abs(pairs[:, 0] - pairs[:, 1]).sum() / np.abs(pairs[:, 1]).sum()


@pytest.fixture(scope="module")
def panel(spark, awkward_dir):
    inputs = InputTables(spark, awkward_dir)
    return checkpointed(inputs.packed_panel()), inputs.dates


def test_interrupted_tuning_resumes_and_matches_reference(
    spark, awkward_dir, other_holdout_dir, out_dir
):
    original_fit = RidgeRegression._fit
    fitted_penalties = []
    failing_penalties = {0.1}

    def mock_fit(ridge, train_df):
        if ridge.getOrDefault("penalty") in failing_penalties:
            raise RuntimeError("stopped")
        fitted_penalties.append(ridge.getOrDefault("penalty"))
        return original_fit(ridge, train_df)

    with patch.object(RidgeRegression, "_fit", mock_fit):
        with pytest.raises(RuntimeError, match="stopped"):
            tuned_linear_forecast(spark, other_holdout_dir, out_dir)
        failing_penalties.clear()
        rows = tuned_linear_forecast(spark, awkward_dir, out_dir).collect()
    assert len(fitted_penalties) == 13 and fitted_penalties[9:] == [
        0.1,
        0.1,
        0.1,
        rows[0].penalty,
    ]

    series = defaultdict(list)
    penalties = [0.001, 0.01, 0.1, 1.0]
    for day in (
        run_sql(prepend_shared_ctes("FROM panel"), awkward_dir)
        .sort_by("date")
        .to_pylist()
    ):
        series[day["store_id"], day["item_id"]].append(day)
    folds = [
        made_up.SALES_DAYS[-28 * offset - 28 : -28 * offset] for offset in (1, 2, 3)
    ]
    scores = np.mean(
        [
            list(map(plain_wape, reference_forecasts(series, dates, penalties)))
            for dates in folds
        ],
        axis=0,
    )
    (expected,) = reference_forecasts(
        series, made_up.HOLDOUT, [penalties[scores.argmin()]]
    )
    assert {row[:3]: row.sales for row in rows} == {
        key: sales for key, (_, sales) in expected.items()
    }
    assert [row.sales_pred for row in rows] == pytest.approx(
        [expected[row[:3]][0] for row in rows], abs=1e-7
    )
    assert all(
        row[5:] == pytest.approx((penalties[scores.argmin()], scores.min()))
        for row in rows
    )

    tuning_results = read_csv_folder(f"{out_dir}/tuning_results")
    assert [float(row["mean_cv_wape"]) for row in tuning_results] == pytest.approx(
        sorted(scores)
    )
    assert float(
        read_csv_folder(f"{out_dir}/reports/tuned_accuracy")[0]["wape"]
    ) == pytest.approx(plain_wape(expected))
    assert (
        len(read_csv_folder(f"{out_dir}/reports/unforecastable_series"))
        == len(series) - len(rows) // 28
    )
    accuracy_df = forecast_accuracy(
        spark, awkward_dir, forecasts_path=f"{out_dir}/tuned_forecasts"
    )
    assert accuracy_df.first().wape == pytest.approx(plain_wape(expected))


@pytest.mark.parametrize("label_scale", [0.0, 1.0, 5000.0])
def test_ridge_ignores_constant_features_and_matches_reference_across_label_scales(
    spark, label_scale
):
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [
            rng.normal(3, 40, 777),
            np.full(777, 2.99),
            rng.normal(size=777),
            np.zeros(777),
        ]
    )
    labels = 4 + label_scale * (features @ [0.1, 0, 2, 0] + rng.normal(size=777))
    df = spark.createDataFrame(
        zip(labels.tolist(), map(Vectors.dense, features)), ["label", "features"]
    )
    model, (weights, intercept) = RidgeRegression(0.3).fit(
        df.coalesce(2)
    ), reference_ridge(features, labels, 0.3)
    assert [*model.coefficients, model.intercept] == pytest.approx(
        [*weights, intercept], rel=1e-9
    )
    assert model.coefficients[1] == model.coefficients[3] == 0


def make_tree_pipeline():
    tree = DecisionTreeRegressor(featuresCol="chosen", seed=0)
    assembler = VectorAssembler(
        inputCols=["roll_mean_28", "wday", "sell_price"], outputCol="chosen"
    )
    return Pipeline(stages=[assembler, tree]), tree


def test_returns_no_forecasts_without_training_rows(spark, tmp_path, out_dir):
    tables = made_up.make_edge_case_tables()
    tables["daily_sales"] = [
        row for row in tables["daily_sales"] if row[2] >= made_up.SALES_DAYS[-56]
    ]
    forecasts = tuned_linear_forecast(
        spark, made_up.write_tables(tmp_path / "in", tables), out_dir
    )
    assert forecasts.isEmpty() and forecasts.dtypes[-2:] == [
        ("penalty", "double"),
        ("mean_cv_wape", "double"),
    ]
    best_result = read_csv_folder(f"{out_dir}/tuning_results")[0]
    assert (best_result["penalty"], best_result["mean_cv_wape"]) == ("0.001", "")
    assert "no_training_rows" in {
        row["status"]
        for row in read_csv_folder(f"{out_dir}/reports/unforecastable_series")
    }
