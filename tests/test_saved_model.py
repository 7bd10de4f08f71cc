"""Test forecasts, feature importances and strict input validation for a saved model."""

from statistics import mean

import numpy as np
import pytest
from shelfcast.plans import features
from tests import made_up
from tests.comparison import assert_same_rows

FUTURE_DATES = made_up.DAYS[530:558]


def make_tables_for_series(series_keys):
    """Build the synthetic tables with daily sales and sales reports filtered to the given series."""
    tables = made_up.make_edge_case_tables()
    tables["daily_sales"] = [
        row for row in tables["daily_sales"] if row[:2] in series_keys
    ]
    tables["sales_reports"] = [
        row for row in tables["sales_reports"] if row[1:3] in series_keys
    ]
    return tables


@pytest.mark.parametrize(
    ("job", "culprit", "problem"),
    [
        (features.category_codes, ("TX_1", "new item"), "unseen_item"),
        (
            features.horizon_covariates,
            ("TX_41", "A_9"),
            f"no snap on {made_up.HOLDOUT[0]}",
        ),
    ],
)
def test_strict_mode_rejects_invalid_input_and_preserves_valid_results(
    spark, tmp_path, job, culprit, problem
):
    valid_dir = made_up.write_tables(
        tmp_path / "clean", make_tables_for_series(made_up.REGULAR_SERIES)
    )
    assert_same_rows(job(spark, valid_dir, strict=True), job(spark, valid_dir))
    with pytest.raises(
        Exception, match=f"store '{culprit[0]}', item '{culprit[1]}': {problem}"
    ):
        job(
            spark,
            made_up.write_tables(
                tmp_path / "in",
                make_tables_for_series([*made_up.REGULAR_SERIES, culprit]),
            ),
            strict=True,
        ).count()
