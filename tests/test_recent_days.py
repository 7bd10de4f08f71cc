"""Tests that forecast inputs built from each series' recent days match those built from its full history."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.horizons import build_forecast_origins, get_future_horizon
from shelfcast.operators.panel import trim_to_recent_days, with_planned_days
from shelfcast.operators.readiness import with_recent_history
from shelfcast.operators.series import SERIES_KEY, unpack_series
from shelfcast.plans.inputs import InputTables
from shelfcast.sources.results import materialize_series


@pytest.mark.parametrize(
    ("priced", "listed_every"),
    [(InputTables.packed_panel, 1), (InputTables.priced_series, 9)],
)
def test_last_price_is_forward_filled_regardless_of_age(
    spark, awkward_dir, priced, listed_every
):
    inputs = InputTables(spark, awkward_dir)
    inputs.prices = inputs.prices.filter(
        F.pmod(F.hash(*SERIES_KEY, "wm_yr_wk"), listed_every) == 0
    )
    full_history_df = materialize_series(priced(inputs))
    horizon = get_future_horizon(inputs.dates)

    def collect_origins(series_df):
        planned_df = with_planned_days(
            series_df, horizon, inputs.calendar, inputs.stores, inputs.prices
        )
        return sorted(
            with_recent_history(build_forecast_origins(planned_df, horizon)).collect()
        )

    assert (
        unpack_series(trim_to_recent_days(full_history_df)).count()
        < unpack_series(full_history_df).count()
    )
    assert collect_origins(trim_to_recent_days(full_history_df)) == collect_origins(
        full_history_df
    )
