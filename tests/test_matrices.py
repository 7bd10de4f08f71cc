"""Tests that date-by-series matrices round-trip the sales history losslessly."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import matrices
from shelfcast.operators.series import SERIES_DAY_KEY, filter_series
from shelfcast.plans.inputs import InputTables
from shelfcast.plans.matrices import date_series_matrix, top_series_columns
from shelfcast.plans.preparation import top_series_history
from shelfcast.sources.results import read_result
from tests import made_up
from tests.comparison import assert_same_rows


@pytest.fixture
def known_history(spark, awkward_dir):
    return InputTables(spark, awkward_dir).history(28).dropna().distinct()


def test_matrix_round_trips_across_tiles(
    spark, awkward_dir, out_dir, known_history, monkeypatch
):
    monkeypatch.setattr(matrices, "_TILE_SERIES", 3)
    cells_df = date_series_matrix(spark, awkward_dir, out_dir).selectExpr(
        "date", "store_id", "posexplode(sales) AS (position, sales)"
    )
    long_df = cells_df.dropna().join(
        read_result(spark, f"{out_dir}/item_positions"), ["store_id", "position"]
    )
    assert_same_rows(long_df.select(*SERIES_DAY_KEY, "sales"), known_history)


def test_requested_series_pivot_to_columns_and_round_trip(
    spark, awkward_dir, out_dir, known_history
):
    series_keys = (
        ("TX_1", "gaps"),
        ("ca_1", ""),
        ("CA_1", ""),
        ("CA_1", "É_1"),
        ("no.such", "`series`"),
    )
    date_series_matrix(spark, awkward_dir, out_dir, pairs=series_keys)
    wide_df = read_result(spark, f"{out_dir}/series_columns")
    assert (
        wide_df.columns[:3] == ["date", "1:TX_1:gaps", "2:ca_1:"]
        and wide_df.count() == len(made_up.SALES_DAYS) - 29
    )
    assert_same_rows(
        matrices.unpivot_series(wide_df), filter_series(known_history, *series_keys)
    )


def test_top_series_round_trip_and_unused_ranks_are_null(spark, awkward_dir):
    wide_df = top_series_columns(spark, awkward_dir, count=40)
    history_df = top_series_history(spark, awkward_dir, count=40).withColumnsRenamed(
        {"ds": "date", "y": "sales"}
    )
    assert_same_rows(
        matrices.unpivot_series(wide_df),
        history_df.select(*SERIES_DAY_KEY, "sales").dropna(),
    )
    assert wide_df.agg(F.count("rank_40")).first()[0] == 0


def test_exceeding_column_limit_raises(spark, awkward_dir):
    series_keys = tuple(
        ("CA_1", str(item)) for item in range(matrices.MAX_SERIES_COLUMNS + 1)
    )
    with pytest.raises(ValueError, match="too many"):
        date_series_matrix(spark, awkward_dir, pairs=series_keys)
    with pytest.raises(ValueError, match="too many"):
        top_series_columns(spark, awkward_dir, count=len(series_keys))


def test_tile_members_are_pruned_from_exploded_rows(spark, awkward_dir, capsys):
    date_series_matrix(spark, awkward_dir).explain()
    passthrough_cols = re.findall(
        r"Generate .*, \[(.*?)\], false, \[", capsys.readouterr().out
    )
    assert passthrough_cols and not any(
        "members" in columns for columns in passthrough_cols
    )
