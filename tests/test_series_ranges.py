"""Test that ordered panels shuffle and sort whole series, and that large key lookups shuffle few unmatched rows."""

import re

from shelfcast.operators import series
from shelfcast.operators.frames import semi_join_keys, apply_bloom_filter
from shelfcast.operators.panel import ordered_panel
from shelfcast.plans.inputs import InputTables
from tests.comparison import assert_same_rows


def test_panel_is_ordered_without_sorting_by_date(
    spark, awkward_dir, capsys, monkeypatch
):
    monkeypatch.setattr(series, "_MAX_RANGE_DAYS", 3000)
    inputs = InputTables(spark, awkward_dir)
    panel = ordered_panel(inputs.priced_series(), inputs.calendar, inputs.stores)
    panel.explain()
    assert not re.search(r"Sort \[.*date", capsys.readouterr().out)
    keys = panel.select(*series.SERIES_DAY_KEY).collect()
    assert keys == sorted(keys) and panel.rdd.getNumPartitions() >= len(keys) / 3000
    assert_same_rows(panel, inputs.panel())


def test_semi_join_above_broadcast_limit_applies_bloom_filter_and_matches_exactly(
    spark,
):
    df = spark.range(50_000).selectExpr("nullif(id div 5, 0) AS key", "id")
    keys_df = spark.range(0, 20_000, 10).selectExpr("int(nullif(id, 0)) AS key")
    expected_df = df.join(keys_df, "key", "left_semi")
    assert_same_rows(
        semi_join_keys(df, keys_df.union(keys_df), max_rows=10), expected_df
    )
    assert apply_bloom_filter(df, keys_df).count() < 1.05 * expected_df.count()
