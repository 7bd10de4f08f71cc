"""Tests that a panel refresh writes daily rows using the existing partitioning of their series."""

import re
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from shelfcast.plans.maintenance import refresh_panel_from_files


def test_panel_rows_are_not_shuffled_between_explode_and_write(
    spark, awkward_dir, out_dir, capsys
):
    original_parquet = DataFrameWriter.parquet
    written_dfs = []

    def capture_and_write(writer, path, **options):
        if "/merged_panel/" in path:
            written_dfs.append(writer._df)
        original_parquet(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        refresh_panel_from_files(spark, awkward_dir, out_dir)
    initial_df, rebuilt_df, *_ = written_dfs
    for df in (initial_df, rebuilt_df):
        df.explain()
        assert (
            re.search(r"- (Exchange|Generate) ", capsys.readouterr().out)[1]
            == "Generate"
        )
