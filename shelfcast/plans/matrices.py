"""Pivot the sales history into matrices with dates as rows and series as columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.horizons import HORIZON_DAYS
from shelfcast.operators.matrices import (
    MAX_SERIES_COLUMNS,
    item_positions,
    build_matrix_columns,
    pivot_series,
    transpose_to_date_rows,
)
from shelfcast.operators.series import (
    SERIES_KEY,
    pack_series,
    rank_top_series,
    unpack_series,
)
from shelfcast.plans.inputs import InputTables
from shelfcast.plans.preparation import NUM_TOP_SERIES
from shelfcast.sources.results import write_reports, write_table
from shelfcast.workspace import checkpointed, new_scratch_path

__all__ = ["date_series_matrix", "top_series_columns"]


def date_series_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pairs: tuple[tuple[str, str], ...] = (),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Reshape the history to one row per date and store, with one array element per item in that store.

    Writes ``item_positions``, which maps positions to items. Given (store, item) ``pairs``, also writes
    ``series_columns``: one row per date and one ``<n>:<store>:<item>`` column per pair. Too many pairs raise an error.
    """
    out_dir = out_dir or new_scratch_path(spark, "date_series_matrix")
    inputs = InputTables(spark, data_dir)
    history = inputs.history(horizon)
    dates = inputs.dates[:-horizon]
    if pairs:
        # Column names are case-insensitive, so the index prefix disambiguates IDs that differ only in case.
        series_by_column = {
            f"{index}:{store}:{item}": (store, item)
            for index, (store, item) in enumerate(pairs, 1)
        }
        write_table(
            pivot_series(history, dates, series_by_column).orderBy("date"),
            f"{out_dir}/series_columns",
        )
    matrix_columns = build_matrix_columns(pack_series(history), dates)
    write_table(item_positions(matrix_columns), f"{out_dir}/item_positions")
    return transpose_to_date_rows(matrix_columns, dates)


def top_series_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    count: int = NUM_TOP_SERIES,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Pivot the top-selling series for a spreadsheet: one row per date and one ``rank_<n>`` column per series.

    The ``column_series`` report maps each column to its series. A rank with no series gets an all-null column.
    """
    if count > MAX_SERIES_COLUMNS:
        raise ValueError(
            f"{count} series are too many for a column each; at most {MAX_SERIES_COLUMNS} fit."
        )
    inputs = InputTables(spark, data_dir)
    top_series = checkpointed(
        rank_top_series(pack_series(inputs.history(horizon)), F.col("days"), count)
    )
    ranking = top_series.select("rank", *SERIES_KEY, "units")
    write_reports(
        out_dir or new_scratch_path(spark, "top_series_columns"), column_series=ranking
    )
    placeholders = {f"rank_{rank}": (None, None) for rank in range(1, count + 1)}
    series_by_column = placeholders | {
        f"rank_{row.rank}": (row.store_id, row.item_id) for row in ranking.collect()
    }
    return pivot_series(
        unpack_series(top_series), inputs.dates[:-horizon], series_by_column
    )
