"""Date-by-series sales matrices, for workloads that read many series one date at a time."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.operators.frames import (
    broadcast_if_small,
    create_parameter_grid,
    create_literal_table,
    with_global_row_number,
)
from shelfcast.operators.reshape import align_to_dates
from shelfcast.operators.series import SERIES_KEY, SERIES_DAY_KEY, filter_series
from shelfcast.workspace import checkpointed

# Query planning time grows with the column count and degrades sharply beyond about this many.
MAX_SERIES_COLUMNS = 1000
_TILE_SERIES = 256


def build_matrix_columns(series: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Convert each packed series to a matrix column: ``sales`` aligned to ``dates`` and a ``number`` in series key order."""
    return with_global_row_number(
        checkpointed(align_to_dates(series, dates).select(*SERIES_KEY, "sales")),
        SERIES_KEY,
        "number",
    )


def item_positions(columns: DataFrame) -> DataFrame:
    """Return the zero-based ``position`` of each ``build_matrix_columns`` row in its store's arrays."""
    store_offsets = checkpointed(
        columns.groupBy("store_id").agg(F.min("number").alias("first"))
    )
    position = (F.col("number") - F.col("first")).cast("int").alias("position")
    return columns.join(broadcast_if_small(store_offsets), "store_id").select(
        "store_id", position, "item_id"
    )


def transpose_to_date_rows(columns: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Transpose ``build_matrix_columns`` output to one row per date and store, with one ``sales`` element per item.

    Tiles of adjacent series are transposed first, then concatenated per date. This shuffles values as arrays
    without per-value IDs, and distributes a large store across tasks by tile and then by date.
    Each tile is transposed before it is exploded by date, to avoid copying the whole tile into every row.
    """

    def build_date_row(day: Column, index: Column) -> Column:
        return F.struct(
            day.alias("date"),
            F.transform("members", lambda sales: F.get(sales, index)).alias("sales"),
        )

    tiles = columns.groupBy(
        "store_id", F.expr(f"number div {_TILE_SERIES}").alias("tile")
    )
    tiles = tiles.agg(
        F.sort_array(F.collect_list(F.struct("number", "sales")))["sales"].alias(
            "members"
        )
    )
    transposed_tiles = tiles.select(
        "store_id",
        "tile",
        F.inline(F.transform(arrays.date_array(dates), build_date_row)),
    )
    grouped_slices = transposed_tiles.select(
        "date", "store_id", F.struct("tile", "sales").alias("piece")
    ).groupBy("date", "store_id")
    return grouped_slices.agg(
        F.flatten(F.sort_array(F.collect_list("piece"))["sales"]).alias("sales")
    )


def pivot_series(
    rows: DataFrame, dates: Sequence[date], columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot sales to one row per date in ``dates`` and one column per named series, with nulls for missing rows.

    Each column's metadata holds its series key. Duplicate rows count once, and a series may have multiple names.
    """
    if len(columns) > MAX_SERIES_COLUMNS:
        raise ValueError(
            f"{len(columns)} series are too many for a column each; at most {MAX_SERIES_COLUMNS} fit."
        )
    spark = rows.sparkSession
    indexed_keys = [
        (*series_key, index) for index, series_key in enumerate(columns.values())
    ]
    index_lookup = F.broadcast(
        create_literal_table(
            spark, indexed_keys, "store_id STRING, item_id STRING, number INT"
        )
    )
    indexed_sales = filter_series(rows, *columns.values()).join(
        index_lookup, SERIES_KEY
    )
    wide_df = (
        indexed_sales.groupBy("date")
        .pivot("number", list(range(len(columns))))
        .agg(F.max("sales"))
    )
    date_spine = create_parameter_grid(spark).select(
        F.explode(arrays.date_array(dates)).alias("date")
    )
    series_columns = [
        F.col(str(i)).alias(name, metadata=dict(zip(SERIES_KEY, columns[name])))
        for i, name in enumerate(columns)
    ]
    return date_spine.join(wide_df, "date", "left").select("date", *series_columns)


def unpivot_series(wide_df: DataFrame) -> DataFrame:
    """Unpivot ``pivot_series`` output to one row per series and date, dropping nulls."""
    series_fields = [
        field for field in wide_df.schema if set(SERIES_KEY) <= field.metadata.keys()
    ]
    key_arrays = {
        name: F.lit([field.metadata[name] for field in series_fields]).cast(
            "array<string>"
        )
        for name in SERIES_KEY
    }
    sales = F.array(*(F.col("row")[field.name] for field in series_fields)).cast(
        "array<bigint>"
    )
    with_arrays = wide_df.select("date", F.struct("*").alias("row")).withColumns(
        {**key_arrays, "sales": sales}
    )
    return (
        with_arrays.select("date", F.inline(F.arrays_zip(*SERIES_KEY, "sales")))
        .dropna()
        .select(*SERIES_DAY_KEY, "sales")
    )
