"""Conversions between the wide sales export, packed series and date-aligned matrices."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.operators.frames import broadcast_if_small
from shelfcast.operators.series import SERIES_KEY, build_placeholder_days

DAY_PREFIX = "d_"


def get_day_columns(
    wide_df: DataFrame, calendar: DataFrame, start_date: date
) -> dict[str, date]:
    """Map the wide table's day columns on or after ``start_date`` to their dates, in date order."""
    day_columns = {name for name in wide_df.columns if name.startswith(DAY_PREFIX)}
    calendar_rows = (
        calendar.filter(F.col("date") >= start_date).select("date", "d").collect()
    )
    return {label: day for day, label in sorted(calendar_rows) if label in day_columns}


def _day_columns_to_array(day_columns: Mapping[str, date]) -> Column:
    """Combine the day columns into one array, which is much faster to plan than unpivoting hundreds of columns."""
    quoted_names = ", ".join(f"`{label}`" for label in day_columns)
    return F.expr(f"array({quoted_names})").cast("array<bigint>")


def wide_to_series(
    wide_df: DataFrame, day_columns: Mapping[str, date], *extra_cols: str
) -> DataFrame:
    """Pack the day columns into series, keeping null cells and ``extra_cols`` and deduplicating by series key."""
    deduped = wide_df.select(
        *SERIES_KEY, *extra_cols, _day_columns_to_array(day_columns).alias("sales")
    ).dropDuplicates(SERIES_KEY)
    entries = F.arrays_zip(
        arrays.date_array(day_columns.values()).alias("date"), F.col("sales")
    )
    return deduped.select(*SERIES_KEY, *extra_cols, entries.alias("days"))


def sum_units_by_series(
    wide_df: DataFrame, day_columns: Mapping[str, date]
) -> DataFrame:
    """Return each series' ``dept_id`` and total ``units`` over the day columns, summed before the shuffle."""
    return wide_df.select(
        "dept_id",
        *SERIES_KEY,
        arrays.total(_day_columns_to_array(day_columns)).alias("units"),
    ).distinct()


def rank_top_items(series_totals: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` items per department by total ``units``, breaking ties by lowest item ID.

    Spark applies the limit in each task before the final shuffle, so a large department is never fully sorted.
    """
    item_totals = (
        series_totals.filter(F.isnotnull("dept_id"))
        .groupBy("dept_id", "item_id")
        .agg(F.sum("units").alias("units"))
    )
    rank_window = Window.partitionBy("dept_id").orderBy(F.desc("units"), "item_id")
    return item_totals.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= count
    )


def filter_stores_and_items(
    df: DataFrame, store_ids: Sequence[str], items: DataFrame
) -> DataFrame:
    """Filter to rows from the given stores whose ``item_id`` is in ``items``."""
    store_rows = df.filter(F.col("store_id").isin(*store_ids))
    return store_rows.join(
        broadcast_if_small(items.select("item_id")), "item_id", "left_semi"
    )


def align_to_dates(series: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Build a ``sales`` array for each packed series with one element per date, using null for missing dates.

    ``dates`` must include every date present in the series.
    """
    date_axis = arrays.date_array(dates)
    placeholders = build_placeholder_days(F.array_except(date_axis, F.col("days.date")))
    return series.select(
        *SERIES_KEY,
        F.array_min(date_axis).alias("first_date"),
        F.array_max(date_axis).alias("last_date"),
        F.sort_array(F.concat("days", placeholders))["sales"].alias("sales"),
    )
