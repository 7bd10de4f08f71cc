"""Demand aggregations by date, weekday, month and event.

Sales are first aggregated to one row per date. All calendar profiles are computed from that small table,
which avoids joining the calendar to the raw sales.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.calendar import state_snap_flag, with_event_flag, with_state
from shelfcast.operators.frames import pad_missing_groups
from shelfcast.operators.series import SERIES_KEY

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14


def aggregate_by_date(daily_sales: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate deduplicated daily rows into ``units``, ``n_series`` and the non-null count ``n_values`` per date."""
    return daily_sales.groupBy("date", *extra_group_cols).agg(
        F.zeroifnull(F.sum("sales")).alias("units"),
        F.count("*").alias("n_series"),
        F.count("sales").alias("n_values"),
    )


def _mean_sales_by(daily_totals: DataFrame, *group_cols: str) -> DataFrame:
    return daily_totals.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum("n_values")).alias("n_values"),
        F.try_divide(F.sum("units"), F.sum("n_values")).alias("mean_sales"),
    )


def mean_sales_by_weekday(daily_totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute mean sales per series-day for all seven weekdays, numbered from Monday."""
    with_weekday = daily_totals.join(
        F.broadcast(calendar.filter(F.col("weekday").isin(WEEKDAYS))), "date"
    )
    means = _mean_sales_by(
        pad_missing_groups(with_weekday, weekday=WEEKDAYS), "weekday"
    )
    day_order = F.array_position(F.lit(WEEKDAYS), F.col("weekday")).cast("int")
    return means.select(
        "weekday", day_order.alias("day_order"), "n_values", "mean_sales"
    )


def mean_sales_by_month(daily_totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute mean sales per series-day for each month of the year."""
    return _mean_sales_by(daily_totals.join(F.broadcast(calendar), "date"), "month")


def mean_sales_by_event(daily_totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute mean sales on event and non-event days."""
    return _mean_sales_by(with_event_flag(daily_totals, calendar), "is_event")


def mean_sales_by_event_type(daily_totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute mean sales by the type of each day's first event, ranked in descending order."""
    event_types = calendar.select(
        "date", F.col("event_type_1").alias("event_type")
    ).dropna()
    means = _mean_sales_by(
        daily_totals.join(F.broadcast(event_types), "date"), "event_type"
    )
    rank_window = Window.orderBy(F.desc_nulls_last("mean_sales"), "event_type")
    return means.withColumn("rank", F.row_number().over(rank_window))


def mean_sales_by_benefit_day(
    store_totals: DataFrame, calendar: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute mean sales per state on SNAP and non-SNAP days, from totals per date and store."""
    enriched = with_state(store_totals.join(F.broadcast(calendar), "date"), stores)
    flagged = enriched.withColumn("snap", state_snap_flag(calendar)).dropna(
        subset="snap"
    )
    return _mean_sales_by(flagged, "state_id", "snap")


def estimate_active_assortment(daily_sales: DataFrame) -> DataFrame:
    """Estimate the number of distinct items and series with positive sales per month, per year and overall.

    Monthly HyperLogLog sketches are merged into the longer periods, so only sketches are shuffled.
    """
    monthly_sketches = (
        daily_sales.filter(F.col("sales") > 0)
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("item_id"), _SKETCH_BITS).alias("items"),
            F.hll_sketch_agg(F.xxhash64(*SERIES_KEY), _SKETCH_BITS).alias("series"),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("n_items"),
            F.hll_sketch_estimate(F.hll_union_agg("series")).alias("n_series"),
        )
    )
