"""Demand profiling: seasonality, events, volatility, intermittency and price response."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import seasonality, segments
from shelfcast.operators.distributions import (
    compute_approx_percentiles,
    unpivot_measures,
)
from shelfcast.operators.prices import (
    compute_price_change_deltas,
    estimate_item_elasticity,
    summarize_price_response,
)
from shelfcast.operators.series import SERIES_KEY, count_days, unpack_series
from shelfcast.plans.inputs import InputTables
from shelfcast.sources.results import write_reports, write_table
from shelfcast.workspace import checkpointed, run_in_parallel, new_scratch_path

__all__ = [
    "profile_demand",
    "daily_totals",
    "weekday_profile",
    "month_profile",
    "event_effect",
    "event_type_effect",
    "benefit_day_effect",
    "volatility_threshold",
    "segment_summary",
    "series_intermittency",
    "intermittency_summary",
    "series_histograms",
    "price_change_deltas",
    "price_response",
    "price_elasticity",
    "approx_assortment_counts",
    "approx_series_percentiles",
]


def write_segments(profiles: DataFrame, out_dir: str) -> DataFrame:
    """Write the ``segments`` table used by the modeling and evaluation stages."""
    return write_table(
        profiles.select(*SERIES_KEY, "mean", "std", "cv", "segment"),
        f"{out_dir}/segments",
    )


def write_profile(series: DataFrame, calendar: DataFrame, out_dir: str) -> DataFrame:
    """Write all profile reports and the ``segments`` table, and return that table.

    ``series`` must be packed and include prices. ``calendar`` only needs to cover the dates in ``series``.
    """
    series = checkpointed(series)
    date_bounds = {
        "first_date": F.array_min("days.date"),
        "last_date": F.array_max("days.date"),
    }
    totals, profiles, _ = run_in_parallel(
        series.sparkSession,
        [
            partial(checkpointed, seasonality.aggregate_by_date(unpack_series(series))),
            partial(
                segments.with_segments,
                segments.with_profile(series).withColumns(date_bounds).drop("days"),
            ),
            partial(
                write_reports,
                out_dir,
                price_response=summarize_price_response(
                    compute_price_change_deltas(series)
                ),
            ),
        ],
    )
    overview = profiles.agg(
        F.zeroifnull(F.sum("n_days")).alias("n_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_distinct("store_id").alias("n_stores"),
    )
    write_reports(
        out_dir,
        overview=overview,
        daily_totals=totals.select("date", "units", "n_series").orderBy("date"),
        weekday_profile=seasonality.mean_sales_by_weekday(totals, calendar),
        month_profile=seasonality.mean_sales_by_month(totals, calendar),
        event_effect=seasonality.mean_sales_by_event(totals, calendar),
        event_type_effect=seasonality.mean_sales_by_event_type(totals, calendar),
        volatility_threshold=segments.summarize_volatility(profiles),
        segment_summary=segments.summarize_segments(profiles),
        intermittency_summary=segments.summarize_intermittency(profiles),
        series_histograms=segments.build_profile_histograms(profiles),
    )
    return write_segments(profiles, out_dir)


def profile_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all demand profile reports and the series segments used by downstream stages.

    Sales are read once for all reports. Returns the saved ``segments`` table.
    """
    inputs = InputTables(spark, data_dir)
    return write_profile(
        inputs.priced_series(),
        inputs.calendar,
        out_dir or new_scratch_path(spark, "profile"),
    )


def _load_totals_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputTables(spark, data_dir)
    return seasonality.aggregate_by_date(inputs.sales.distinct()), inputs.calendar


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total units and the series count for each date."""
    return seasonality.aggregate_by_date(
        InputTables(spark, data_dir).sales.distinct()
    ).drop("n_values")


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales by weekday, Monday to Sunday."""
    return seasonality.mean_sales_by_weekday(
        *_load_totals_and_calendar(spark, data_dir)
    )


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales by month of the year."""
    return seasonality.mean_sales_by_month(*_load_totals_and_calendar(spark, data_dir))


def event_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sales on event and non-event days."""
    return seasonality.mean_sales_by_event(*_load_totals_and_calendar(spark, data_dir))


def event_type_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank event types by mean sales, since positive and negative effects cancel out in a single event flag."""
    return seasonality.mean_sales_by_event_type(
        *_load_totals_and_calendar(spark, data_dir)
    )


def benefit_day_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's mean sales on SNAP benefit days and other days."""
    inputs = InputTables(spark, data_dir)
    totals = seasonality.aggregate_by_date(inputs.sales.distinct(), "store_id")
    return seasonality.mean_sales_by_benefit_day(totals, inputs.calendar, inputs.stores)


def volatility_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and median of the coefficient of variation; the median splits stable from volatile series."""
    return segments.summarize_volatility(
        checkpointed(InputTables(spark, data_dir).profiles().select("cv"))
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stable and volatile segments by series count, volume and variability."""
    return segments.summarize_segments(
        segments.with_segments(InputTables(spark, data_dir).profiles())
    )


def series_intermittency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' share of zero-sales days and flag series above 20% as intermittent."""
    profiles = (
        InputTables(spark, data_dir)
        .profiles()
        .withColumn("intermittent", segments.is_intermittent())
    )
    return profiles.select(
        *SERIES_KEY, "n_days", "zero_days", "zero_share", "intermittent"
    )


def intermittency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the frequency of zero-sales days across all series."""
    return segments.summarize_intermittency(
        checkpointed(count_days(InputTables(spark, data_dir).sales))
    )


def series_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = segments.HISTOGRAM_BINS
) -> DataFrame:
    """Build equal-width histograms of per-series volatility and percentage of zero-sales days."""
    return segments.build_profile_histograms(
        checkpointed(InputTables(spark, data_dir).profiles()), bins
    )


def price_change_deltas(
    spark: SparkSession, data_dir: str, *, window: int = 7
) -> DataFrame:
    """Compare mean sales in the window starting at each price change with the preceding window."""
    return compute_price_change_deltas(
        InputTables(spark, data_dir).priced_series(), window
    )


def price_response(spark: SparkSession, data_dir: str, *, window: int = 7) -> DataFrame:
    """Measure each series' price sensitivity as its mean sales change after price increases and after decreases."""
    return summarize_price_response(price_change_deltas(spark, data_dir, window=window))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's price elasticity (percent change in sales per 1% price increase) across all stores."""
    return estimate_item_elasticity(InputTables(spark, data_dir).priced_series())


def approx_assortment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of items and series with sales by month, by year and overall."""
    return seasonality.estimate_active_assortment(InputTables(spark, data_dir).sales)


def approx_series_percentiles(
    spark: SparkSession, data_dir: str, *, points: tuple[int, ...] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of per-series mean sales, volatility and share of zero-sales days."""
    measures = unpivot_measures(
        InputTables(spark, data_dir).profiles(), ["mean", "cv", "zero_share"]
    )
    return compute_approx_percentiles(
        measures, ["measure"], "value", points
    ).withColumnRenamed("n_values", "n_series")
