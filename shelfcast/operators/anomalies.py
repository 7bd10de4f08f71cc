"""Anomaly detection for values that do not reflect demand: stockouts, bulk orders and price entry errors."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.functions.numbers import TOLERANCE, finite_or_null
from shelfcast.operators.features import explode_with_positions
from shelfcast.operators.segments import with_moments
from shelfcast.operators.series import SERIES_KEY, SERIES_DAY_KEY, days_between

# Real promotions and price increases do not move a price from its median by this factor.
PRICE_OUTLIER_FACTOR = 4.0


def _zero_runs() -> Column:
    """Return ``run_start``, ``run_end`` and ``run_days`` for each run of consecutive zero-sales rows in ``days``."""

    def build_runs(boundaries: Column) -> Column:
        def build_run(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(boundaries, index - 1) + 1, F.lit(0))
            first = F.get("days", start)["date"]
            last = F.get("days", end - 1)["date"]
            run = F.struct(
                first.alias("run_start"),
                last.alias("run_end"),
                (end - start).alias("run_days"),
            )
            return F.when(end > start, run)

        return F.array_compact(F.transform(boundaries, build_run))

    nonzero_or_null_indices = arrays.array_indices_where(
        F.col("days"), lambda day: ~day["sales"].eqNullSafe(0)
    )
    return arrays.bind_once(
        F.array_append(nonzero_or_null_indices, F.size("days")), build_runs
    )


def find_unlikely_zero_runs(series: DataFrame, max_probability: float) -> DataFrame:
    """Find zero-sales runs with probability below ``max_probability``, assuming zero-sales days are independent.

    A series is active from its first sale to its last. Its mean and ``zero_share`` are computed over that
    period only, with Laplace smoothing so that ``zero_share`` is never 0. Zeros before launch are not
    stockouts. ``lost_units`` estimates lost sales from the series' mean outside the run; it is null while
    the run ``is_open``, because an item with no later sale may simply be delisted.
    """
    sale_dates = F.filter("days", lambda day: day["sales"] > 0)["date"]
    bounds = {"launch": F.array_min(sale_dates), "last_sale": F.array_max(sale_dates)}
    bounds_df = series.withColumns({"runs": _zero_runs(), **bounds})
    active_df = with_moments(
        bounds_df.withColumn("days", days_between(F.col("launch"), F.col("last_sale")))
    )
    zero_share = (F.col("zero_days") + 1) / (F.col("n_days") + 2)
    runs_df = active_df.select("*", zero_share.alias("zero_share"), F.inline("runs"))

    is_open = F.col("run_start") > F.col("last_sale")
    lost_units = F.when(
        ~is_open,
        F.try_divide(
            F.col("units") * F.col("run_days"), F.col("n_values") - F.col("run_days")
        ),
    )
    return (
        runs_df.filter(F.col("run_start") > F.col("launch"))
        .filter(
            F.col("run_days") * F.log("zero_share")
            < math.log(max_probability) - TOLERANCE
        )
        .withColumns({"is_open": is_open, "lost_units": lost_units})
        .select(
            *SERIES_KEY,
            "run_start",
            "run_end",
            "run_days",
            "zero_share",
            "is_open",
            "lost_units"
        )
    )


def find_sales_spikes(
    series: DataFrame, z_threshold: float, window: int = 28, min_values: int = 7
) -> DataFrame:
    """Find days whose sales z-score, relative to the preceding ``window`` rows, exceeds ``z_threshold``.

    Null sales are ignored, and a day's window must have at least ``min_values`` non-null values. The
    standard deviation is floored at 1; otherwise every sale of a slow-moving item would be a spike.

    Windows are slices of the packed series, so no task sorts or buffers the days of more than one series.
    """

    def sum_over_window(term: Callable[[Column], Column]) -> Column:
        return F.aggregate("recent", F.lit(0.0), lambda acc, sales: acc + term(sales))

    def compute_window_stats(mean: Column) -> Column:
        sum_sq = sum_over_window(lambda sales: (sales - mean) * (sales - mean))
        count = F.size("recent").cast("bigint")
        std = F.sqrt(F.try_divide(sum_sq, count - 1))
        return F.struct(
            count.alias("n_recent"), mean.alias("recent_mean"), std.alias("recent_std")
        )

    length = F.least("position", F.lit(window))
    recent = F.slice("sales_path", F.col("position") - length + 1, length)
    # The single-row generators block predicate pushdown, which would inline these expressions into later filters.
    days = explode_with_positions(series).select(
        *SERIES_DAY_KEY, "sales", F.explode(F.array(recent)).alias("recent")
    )
    if z_threshold >= 0:
        days = days.filter(F.col("sales") > F.array_min("recent") + z_threshold)
    mean = F.try_divide(sum_over_window(lambda sales: sales), F.size("recent"))
    compacted_df = days.withColumn("recent", F.array_compact("recent"))
    stats_df = compacted_df.select(
        *SERIES_DAY_KEY,
        "sales",
        F.inline(F.transform(F.array(mean), compute_window_stats))
    )
    z_score = (F.col("sales") - F.col("recent_mean")) / F.greatest(
        "recent_std", F.lit(1.0)
    )
    scored_df = stats_df.withColumn("z_score", z_score)
    return scored_df.filter(
        (F.col("n_recent") >= min_values) & (F.col("z_score") > z_threshold + TOLERANCE)
    )


def with_price_outlier_flag(
    prices: DataFrame, factor: float = PRICE_OUTLIER_FACTOR
) -> DataFrame:
    """Add each series' ``median_price`` and a ``far_off`` flag for prices over ``factor`` times above or below it."""
    price = F.col("sell_price")
    median = F.col("median_price")
    with_median_df = prices.withColumn(
        "median_price", F.median(price).over(Window.partitionBy(*SERIES_KEY))
    )
    return with_median_df.withColumn(
        "far_off", (price > median * factor) | (price * factor < median)
    )


def find_price_outliers(
    prices: DataFrame, factor: float = PRICE_OUTLIER_FACTOR
) -> DataFrame:
    """Find weekly prices more than ``factor`` times above or below the median price of their series."""
    valid_prices = prices.filter(finite_or_null("sell_price").isNotNull()).distinct()
    return (
        with_price_outlier_flag(valid_prices, factor).filter("far_off").drop("far_off")
    )
