"""Daily prices derived from weekly price lists, and the sales response to price changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.anomalies import with_price_outlier_flag
from shelfcast.operators.calendar import DateLookup
from shelfcast.operators.series import (
    SERIES_KEY,
    get_day_fields,
    days_before,
    join_series,
    pack_series,
    unpack_series,
    with_days,
)

PRICE_KEY = [*SERIES_KEY, "wm_yr_wk"]
PRICE_COLUMNS = ["sell_price", "price_change_flag"]


def with_prices(series: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the ``PRICE_COLUMNS`` to the days of packed series.

    Missing prices are forward-filled, then back-filled, within each series. Weekly prices are joined as
    one map per series, which avoids a shuffle by week and a window sort. Prices are looked up and filled
    per week, then repeated for each day until the next price change.
    """
    valid_prices = prices.filter(F.isnotnull("sell_price") & ~F.isnan("sell_price"))
    price_by_week = F.map_from_entries(
        F.collect_set(F.struct("wm_yr_wk", "sell_price"))
    )
    joined = join_series(
        series,
        valid_prices.groupBy(*SERIES_KEY).agg(price_by_week.alias("price_by_week")),
        "left",
    )
    week_lookup = DateLookup(calendar.select("date", "wm_yr_wk"))

    def get_price(day_index: Column) -> Column:
        return F.try_element_at(
            "price_by_week",
            week_lookup.on(F.get("days", day_index)["date"], "wm_yr_wk"),
        )

    def find_price_changes(filled_prices: Column) -> Column:
        def detect_change(price: Column, week_index: Column) -> Column:
            change = F.struct(
                F.get("week_starts", week_index).alias("start"), price.alias("price")
            )
            return F.when(
                ~price.eqNullSafe(F.get(filled_prices, week_index - 1)), change
            )

        return F.array_compact(F.transform(filled_prices, detect_change))

    def get_run_length(change: Column, index: Column) -> Column:
        return (
            F.coalesce(F.get("price_changes", index + 1)["start"], F.size("days"))
            - change["start"]
        )

    def expand_prices(change: Column, index: Column) -> Column:
        return F.array_repeat(change["price"], get_run_length(change, index))

    def expand_flags(change: Column, index: Column) -> Column:
        return F.concat(
            F.array(index > 0),
            F.array_repeat(F.lit(False), get_run_length(change, index) - 1),
        )

    with_week_starts = joined.withColumn(
        "week_starts",
        week_lookup.run_starts(week_lookup.stretches(F.col("days.date")), "wm_yr_wk"),
    )
    filled_prices = arrays.fill_gaps(F.transform("week_starts", get_price))
    with_changes = with_week_starts.withColumn(
        "price_changes", arrays.bind_once(filled_prices, find_price_changes)
    )
    daily_prices, change_flags = (
        F.flatten(F.transform("price_changes", expand))
        for expand in (expand_prices, expand_flags)
    )
    change_flags = F.when(F.size("price_changes") > 0, change_flags).otherwise(
        F.array_repeat(F.lit(False), F.size("days"))
    )
    priced_series = with_days(
        with_changes,
        get_day_fields(series) | dict(zip(PRICE_COLUMNS, (daily_prices, change_flags))),
    )
    return priced_series.drop("price_by_week", "week_starts", "price_changes")


def with_price_as_of(
    df: DataFrame, prices: DataFrame, calendar: DataFrame, date_column: str
) -> DataFrame:
    """Add the ``sell_price`` of the series' latest priced week that starts on or before ``date_column``."""
    week_starts = calendar.groupBy("wm_yr_wk").agg(F.min("date").alias("date"))
    dated_prices = prices.filter(finite_or_null("sell_price").isNotNull()).join(
        F.broadcast(week_starts), "wm_yr_wk"
    )
    latest_price = arrays.last_element(days_before(F.date_add(date_column, 1)))[
        "sell_price"
    ]
    return (
        join_series(df, pack_series(dated_prices, ["sell_price"]), "left")
        .withColumn("sell_price", latest_price)
        .drop("days")
    )


def compute_price_change_deltas(
    priced_series: DataFrame, window_size: int = 7
) -> DataFrame:
    """Compare mean sales over the ``window_size`` rows starting at each price change with the preceding window.

    ``priced_series`` must be packed. Changes without a full window on both sides are excluded.
    """

    def compute_change_stats(index: Column) -> Column:
        day = F.get("days", index)
        old_price = F.get("days", index - 1)["sell_price"]
        return F.struct(
            day["date"].alias("date"),
            F.when(day["sell_price"] > old_price, "price up")
            .otherwise("price down")
            .alias("direction"),
            old_price.alias("old_price"),
            day["sell_price"].alias("new_price"),
            arrays.mean(
                F.slice("days", index - window_size + 1, window_size)["sales"]
            ).alias("mean_before"),
            arrays.mean(F.slice("days", index + 1, window_size)["sales"]).alias(
                "mean_after"
            ),
        )

    change_indices = arrays.array_indices_where(
        F.col("days"), lambda day: day["price_change_flag"]
    )
    valid_indices = F.filter(
        change_indices,
        lambda index: index.between(window_size, F.size("days") - window_size),
    )
    change_stats = priced_series.select(
        *SERIES_KEY, F.inline(F.transform(valid_indices, compute_change_stats))
    )
    return change_stats.withColumn("delta", F.col("mean_after") - F.col("mean_before"))


def summarize_price_response(deltas: DataFrame) -> DataFrame:
    """Compute each series' mean change in sales after price increases and after price decreases."""
    return (
        deltas.dropna(subset="delta")
        .groupBy(*SERIES_KEY, "direction")
        .agg(F.count("*").alias("n_changes"), F.avg("delta").alias("mean_delta"))
    )


def estimate_item_elasticity(priced_series: DataFrame) -> DataFrame:
    """Estimate each item's price elasticity from packed series by regressing log mean sales on log price.

    Each price at which a series sold is one observation, weighted by its number of days. Observations are
    demeaned within each store, so a high-volume store with low prices is not mistaken for a price effect.
    """
    daily_rows = unpack_series(priced_series).filter(finite_or_null("sell_price") > 0)
    price_points = daily_rows.groupBy(*SERIES_KEY, "sell_price").agg(
        F.count("sales").alias("n"), F.avg("sales").alias("rate")
    )
    inliers = with_price_outlier_flag(price_points.filter(F.col("rate") > 0)).filter(
        ~F.col("far_off")
    )

    weight = F.col("n")
    series_window = Window.partitionBy(*SERIES_KEY)
    log_columns = {"x": F.log("sell_price"), "y": F.log("rate")}
    demeaned = {
        name: col
        - F.sum(weight * col).over(series_window) / F.sum(weight).over(series_window)
        for name, col in log_columns.items()
    }
    observations = inliers.withColumns(
        {**demeaned, "n_prices": F.count("*").over(series_window)}
    ).filter(F.col("n_prices") > 1)
    slope = F.try_divide(
        F.sum(weight * F.col("x") * F.col("y")), F.sum(weight * F.col("x") * F.col("x"))
    )
    return observations.groupBy("item_id").agg(
        F.count_distinct("store_id").alias("n_stores"),
        F.count("*").alias("n_prices"),
        slope.alias("elasticity"),
    )
