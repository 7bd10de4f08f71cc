"""Units sold and revenue per series, based on the available weekly prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.series import SERIES_KEY, join_series


def compute_series_totals(
    sales: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute row counts, date range, units, priced days and revenue for each series in ``sales`` or ``prices``.

    Both tables must be deduplicated. A day is priced if its own week has a finite price; gaps are not filled.
    Aggregation and join keys start with the series key, so tables bucketed by series are not shuffled.
    """
    grouped_by_week = sales.join(
        F.broadcast(calendar.select("date", "wm_yr_wk")), "date", "left"
    ).groupBy(*SERIES_KEY, "wm_yr_wk")
    weekly_sales = grouped_by_week.agg(
        F.count("*").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.zeroifnull(F.sum("sales")).alias("units"),
    )
    series_sales = weekly_sales.groupBy(*SERIES_KEY).agg(
        F.sum("n_days").alias("n_days"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("units").alias("units"),
        F.sort_array(F.collect_list(F.struct("wm_yr_wk", "n_days", "units"))).alias(
            "weeks"
        ),
    )
    valid_price_entry = F.when(
        finite_or_null("sell_price").isNotNull(), F.struct("wm_yr_wk", "sell_price")
    )
    price_by_week = F.map_from_entries(F.collect_list(valid_price_entry)).alias(
        "price_by_week"
    )
    series_prices = prices.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_weeks"), price_by_week
    )

    def get_price(week: Column) -> Column:
        return F.try_element_at("price_by_week", week["wm_yr_wk"])

    priced_weeks = F.filter("weeks", lambda week: get_price(week).isNotNull())
    revenue = F.aggregate(
        priced_weeks,
        F.lit(0.0),
        lambda acc, week: acc + week["units"] * get_price(week),
    )
    return join_series(series_sales, series_prices, "full").select(
        *SERIES_KEY,
        F.zeroifnull("n_days").alias("n_days"),
        "first_date",
        "last_date",
        F.zeroifnull("n_weeks").alias("n_weeks"),
        F.zeroifnull("units").alias("units"),
        F.zeroifnull(arrays.total(priced_weeks["n_days"])).alias("n_priced_days"),
        F.zeroifnull(revenue).alias("revenue"),
    )
