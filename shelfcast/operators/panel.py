"""The daily panel: sales enriched with calendar and price data, in long format or packed for models."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.operators.calendar import (
    CALENDAR_ATTRIBUTES,
    DateLookup,
    get_snap_columns,
    is_event,
    state_snap_flag,
    with_calendar,
    with_state,
    with_state_calendar,
)
from shelfcast.operators.features import COVARIATES, LOOKBACK
from shelfcast.operators.horizons import Horizon
from shelfcast.operators.prices import PRICE_COLUMNS, with_prices
from shelfcast.operators.series import (
    SERIES_KEY,
    build_placeholder_days,
    range_partition_series,
    pack_series,
    unpack_series,
    with_days,
)

PANEL_COLUMNS = [
    "item_id",
    "store_id",
    "sales",
    "date",
    *CALENDAR_ATTRIBUTES,
    "snap",
    "is_event",
    *PRICE_COLUMNS,
]


def unpack_panel(
    priced: DataFrame, calendar: DataFrame, stores: DataFrame
) -> DataFrame:
    """Explode packed series with prices into panel rows, clustered by series and ordered by date within each."""
    return with_calendar(unpack_series(priced), calendar, stores).select(*PANEL_COLUMNS)


def ordered_panel(
    priced: DataFrame, calendar: DataFrame, stores: DataFrame, *leading: Column
) -> DataFrame:
    """Return the panel rows sorted by any series-level ``leading`` columns, then by store, item and date.

    Series are range-partitioned and sorted while still packed, which avoids shuffling individual days.
    """
    daily_rows = unpack_series(
        range_partition_series(with_state(priced, stores), *leading)
    )
    return with_state_calendar(daily_rows, calendar).select(*PANEL_COLUMNS)


def build_panel(
    series: DataFrame, calendar: DataFrame, stores: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build the long-format panel from packed sales."""
    return unpack_panel(with_prices(series, calendar, prices), calendar, stores)


def pack_panel(panel: DataFrame) -> DataFrame:
    """Pack the panel into one row per series, whose ``days`` hold sales and numeric ``COVARIATES``."""
    int_flags = {
        name: F.col(name).cast("int") for name in ("is_event", "price_change_flag")
    }
    return pack_series(panel.withColumns(int_flags), ["sales", *COVARIATES])


def build_packed_panel(
    series: DataFrame, calendar: DataFrame, stores: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build the equivalent of ``pack_panel(build_panel(...))`` without unpacking the series."""
    numeric_columns = [
        "wday",
        "month",
        is_event().cast("int").alias("is_event"),
        *get_snap_columns(calendar).values(),
    ]
    calendar_lookup = DateLookup(calendar.select("date", *numeric_columns))
    get_calendar_values = partial(calendar_lookup.along, F.col("stretches"))
    day_fields = {
        "date": F.col("days.date"),
        "sales": F.col("days.sales"),
        "wday": get_calendar_values("wday"),
        "month": get_calendar_values("month"),
        "is_event": get_calendar_values("is_event", default=0),
        "snap": F.coalesce(state_snap_flag(calendar, get_calendar_values), F.array()),
        "sell_price": F.col("days.sell_price"),
        "price_change_flag": F.col("days.price_change_flag").cast("array<int>"),
    }
    enriched = with_state(with_prices(series, calendar, prices), stores)
    with_date_ranges = enriched.withColumn(
        "stretches", calendar_lookup.stretches(F.col("days.date"))
    )
    return with_days(with_date_ranges, day_fields).select(*SERIES_KEY, "days")


def trim_to_recent_days(panel: DataFrame) -> DataFrame:
    """Trim packed series with prices to the days needed to forecast future dates.

    Keeps the last ``LOOKBACK`` rows and all rows since the last price change, as that price may be forward-filled.
    """
    days_since_change = F.array_position(
        F.reverse("days.price_change_flag").cast("array<int>"), 1
    ).cast("int")
    days_to_keep = F.when(
        days_since_change > 0, F.greatest(days_since_change, F.lit(LOOKBACK))
    ).otherwise(F.size("days"))
    return panel.withColumn("days", arrays.take_last(F.col("days"), days_to_keep))


def with_planned_days(
    panel: DataFrame,
    horizon: Horizon,
    calendar: DataFrame,
    stores: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Append the horizon's dates to a packed panel, with planned covariates and null sales.

    Weeks without a planned price are forward-filled. Series that never had a price are left
    unchanged, since no model was trained on them.
    """
    history = F.arrays_zip(
        F.col("days.date").alias("date"), F.col("days.sales").alias("sales")
    )
    has_price = F.get("days", 0)["sell_price"].isNotNull()
    extended_days = F.when(
        has_price,
        F.concat(history, build_placeholder_days(arrays.date_array(horizon.dates))),
    ).otherwise(history)
    return build_packed_panel(
        panel.withColumn("days", extended_days), calendar, stores, prices
    )
