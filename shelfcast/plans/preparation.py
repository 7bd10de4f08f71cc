"""Build the daily panel from raw sales, calendar and price data."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.operators import reshape
from shelfcast.operators.calendar import (
    build_stores_from_ids,
    stores_without_benefit_flag,
    with_calendar,
    with_event_flag,
)
from shelfcast.operators.frames import create_parameter_grid
from shelfcast.operators.horizons import (
    HORIZON_DAYS,
    get_holdout_horizon,
    with_split_labels,
)
from shelfcast.operators.panel import ordered_panel, unpack_panel
from shelfcast.operators.prices import (
    PRICE_COLUMNS,
    compute_price_change_deltas,
    with_prices,
)
from shelfcast.operators.quality import write_and_check
from shelfcast.operators.series import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    pack_series,
    filter_series,
    rank_top_series,
    unpack_series,
)
from shelfcast.plans.inputs import InputTables
from shelfcast.sources import raw_csv
from shelfcast.sources.raw_csv import RawFileNames
from shelfcast.sources.results import write_reports, write_table
from shelfcast.sources.skipping import write_indexed
from shelfcast.workspace import checkpointed, new_scratch_path

__all__ = [
    "prepare_modeling_table",
    "prepare_full_panel",
    "top_items",
    "wide_to_long",
    "long_to_wide",
    "calendar_features",
    "daily_prices",
    "holdout_split",
    "top_series_history",
    "series_lookup",
]

START_DATE = date(2013, 1, 1)
NUM_TOP_ITEMS = 150
NUM_TOP_SERIES = 10
# Default (store, item) pairs for series_lookup.
WATCH_LIST = (
    ("CA_1", "FOODS_3_20000"),
    ("TX_1", "FOODS_3_20001"),
    ("CA_1", "FOODS_3_20003"),
    ("TX_1", "FOODS_3_20004"),
    ("TX_1", "FOODS_3_20006"),
    ("ca_1", "FOODS_3_20001"),
)


@dataclass(frozen=True)
class AssortmentScope:
    """The subset of the assortment to model: one department's top-selling items in the selected stores."""

    dept: str = "FOODS_3"
    stores: tuple[str, ...] = ("CA_1", "TX_1")
    start_date: date = START_DATE
    item_count: int = NUM_TOP_ITEMS


def prepare_modeling_table(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    *,
    scope: AssortmentScope = AssortmentScope(),
    files: RawFileNames = RawFileNames(),
) -> DataFrame:
    """Build, validate and write the daily panel for ``scope`` from the raw CSV exports.

    Writes ``modeling_table``, sorted by store, item and date, and two quality reports. Each file is parsed
    once. Series are filtered and sorted while packed, so only the selected items are exploded into daily rows.
    """
    out_dir = out_dir or new_scratch_path(spark, "modeling_table")
    wide_sales = raw_csv.read_sales(spark, f"{raw_dir}/{files.sales_file}")
    calendar = raw_csv.read_calendar(spark, f"{raw_dir}/{files.calendar_file}")
    prices = raw_csv.read_prices(spark, f"{raw_dir}/{files.prices_file}")
    stores = build_stores_from_ids(scope.stores, calendar)

    day_columns = reshape.get_day_columns(wide_sales, calendar, scope.start_date)
    store_series = checkpointed(
        reshape.wide_to_series(
            wide_sales.filter(F.col("store_id").isin(*scope.stores)),
            day_columns,
            "dept_id",
        )
    )
    dept_series = store_series.filter(F.col("dept_id") == scope.dept).withColumn(
        "units", arrays.total(F.col("days.sales"))
    )
    selected_items = checkpointed(reshape.rank_top_items(dept_series, scope.item_count))
    series, prices = (
        reshape.filter_stores_and_items(df, scope.stores, selected_items)
        for df in (store_series.drop("dept_id"), prices)
    )
    panel = ordered_panel(with_prices(series, calendar, prices), calendar, stores)

    table, missing_values, checks = write_and_check(
        panel, partial(write_indexed, path=f"{out_dir}/modeling_table")
    )
    write_reports(
        out_dir, missing_values=missing_values, panel_quality=checks.summary()
    )
    return table


def prepare_full_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start_date: date = START_DATE,
    indexed: bool = False,
) -> DataFrame:
    """Build, validate and write the daily panel for every item and store in the wide sales table.

    Writes ``panel``, two quality reports and the list of stores without a SNAP flag. An ``indexed``
    panel costs one extra shuffle but lets ``panel_lookup`` skip most of its files.
    """
    out_dir = out_dir or new_scratch_path(spark, "full_panel")
    inputs = InputTables(spark, data_dir)
    build_panel, write_panel = (
        (ordered_panel, write_indexed) if indexed else (unpack_panel, write_table)
    )
    priced_series = with_prices(
        inputs.wide_series(start_date), inputs.calendar, inputs.prices
    )
    panel = build_panel(priced_series, inputs.calendar, inputs.stores)
    table, missing_values, checks = write_and_check(
        panel, partial(write_panel, path=f"{out_dir}/panel")
    )
    write_reports(
        out_dir,
        missing_values=missing_values,
        panel_quality=checks.summary(),
        stores_without_benefit_flag=stores_without_benefit_flag(
            checks.blocks, inputs.calendar, inputs.stores
        ),
    )
    return table


def top_items(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = START_DATE,
    count: int = NUM_TOP_ITEMS,
) -> DataFrame:
    """Rank each department's top-selling items across all stores."""
    inputs = InputTables(spark, data_dir)
    wide_sales = inputs.table("sales_wide")
    day_columns = reshape.get_day_columns(wide_sales, inputs.calendar, start_date)
    return reshape.rank_top_items(
        reshape.sum_units_by_series(wide_sales, day_columns), count
    )


def wide_to_long(
    spark: SparkSession, data_dir: str, *, start_date: date = START_DATE
) -> DataFrame:
    """Unpivot the wide sales table to one row per series and date, preserving nulls."""
    return unpack_series(InputTables(spark, data_dir).wide_series(start_date))


def long_to_wide(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Reshape the history into a matrix with one row per series and one array element per date."""
    inputs = InputTables(spark, data_dir)
    return reshape.align_to_dates(
        pack_series(inputs.history(horizon)), inputs.dates[:-horizon]
    )


def calendar_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich daily sales with the week, weekday, events and the store's SNAP flag.

    Reports the stores without a SNAP flag; their rows are kept with a null ``snap``.
    """
    inputs = InputTables(spark, data_dir)
    stores_without_snap = stores_without_benefit_flag(
        inputs.sales, inputs.calendar, inputs.stores
    )
    write_reports(
        out_dir or new_scratch_path(spark, "calendar_features"),
        stores_without_benefit_flag=stores_without_snap,
    )
    return with_calendar(inputs.sales.distinct(), inputs.calendar, inputs.stores)


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price for each daily sales row, filling gaps within each series and flagging price changes."""
    return unpack_series(InputTables(spark, data_dir).priced_series()).drop("sales")


def holdout_split(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Label each daily sales row as history or as a step of the final holdout."""
    inputs = InputTables(spark, data_dir)
    return with_split_labels(
        inputs.sales.distinct(), get_holdout_horizon(inputs.dates, horizon)
    )


def top_series_history(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = NUM_TOP_SERIES,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return the history, as ``ds`` and ``y``, of the top-selling series before the holdout."""
    top_series = rank_top_series(
        pack_series(InputTables(spark, data_dir).history(horizon)), F.col("days"), count
    )
    return unpack_series(top_series).select(
        *SERIES_KEY,
        "rank",
        "units",
        F.col("date").alias("ds"),
        F.col("sales").alias("y"),
    )


def series_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pairs: tuple[tuple[str, str], ...] = WATCH_LIST,
    start_date: date = START_DATE,
) -> DataFrame:
    """Return daily rows for the requested series, with events, prices and the sales delta after each price change.

    IDs must match exactly; pairs with no matching series in the wide sales table are reported.
    """
    inputs = InputTables(spark, data_dir)
    series, prices = (
        filter_series(df, *pairs)
        for df in (inputs.wide_series(start_date), inputs.prices)
    )
    matched_series = checkpointed(with_prices(series, inputs.calendar, prices))

    pairs_array = F.lit([list(pair) for pair in set(pairs)]).cast(
        "array<array<string>>"
    )
    requested_keys = (
        create_parameter_grid(spark)
        .select(F.explode(pairs_array).alias("pair"))
        .selectExpr("pair[0]", "pair[1]")
        .toDF(*SERIES_KEY)
    )
    write_reports(
        out_dir or new_scratch_path(spark, "lookup"),
        unmatched_pairs=requested_keys.join(matched_series, SERIES_KEY, "left_anti"),
    )

    daily_rows = with_event_flag(unpack_series(matched_series), inputs.calendar).join(
        compute_price_change_deltas(matched_series), SERIES_DAY_KEY, "left"
    )
    return daily_rows.select(
        *SERIES_DAY_KEY, "sales", "is_event", *PRICE_COLUMNS, "delta"
    )
