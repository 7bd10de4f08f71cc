"""Access to the input tables in a data directory and the derived views shared by jobs."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.horizons import collect_distinct_dates, get_holdout_horizon
from shelfcast.operators.panel import build_packed_panel, build_panel
from shelfcast.operators.prices import with_prices
from shelfcast.operators.reports import validate_reports
from shelfcast.operators.reshape import get_day_columns, wide_to_series
from shelfcast.operators.runs import join_actuals, summarize_models
from shelfcast.operators.segments import with_profile, with_segments
from shelfcast.operators.series import (
    SERIES_DAY_KEY,
    days_between,
    pack_series,
    cluster_within_partitions,
)
from shelfcast.sources.results import read_result
from shelfcast.sources.tables import read_table
from shelfcast.workspace import checkpointed


@dataclass
class InputTables:
    """Lazy views of the tables in ``data_dir``. Set ``forecasts_path`` to read saved runs as the issued forecasts."""

    spark: SparkSession
    data_dir: str
    forecasts_path: str = ""

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def sales(self) -> DataFrame:
        """Daily sales, including duplicates."""
        return self.table("daily_sales").select(*SERIES_DAY_KEY, "sales")

    @cached_property
    def calendar(self) -> DataFrame:
        """Calendar dimension with one row per date."""
        return self.table("retail_calendar")

    @cached_property
    def stores(self) -> DataFrame:
        """Store dimension with one row per store."""
        return self.table("stores")

    @cached_property
    def prices(self) -> DataFrame:
        """Weekly prices, including duplicates."""
        return self.table("sell_prices")

    @cached_property
    def forecasts(self) -> DataFrame:
        """Issued forecasts, including duplicates."""
        if self.forecasts_path:
            return read_result(self.spark, self.forecasts_path).select(
                "model", "cutoff", *SERIES_DAY_KEY, "sales_pred"
            )
        return self.table("issued_forecasts")

    @cached_property
    def models(self) -> DataFrame:
        """Each model's latest cutoff and date range, computed in a single scan of the forecasts."""
        return checkpointed(summarize_models(self.forecasts))

    @cached_property
    def forecast_span(self) -> tuple[date | None, date | None]:
        """First and last forecast dates. Sales outside this range are not needed to evaluate the runs."""
        return tuple(self.models.agg(F.min("first_date"), F.max("last_date")).first())

    @cached_property
    def dates(self) -> list[date]:
        """Distinct dates in the daily sales, in ascending order."""
        return collect_distinct_dates(self.sales)

    def history(self, horizon: int) -> DataFrame:
        """Return daily sales before the holdout period, including duplicates."""
        return self.sales.filter(
            F.col("date") < F.lit(get_holdout_horizon(self.dates, horizon).cutoff)
        )

    def series(self) -> DataFrame:
        """Return daily sales packed by series."""
        return pack_series(self.sales)

    def wide_series(self, start_date: date) -> DataFrame:
        """Return the wide sales table from ``start_date`` onward, packed by series."""
        wide_df = self.table("sales_wide")
        return wide_to_series(
            wide_df, get_day_columns(wide_df, self.calendar, start_date)
        )

    def profiles(self) -> DataFrame:
        """Return demand statistics for each series."""
        return with_profile(self.series()).drop("days")

    def priced_series(self) -> DataFrame:
        """Return packed series with daily sales and filled prices."""
        return with_prices(self.series(), self.calendar, self.prices)

    def panel(self) -> DataFrame:
        """Return deduplicated daily sales with calendar attributes and filled prices."""
        return build_panel(self.series(), self.calendar, self.stores, self.prices)

    def packed_panel(self) -> DataFrame:
        """Return packed series with daily sales and covariates."""
        return build_packed_panel(
            pack_series(cluster_within_partitions(self.sales)),
            self.calendar,
            self.stores,
            self.prices,
        )

    def check(self, reports: DataFrame) -> DataFrame:
        """Validate sales reports against the stores and calendar, adding a ``problem`` column."""
        return validate_reports(reports, self.stores, self.calendar)

    def checked_reports(self) -> DataFrame:
        """Return the full sales feed with validation results."""
        return self.check(self.table("sales_reports"))

    def on_forecast_dates(self, series: DataFrame) -> DataFrame:
        """Trim packed series to the date range of the issued forecasts."""
        return series.withColumn("days", days_between(*self.forecast_span))

    def actuals(self) -> DataFrame:
        """Return packed sales within the date range of the issued forecasts. Other dates are not read."""
        return pack_series(
            self.sales.filter(F.col("date").between(*map(F.lit, self.forecast_span)))
        )

    def matches(self) -> DataFrame:
        """Left join issued forecasts to actual sales."""
        return join_actuals(self.forecasts, self.actuals())

    def matches_with_zero_share(self) -> DataFrame:
        """Return ``matches`` with the share of zero-sales days over each series' full history."""
        return join_actuals(
            self.forecasts, self.on_forecast_dates(with_profile(self.series()))
        )

    def segmented_matches(self) -> DataFrame:
        """Return ``matches`` with each series' statistics and segment."""
        return join_actuals(
            self.forecasts,
            with_segments(self.on_forecast_dates(with_profile(self.series()))),
        )
