"""Publish tables bucketed or sorted by series, and run lookups that take advantage of that layout."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import reports
from shelfcast.operators.ledger import compute_series_totals
from shelfcast.operators.panel import ordered_panel
from shelfcast.operators.series import SERIES_KEY, join_series
from shelfcast.plans.inputs import InputTables
from shelfcast.sources.bucketed import (
    SeriesTables,
    compute_num_buckets,
    estimate_shuffle_bytes,
)
from shelfcast.sources.results import write_reports
from shelfcast.sources.skipping import look_up, write_indexed
from shelfcast.sources.tables import resolve_source_folder
from shelfcast.workspace import checkpointed, new_scratch_path

__all__ = ["publish_series_tables", "panel_lookup"]

# Maps each published table to the column that sorts rows within a series.
_TIME_COLUMNS = {"daily_sales": "date", "sell_prices": "wm_yr_wk"}


def publish_series_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_buckets: int = 0,
) -> DataFrame:
    """Write deduplicated sales and prices bucketed by series key, and return per-series totals.

    Any job can then use ``<out_dir>/series_tables`` as its input directory to avoid shuffling either table.
    They are registered for SQL in this session as ``published_daily_sales`` and ``published_sell_prices``.
    By default, ``n_buckets`` is derived from the estimated shuffle size of the larger table.
    """
    inputs = InputTables(spark, resolve_source_folder(spark, data_dir))
    published = SeriesTables.publish(
        f"{out_dir or new_scratch_path(spark, 'published')}/series_tables",
        {
            name: (inputs.table(name).distinct(), time_column)
            for name, time_column in _TIME_COLUMNS.items()
        },
        n_buckets
        or compute_num_buckets(
            max(estimate_shuffle_bytes(inputs.table(name)) for name in _TIME_COLUMNS)
        ),
        inputs.data_dir,
    )
    published.register()
    return compute_series_totals(*map(published.table, _TIME_COLUMNS), inputs.calendar)


def panel_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    requests_path: str = "",
    panel_path: str = "",
) -> DataFrame:
    """Return the panel rows for the requested series, skipping files that cannot contain them.

    ``requests_path`` is any Parquet table with ``store_id`` and ``item_id``; by default the feed's rejected reports
    are looked up to help with triage. ``panel_path`` is a previously saved panel; by default one is built from the
    daily sales and written as ``panel`` first. Requests with no matching series are reported.
    """
    out_dir = out_dir or new_scratch_path(spark, "panel_lookup")
    inputs = InputTables(spark, data_dir)
    if not panel_path:
        panel_path = f"{out_dir}/panel"
        write_indexed(
            ordered_panel(inputs.priced_series(), inputs.calendar, inputs.stores),
            panel_path,
        )
    requests = (
        spark.read.parquet(requests_path)
        if requests_path
        else reports.filter_invalid_reports(inputs.checked_reports())
    )
    requested_keys = checkpointed(requests.select(*SERIES_KEY).distinct())
    matched_rows = look_up(panel_path, requested_keys)
    write_reports(
        out_dir,
        unmatched_requests=join_series(
            requested_keys, matched_rows.select(*SERIES_KEY).distinct(), "left_anti"
        ),
    )
    return matched_rows
