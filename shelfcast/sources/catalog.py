"""Schemas, keys and partitioning of the incrementally updated tables in an output folder."""

from pyspark.sql import SparkSession

from shelfcast.operators.series import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.sources.stored_table import (
    StoredTable,
    partition_by_month,
    partition_by_series,
    partition_by_week,
)
from shelfcast.sources.tables import SCHEMAS

_SERIES_KEY_SCHEMA = "store_id STRING, item_id STRING"
_DAY_SCHEMA = "date DATE, sales BIGINT"
_REPORTED_DAY_SCHEMA = f"{_DAY_SCHEMA}, report_id BIGINT, received_at TIMESTAMP_NTZ"
_MONTHLY_STATS_SCHEMA = "month DATE, last_date DATE, n_days BIGINT, zero_days BIGINT, n_values BIGINT, units BIGINT, squares DECIMAL(38,0)"
_FILE_PARTITION_EXPR = "pmod(file_id div 1000, 256)"

# Table name -> (schema, key columns, partition expression).
TABLE_SPECS = {
    "merged_sales": (
        f"{_SERIES_KEY_SCHEMA}, {_REPORTED_DAY_SCHEMA}, settled BOOLEAN, settled_sales BIGINT",
        SERIES_DAY_KEY,
        partition_by_month("date"),
    ),
    "merged_prices": (
        f"{SCHEMAS['sell_prices']}, file_id BIGINT, line_no INT",
        [*SERIES_KEY, "wm_yr_wk"],
        "pmod(wm_yr_wk div 20, 500)",
    ),
    "applied_price_files": (
        "file_id BIGINT, n_lines BIGINT",
        ["file_id"],
        _FILE_PARTITION_EXPR,
    ),
    "applied_panel_files": (
        "file_id BIGINT, n_lines BIGINT",
        ["file_id"],
        _FILE_PARTITION_EXPR,
    ),
    "panel_updates": (
        f"{_SERIES_KEY_SCHEMA}, {_DAY_SCHEMA}, wm_yr_wk BIGINT, sell_price DOUBLE, file_id BIGINT, line_no INT",
        SERIES_KEY,
        partition_by_series(),
    ),
    "merged_panel": (
        "item_id STRING, store_id STRING, sales BIGINT, date DATE, wm_yr_wk BIGINT, weekday STRING, "
        "wday INT, month INT, year INT, event_name_1 STRING, event_type_1 STRING, event_name_2 STRING, "
        "event_type_2 STRING, snap INT, is_event BOOLEAN, sell_price DOUBLE, price_change_flag BOOLEAN",
        SERIES_KEY,
        partition_by_series(),
    ),
    "sales_features": (
        f"{_SERIES_KEY_SCHEMA}, {_DAY_SCHEMA}, lag_7 DOUBLE, lag_14 DOUBLE, lag_28 DOUBLE, "
        "roll_mean_7 DOUBLE, roll_std_7 DOUBLE, roll_mean_28 DOUBLE, roll_std_28 DOUBLE",
        SERIES_DAY_KEY,
        partition_by_month("date"),
    ),
    "serving_forecasts": (
        f"model STRING, {_SERIES_KEY_SCHEMA}, date DATE, cutoff DATE, sales_pred DOUBLE, cutoffs ARRAY<DATE>",
        ["model", *SERIES_DAY_KEY],
        partition_by_month("date"),
    ),
    "report_quarantine": (
        f"{SCHEMAS['sales_reports']}, status STRING",
        ["report_id"],
        partition_by_month("received_at"),
    ),
    "line_quarantine": (
        "file_id BIGINT, line_no INT, status STRING, line_text STRING",
        ["file_id", "line_no"],
        _FILE_PARTITION_EXPR,
    ),
    "live_sales": (
        f"{_SERIES_KEY_SCHEMA}, {_REPORTED_DAY_SCHEMA}",
        SERIES_DAY_KEY,
        partition_by_week("date"),
    ),
    "live_store_totals": (
        "store_id STRING, date DATE, units BIGINT, n_items BIGINT, zero_items BIGINT",
        ["store_id", "date"],
        partition_by_month("date"),
    ),
    "live_accuracy": (
        "model STRING, cutoff DATE, date DATE, n_pairs BIGINT, mae DOUBLE, wape DOUBLE",
        ["model", "cutoff", "date"],
        partition_by_month("date"),
    ),
    "live_moving_average": (
        f"{_SERIES_KEY_SCHEMA}, days ARRAY<STRUCT<{_REPORTED_DAY_SCHEMA}>>, last_date DATE, n_values BIGINT, sales_pred DOUBLE",
        SERIES_KEY,
        partition_by_series(),
    ),
    "report_arrivals": (
        "received_date DATE, report_id BIGINT, incomplete BOOLEAN, late BOOLEAN, zero BOOLEAN, "
        "batch_id BIGINT, copies BIGINT",
        ["report_id", "batch_id"],
        partition_by_week("received_date"),
    ),
    "live_feed_quality": (
        "received_date DATE, n_reports BIGINT, n_repeats BIGINT, n_incomplete BIGINT, n_late BIGINT, n_zero BIGINT",
        ["received_date"],
        partition_by_month("received_date"),
    ),
    "series_months": (
        f"{_SERIES_KEY_SCHEMA}, {_MONTHLY_STATS_SCHEMA}, days ARRAY<STRUCT<{_DAY_SCHEMA}>>",
        [*SERIES_KEY, "month"],
        partition_by_month("month"),
    ),
    "live_series_profile": (
        f"{_SERIES_KEY_SCHEMA}, n_days BIGINT, last_date DATE, zero_share DOUBLE, mean DOUBLE, std DOUBLE, cv DOUBLE, "
        f"months ARRAY<STRUCT<{_MONTHLY_STATS_SCHEMA}>>",
        SERIES_KEY,
        partition_by_series(),
    ),
    "model_trials": (
        "trial_start DATE, trial_end DATE, serving_cutoff DATE, n_pairs BIGINT, serving_wape DOUBLE, "
        "candidate_wape DOUBLE, baseline_wape DOUBLE, promoted BOOLEAN",
        ["trial_start"],
        "year(trial_start)",
    ),
}
# Indexed for file skipping: a batch touches most partitions of these tables, but often only a few series.
_INDEXED_TABLES = {
    "panel_updates",
    "merged_panel",
    "live_moving_average",
    "series_months",
    "live_series_profile",
}


def open_table(spark: SparkSession, out_dir: str, name: str) -> StoredTable:
    """Open the table ``name`` in ``out_dir``. A table that has never been written reads as empty."""
    return StoredTable(
        spark, f"{out_dir}/{name}", *TABLE_SPECS[name], indexed=name in _INDEXED_TABLES
    )
