"""Incrementally update stored tables from sales reports, delivered files and forecast runs.

The first run in an output directory seeds the table from the baseline inputs. Every merge is idempotent
and atomic, so a job can be interrupted at any point and safely rerun.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import deliveries, reports, runs
from shelfcast.operators.features import (
    compute_incremental_lag_features,
    filter_to_lookback_window,
    compute_lag_features,
)
from shelfcast.operators.frames import broadcast_if_small, latest_per_key
from shelfcast.operators.panel import ordered_panel
from shelfcast.operators.prices import PRICE_KEY, with_prices
from shelfcast.operators.series import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    join_series,
    upsert_days,
    pack_series,
)
from shelfcast.plans.inputs import InputTables
from shelfcast.plans.preparation import START_DATE
from shelfcast.sources.catalog import open_table
from shelfcast.sources.skipping import lookup_series_rows
from shelfcast.sources.stored_table import StoredTable
from shelfcast.workspace import checkpointed, run_in_parallel, new_scratch_path

__all__ = [
    "upsert_daily_sales",
    "upsert_prices",
    "refresh_panel_from_files",
    "refresh_features",
    "publish_latest_forecasts",
]


def upsert_daily_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and restated sales from the feed into the stored daily sales.

    Maintains ``merged_sales`` and ``report_quarantine``, and returns the full table with each row's
    ``change`` relative to the baseline sales. Only the dates present in the feed are written.
    """
    out_dir = out_dir or new_scratch_path(spark, "merged_sales")
    inputs = InputTables(spark, data_dir)
    table, quarantine = (
        open_table(spark, out_dir, name)
        for name in ("merged_sales", "report_quarantine")
    )
    checked_reports = inputs.checked_reports()
    latest_reports, _, _ = run_in_parallel(
        spark,
        [
            partial(checkpointed, reports.select_latest_valid_reports(checked_reports)),
            partial(table.seed, reports.to_settled_rows(inputs.sales.distinct())),
            partial(quarantine.add, reports.filter_invalid_reports(checked_reports)),
        ],
    )
    table.merge(latest_reports, reports.reconcile)
    return reports.with_change_type(table.read()).select(
        *SERIES_DAY_KEY, "sales", "report_id", "change"
    )


def _deduplicate_prices(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, PRICE_KEY, deliveries.LINE_KEY)


def _quarantine_lines(quarantine: StoredTable, parsed: DataFrame) -> None:
    """Quarantine rejected lines and update the status of lines quarantined before their header arrived."""
    rejected = deliveries.get_rejected_lines(parsed)
    quarantined_keys = broadcast_if_small(
        quarantine.read().select(*deliveries.LINE_KEY)
    )
    quarantine.add(
        rejected.union(
            parsed.join(quarantined_keys, deliveries.LINE_KEY, "left_semi").select(
                rejected.columns
            )
        )
    )


def _find_pending_files(
    lines: DataFrame, applied_files: StoredTable
) -> tuple[DataFrame, DataFrame]:
    """Return the line counts (``n_lines``) and lines of files that are new or have grown since last applied."""
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    pending_files = checkpointed(
        line_counts.join(applied_files.read(), line_counts.columns, "left_anti")
    )
    return pending_files, lines.join(
        broadcast_if_small(pending_files), "file_id", "left_semi"
    )


def upsert_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered price files into the stored weekly prices; later files and lines take precedence.

    Maintains ``merged_prices`` and ``line_quarantine``. A file and its line count are recorded in
    ``applied_price_files`` only after its merge completes. Later runs skip it unless more lines arrive.
    """
    out_dir = out_dir or new_scratch_path(spark, "merged_prices")
    inputs = InputTables(spark, data_dir)
    table, quarantine, applied_files = (
        open_table(spark, out_dir, name)
        for name in ("merged_prices", "line_quarantine", "applied_price_files")
    )
    pending_files, pending_lines = _find_pending_files(
        inputs.table("csv_lines").filter(F.col("kind") == "prices"), applied_files
    )
    parsed, _ = run_in_parallel(
        spark,
        [
            partial(checkpointed, deliveries.parse_price_lines(pending_lines)),
            partial(table.seed, inputs.prices.distinct()),
        ],
    )
    run_in_parallel(
        spark,
        [
            partial(
                table.merge,
                deliveries.extract_price_updates(parsed),
                _deduplicate_prices,
            ),
            partial(_quarantine_lines, quarantine, parsed),
        ],
    )
    applied_files.upsert(pending_files)
    return table.read().drop("line_no")


def _upsert_panel(
    table: StoredTable, series: DataFrame, prices: DataFrame, inputs: InputTables
) -> DataFrame:
    """Upsert panel rows built from packed sales. Series are sorted before exploding to avoid shuffling daily rows."""
    priced_series = with_prices(series, inputs.calendar, prices)
    panel = ordered_panel(
        priced_series, inputs.calendar, inputs.stores, F.expr(table.partition)
    )
    return replace(table, presorted=True).upsert(panel)


def refresh_panel_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start_date: date = START_DATE
) -> DataFrame:
    """Rebuild the panel rows of the series affected by delivered sales or price files.

    One new price can change fills and flags anywhere in its series, so affected series are rebuilt in full.
    A run parses only files not yet recorded in ``applied_panel_files`` and rebuilds only their series. Maintains
    ``merged_panel``, ``panel_updates`` (the latest update per key) and ``line_quarantine``. Returns the rows of
    every series affected in this or an earlier run.
    """
    out_dir = out_dir or new_scratch_path(spark, "merged_panel")
    inputs = InputTables(spark, data_dir)
    table, updates_table, quarantine, applied_files = (
        open_table(spark, out_dir, name)
        for name in (
            "merged_panel",
            "panel_updates",
            "line_quarantine",
            "applied_panel_files",
        )
    )

    def seed_panel() -> None:
        if table.is_empty():
            _upsert_panel(table, inputs.wide_series(start_date), inputs.prices, inputs)

    pending_files, pending_lines = _find_pending_files(
        inputs.table("csv_lines"), applied_files
    )
    sales_lines, price_lines, _ = run_in_parallel(
        spark,
        [
            partial(checkpointed, deliveries.parse_sales_lines(pending_lines)),
            partial(checkpointed, deliveries.parse_price_lines(pending_lines)),
            seed_panel,
        ],
    )

    sales_updates = deliveries.unpivot_sales(sales_lines, inputs.calendar).drop(
        "dept_id"
    )
    sales_updates = sales_updates.filter(
        (F.col("date") >= start_date) & F.isnotnull("sales")
    )
    incoming_updates = sales_updates.unionByName(
        deliveries.extract_price_updates(price_lines), allowMissingColumns=True
    )
    latest_updates = updates_table.merge(
        incoming_updates,
        partial(
            latest_per_key,
            key=[*SERIES_DAY_KEY, "wm_yr_wk"],
            precedence=deliveries.LINE_KEY,
        ),
    )
    affected_keys = checkpointed(latest_updates.select(*SERIES_KEY).distinct())

    series = upsert_days(
        pack_series(table.look_up(affected_keys)),
        pack_series(latest_updates.dropna(subset="date")),
    )
    new_prices = latest_updates.dropna(subset="wm_yr_wk").drop("date", "sales")
    prices = _deduplicate_prices(
        lookup_series_rows(inputs.prices, affected_keys).unionByName(
            new_prices, allowMissingColumns=True
        )
    )

    parsed = sales_lines.unionByName(price_lines, allowMissingColumns=True)
    rebuilt_rows, _ = run_in_parallel(
        spark,
        [
            partial(_upsert_panel, table, series, prices, inputs),
            partial(_quarantine_lines, quarantine, parsed),
        ],
    )
    applied_files.upsert(pending_files)
    previously_affected_keys = checkpointed(
        join_series(
            updates_table.read().select(*SERIES_KEY).distinct(),
            affected_keys,
            "left_anti",
        )
    )
    affected_rows = rebuilt_rows.unionByName(table.look_up(previously_affected_keys))
    return affected_rows.select(
        *SERIES_DAY_KEY, "sales", "sell_price", "price_change_flag"
    )


def refresh_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute only the lag and rolling features affected by new or changed sales in the feed.

    Maintains ``sales_features`` and returns the rows upserted by this run, so a second run
    over the same feed returns no rows.
    """
    inputs = InputTables(spark, data_dir)
    table = open_table(
        spark, out_dir or new_scratch_path(spark, "sales_features"), "sales_features"
    )
    sales_updates, _ = run_in_parallel(
        spark,
        [
            partial(
                checkpointed,
                pack_series(
                    reports.select_latest_valid_reports(inputs.checked_reports())
                ),
            ),
            partial(table.seed, compute_lag_features(inputs.series())),
        ],
    )
    return table.upsert(
        compute_incremental_lag_features(
            upsert_days(
                pack_series(filter_to_lookback_window(table.read(), sales_updates)),
                sales_updates,
            )
        )
    )


def publish_latest_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the latest valid forecast per model, series and date, deduplicating overlapping runs.

    Maintains ``serving_forecasts`` and returns it with the number of runs that forecast each date.
    """
    table = open_table(
        spark,
        out_dir or new_scratch_path(spark, "serving_forecasts"),
        "serving_forecasts",
    )
    table.merge(
        runs.prepare_for_publishing(InputTables(spark, data_dir).forecasts),
        runs.keep_newest,
    )
    return (
        table.read()
        .withColumn("n_runs", F.size("cutoffs").cast("bigint"))
        .drop("cutoffs")
    )
