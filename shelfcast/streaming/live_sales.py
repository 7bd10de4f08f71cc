"""Streaming jobs that maintain current sales and derived tables from the stores' live feed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import arrays, metrics
from shelfcast.operators import reports
from shelfcast.operators.horizons import collect_distinct_dates
from shelfcast.operators.runs import RUN_KEY, join_actuals, filter_valid_pairs
from shelfcast.operators.series import pack_series, keep_last_days, unpack_series
from shelfcast.plans.inputs import InputTables
from shelfcast.sources.catalog import open_table
from shelfcast.streaming.batches import TriggerConfig, for_each_batch
from shelfcast.workspace import checkpointed, run_in_parallel, new_scratch_path

__all__ = [
    "stream_report_upsert",
    "stream_store_daily_totals",
    "stream_forecast_accuracy",
    "stream_moving_average",
]


def _consume_report_stream(
    inputs: InputTables,
    out_dir: str,
    pace: TriggerConfig,
    write_reports: Callable[[DataFrame], object],
) -> None:
    """Pass each batch's latest valid reports to ``write_reports`` and route invalid ones to ``report_quarantine``."""
    quarantine_table = open_table(inputs.spark, out_dir, "report_quarantine")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        validated_df = inputs.check(batch_df)
        run_in_parallel(
            inputs.spark,
            [
                lambda: write_reports(
                    checkpointed(reports.select_latest_valid_reports(validated_df))
                ),
                partial(
                    quarantine_table.add, reports.filter_invalid_reports(validated_df)
                ),
            ],
        )

    for_each_batch(inputs, "sales_reports", out_dir, pace, process_batch)


def _maintain_daily_summary(
    inputs: InputTables,
    out_dir: str,
    pace: TriggerConfig,
    table_name: str,
    summarize: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Maintain ``live_sales`` and recompute the summary in ``table_name`` for the dates each batch affects.

    ``summarize`` receives the current sales for those dates and the predicate that selects them. Recomputing
    from current rows, rather than accumulating deltas, lets a correction replace the earlier value.
    """
    sales_table, summary_table = (
        open_table(inputs.spark, out_dir, name) for name in ("live_sales", table_name)
    )

    def update_tables(latest_df: DataFrame) -> None:
        sales_table.merge(latest_df, reports.newest)
        date_filter = F.col("date").isin(collect_distinct_dates(latest_df))
        summary_table.upsert(
            summarize(
                sales_table.read_partitions_of(latest_df).filter(date_filter),
                date_filter,
            )
        )

    _consume_report_stream(inputs, out_dir, pace, update_tables)
    return summary_table.read()


def stream_report_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest valid report for each series and day into ``live_sales``."""
    out_dir = out_dir or new_scratch_path(spark, "live_sales")
    sales_table = open_table(spark, out_dir, "live_sales")
    _consume_report_stream(
        InputTables(spark, data_dir),
        out_dir,
        pace,
        partial(sales_table.merge, resolve=reports.newest),
    )
    return sales_table.read()


def stream_store_daily_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``live_store_totals``: units sold, items reported and zero-sales items per store and day."""

    def aggregate_store_totals(sales_df: DataFrame, _: Column) -> DataFrame:
        return sales_df.groupBy("store_id", "date").agg(
            F.sum("sales").alias("units"),
            F.count("*").alias("n_items"),
            F.count_if(F.col("sales") == 0).alias("zero_items"),
        )

    out_dir = out_dir or new_scratch_path(spark, "live_store_totals")
    return _maintain_daily_summary(
        InputTables(spark, data_dir),
        out_dir,
        pace,
        "live_store_totals",
        aggregate_store_totals,
    )


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``live_accuracy``: daily error metrics per issued forecast run against the sales reported so far."""
    inputs = InputTables(spark, data_dir)

    def compute_error_metrics(sales_df: DataFrame, date_filter: Column) -> DataFrame:
        joined_df = filter_valid_pairs(
            join_actuals(inputs.forecasts.filter(date_filter), pack_series(sales_df))
        )
        return (
            joined_df.groupBy(*RUN_KEY, "date")
            .agg(*metrics.error_metrics())
            .drop("rmse")
        )

    out_dir = out_dir or new_scratch_path(spark, "live_accuracy")
    return _maintain_daily_summary(
        inputs, out_dir, pace, "live_accuracy", compute_error_metrics
    )


def stream_moving_average(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window: int = 28,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``live_moving_average``: each series' mean over its last ``window`` rows of settled or reported sales.

    Only rows in the window are stored. Source rows are never deleted, so an evicted row cannot re-enter the window.
    """
    out_dir = out_dir or new_scratch_path(spark, "live_moving_average")
    inputs = InputTables(spark, data_dir)
    table = open_table(spark, out_dir, "live_moving_average")

    def compute_averages(df: DataFrame) -> DataFrame:
        return keep_last_days(
            pack_series(df, ["sales", "report_id", "received_at"]), window
        ).select(
            "*",
            F.array_max("days.date").alias("last_date"),
            arrays.count_non_null(F.col("days.sales")).alias("n_values"),
            arrays.mean(F.col("days.sales")).alias("sales_pred"),
        )

    def merge_windows(windows_df: DataFrame) -> DataFrame:
        return compute_averages(
            reports.newest(
                unpack_series(windows_df).select(*reports.REPORTED_DAY_COLUMNS)
            )
        )

    table.seed(
        compute_averages(
            reports.to_settled_rows(
                unpack_series(keep_last_days(inputs.series(), window))
            )
        )
    )
    _consume_report_stream(
        inputs,
        out_dir,
        pace,
        lambda latest_df: table.merge(
            checkpointed(compute_averages(latest_df)), merge_windows
        ),
    )
    return table.read().drop("days")
