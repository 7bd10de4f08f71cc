"""Streaming monitors for feed data quality and per-series demand profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import all_not_null
from shelfcast.operators.frames import latest_per_key
from shelfcast.operators.segments import MOMENT_COLUMNS, with_moments, with_ratios
from shelfcast.operators.series import SERIES_KEY, pack_series
from shelfcast.plans.inputs import InputTables
from shelfcast.sources.catalog import open_table
from shelfcast.streaming.batches import TriggerConfig, for_each_batch
from shelfcast.workspace import checkpointed, new_scratch_path

__all__ = ["stream_feed_quality", "stream_series_profile"]

# Stores report each day's sales by the end of the following day.
_MAX_ON_TIME_DELAY_DAYS = 1
_QUALITY_FLAGS = ["incomplete", "late", "zero"]
_MONTHLY_STATS_COLUMNS = ["month", "last_date", *MOMENT_COLUMNS]


def _flag_batch_reports(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Return each report with its quality flags and its occurrence count within the batch."""
    received_date = F.to_date("received_at")
    is_incomplete = ~all_not_null(*SERIES_KEY, "date", "sales")
    return batch_df.groupBy(
        received_date.alias("received_date"),
        "report_id",
        is_incomplete.alias("incomplete"),
        (F.datediff(received_date, "date") > _MAX_ON_TIME_DELAY_DAYS).alias("late"),
        (F.col("sales") == 0).alias("zero"),
    ).agg(
        F.lit(batch_id).cast("bigint").alias("batch_id"), F.count("*").alias("copies")
    )


def _aggregate_daily_quality(arrivals_df: DataFrame) -> DataFrame:
    per_report_df = arrivals_df.groupBy(
        "received_date", "report_id", *_QUALITY_FLAGS
    ).agg(F.sum("copies").alias("copies"))
    return per_report_df.groupBy("received_date").agg(
        F.count("*").alias("n_reports"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        *[F.count_if(flag).alias(f"n_{flag}") for flag in _QUALITY_FLAGS],
    )


def stream_feed_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``live_feed_quality``: counts of duplicate, incomplete, late and zero-sales reports per arrival date.

    Occurrence counts are keyed by batch ID to distinguish a re-sent report from a replayed batch.
    """
    out_dir = out_dir or new_scratch_path(spark, "live_feed_quality")
    arrivals_table, quality_table = (
        open_table(spark, out_dir, name)
        for name in ("report_arrivals", "live_feed_quality")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = checkpointed(_flag_batch_reports(batch_df, batch_id))
        arrivals_table.upsert(arrivals_df)
        quality_table.upsert(
            _aggregate_daily_quality(arrivals_table.read_partitions_of(arrivals_df))
        )

    for_each_batch(
        InputTables(spark, data_dir), "sales_reports", out_dir, pace, process_batch
    )
    return quality_table.read()


def _merge_monthly_stats(months: DataFrame) -> DataFrame:
    """Merge and deduplicate the stored and new days per series and month, then recompute the statistics."""
    distinct_days = F.array_distinct(F.flatten(F.collect_list("days")))
    merged_df = months.groupBy(*SERIES_KEY, "month").agg(distinct_days.alias("days"))
    return with_moments(merged_df).withColumn("last_date", F.array_max("days.date"))


def _aggregate_monthly_stats(profiles: DataFrame) -> DataFrame:
    """Aggregate ``months`` into one profile per series.

    Days are append-only, so the version of a month with the most days is the latest.
    """
    months_df = latest_per_key(
        profiles.select(*SERIES_KEY, F.inline("months")),
        [*SERIES_KEY, "month"],
        ["n_days"],
    )
    totals_df = months_df.groupBy(*SERIES_KEY).agg(
        F.max("last_date").alias("last_date"),
        F.collect_list(F.struct(*_MONTHLY_STATS_COLUMNS)).alias("months"),
        *[F.sum(name).alias(name) for name in MOMENT_COLUMNS],
    )
    return with_ratios(totals_df).select(
        *SERIES_KEY, "n_days", "last_date", "zero_share", "mean", "std", "cv", "months"
    )


def stream_series_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``live_series_profile``: each series' volatility and intermittency, updated from nightly loads.

    ``series_months`` stores processed days for deduplication, and each profile stores its series' monthly
    sums. Each load reads only the months it covers and writes only the series it contains.
    """
    out_dir = out_dir or new_scratch_path(spark, "live_series_profile")
    months_table, profile_table = (
        open_table(spark, out_dir, name)
        for name in ("series_months", "live_series_profile")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        packed_df = pack_series(
            batch_df.withColumn("month", F.trunc("date", "month")),
            key=[*SERIES_KEY, "month"],
        )
        merged_df = months_table.merge(checkpointed(packed_df), _merge_monthly_stats)
        profile_table.merge(
            merged_df.select(
                *SERIES_KEY, F.array(F.struct(*_MONTHLY_STATS_COLUMNS)).alias("months")
            ),
            _aggregate_monthly_stats,
        )

    for_each_batch(
        InputTables(spark, data_dir), "daily_sales", out_dir, pace, process_batch
    )
    return profile_table.read().drop("months")
