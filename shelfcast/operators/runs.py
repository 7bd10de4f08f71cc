"""Operators for issued forecast runs, keyed by model and cutoff, and for joining them to actual sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.numbers import all_not_null, clip_at_zero, finite_or_null
from shelfcast.operators.frames import broadcast_if_small
from shelfcast.operators.series import SERIES_KEY, SERIES_DAY_KEY, join_series

RUN_KEY = ["model", "cutoff"]
RUN_SERIES_KEY = [*RUN_KEY, *SERIES_KEY]
DAYS_PER_WEEK = 7


def summarize_models(forecasts: DataFrame) -> DataFrame:
    """Return one row per model with its ``latest_cutoff`` and the ``first_date`` and ``last_date`` of its forecasts."""
    return forecasts.groupBy("model").agg(
        F.max("cutoff").alias("latest_cutoff"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def join_actuals(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Left join deduplicated forecasts to each day's ``sales`` and the packed series' other columns.

    ``matched`` distinguishes null sales from a missing sales row. Non-finite forecasts become null.
    Forecasts are grouped into one row per run and series before the join, so row size is independent of the
    number of runs. The result is partitioned by series, so aggregating by run and series needs no shuffle.
    """
    entry = F.struct("date", finite_or_null("sales_pred").alias("sales_pred"))
    packed_forecasts = forecasts.groupBy(*RUN_SERIES_KEY).agg(
        F.collect_set(entry).alias("issued")
    )
    actuals = series.withColumns(
        {"actual_dates": F.col("days.date"), "actual_sales": F.col("days.sales")}
    )
    match_position = F.col("found_at")
    return (
        join_series(packed_forecasts, actuals.drop("days"), "left")
        .select("*", F.inline_outer("issued"))
        .withColumn(
            "found_at",
            F.zeroifnull(F.array_position("actual_dates", F.col("date")).cast("int")),
        )
        .withColumns(
            {
                "sales": F.get("actual_sales", match_position - 1),
                "matched": match_position > 0,
            }
        )
        .drop("issued", "actual_dates", "actual_sales", "found_at")
    )


def filter_valid_pairs(matches: DataFrame) -> DataFrame:
    """Keep rows where both the forecast and actual sales are non-null."""
    return matches.filter(all_not_null("sales", "sales_pred"))


def aggregate_full_weeks(valid_pairs: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate each run and series into seven-day buckets from the cutoff, keeping only complete weeks.

    ``sales`` and ``sales_pred`` hold weekly sums, so the daily metrics can be reused unchanged.
    """
    week = F.floor(F.datediff("date", "cutoff") / DAYS_PER_WEEK).alias("week")
    return (
        valid_pairs.filter(F.col("date") >= F.col("cutoff"))
        .groupBy(*RUN_SERIES_KEY, *extra_group_cols, week)
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum(F.abs(metrics.residual())).alias("daily_error"),
            metrics.total_absolute_sales().alias("daily_sales"),
            F.sum("sales").alias("sales"),
            F.sum("sales_pred").alias("sales_pred"),
        )
        .filter(F.col("n_pairs") == DAYS_PER_WEEK)
    )


def with_latest_cutoff(df: DataFrame, model_summary: DataFrame) -> DataFrame:
    """Add each model's ``latest_cutoff`` from the output of ``summarize_models``."""
    return df.join(
        broadcast_if_small(model_summary.select("model", "latest_cutoff")), "model"
    )


def prepare_for_publishing(forecasts: DataFrame) -> DataFrame:
    """Return the finite forecasts, clipped at 0, in the schema that ``keep_newest`` expects."""
    return forecasts.filter(finite_or_null("sales_pred").isNotNull()).select(
        "model",
        *SERIES_DAY_KEY,
        "cutoff",
        clip_at_zero(F.col("sales_pred")).alias("sales_pred"),
        F.array("cutoff").alias("cutoffs"),
    )


def keep_newest(published: DataFrame) -> DataFrame:
    """Return the latest forecast for each model, series and date.

    ``cutoffs`` is stored as a set rather than a count, so republishing a run does not double-count it.
    """
    latest = published.groupBy("model", *SERIES_DAY_KEY).agg(
        F.max("cutoff").alias("cutoff"),
        F.max_by("sales_pred", "cutoff").alias("sales_pred"),
        F.collect_set("cutoffs").alias("cutoffs"),
    )
    return latest.withColumn(
        "cutoffs", F.sort_array(F.array_distinct(F.flatten("cutoffs")))
    )
