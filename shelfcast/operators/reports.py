"""Validation, deduplication and reconciliation of the store sales feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import all_not_null
from shelfcast.operators.frames import broadcast_if_small, latest_per_key
from shelfcast.operators.series import SERIES_DAY_KEY

# The most recently received report takes precedence; ties go to the one written last (highest report ID).
PRECEDENCE_COLUMNS = ["received_at", "report_id"]
REPORTED_DAY_COLUMNS = [*SERIES_DAY_KEY, "sales", "report_id", "received_at"]


def validate_reports(
    reports: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add a ``problem`` column with each report's first failed check, or null if valid. Values are not modified."""
    known_stores = broadcast_if_small(
        stores.select("store_id", F.lit(True).alias("known_store"))
    )
    known_dates = F.broadcast(calendar.select("date", F.lit(True).alias("known_date")))
    validation_error = (
        F.when(~all_not_null(*SERIES_DAY_KEY), "missing_key")
        .when(F.isnull("known_store"), "unknown_store")
        .when(F.isnull("known_date"), "unknown_date")
        .when(F.isnull("sales"), "missing_sales")
    )
    joined = reports.join(known_stores, "store_id", "left").join(
        known_dates, "date", "left"
    )
    return joined.select(*reports.columns, validation_error.alias("problem"))


def filter_invalid_reports(validated_reports: DataFrame) -> DataFrame:
    """Return the reports that failed validation, keeping all columns and renaming ``problem`` to ``status``."""
    return validated_reports.filter(F.isnotnull("problem")).withColumnRenamed(
        "problem", "status"
    )


def newest(reported_days: DataFrame) -> DataFrame:
    """Return the latest row per series and date. Reports take precedence over settled rows, whose ``received_at`` is null."""
    return latest_per_key(reported_days, SERIES_DAY_KEY, PRECEDENCE_COLUMNS)


def select_latest_valid_reports(validated_reports: DataFrame) -> DataFrame:
    """Return the latest valid report for each series and date."""
    return newest(
        validated_reports.filter(F.isnull("problem")).select(*REPORTED_DAY_COLUMNS)
    )


def classify_reports(
    validated_reports: DataFrame, accepted_reports: DataFrame
) -> DataFrame:
    """Return each report's number of ``copies`` and its ``status``: a validation error, accepted or superseded.

    Accepted reports are joined on report ID, so a day with many reports does not cause skew.
    """
    report_counts = validated_reports.groupBy("report_id", "problem").agg(
        F.count("*").alias("copies")
    )
    accepted_ids = accepted_reports.select(
        "report_id", F.lit("accepted").alias("outcome")
    )
    status = F.coalesce("problem", "outcome", F.lit("superseded"))
    return report_counts.join(accepted_ids.hint("merge"), "report_id", "left").select(
        "report_id", "copies", status.alias("status")
    )


def to_settled_rows(daily_sales: DataFrame) -> DataFrame:
    """Convert daily sales to the ``reconcile`` input schema, with null report metadata and sales copied to ``settled_sales``."""
    return daily_sales.select(
        *SERIES_DAY_KEY,
        "sales",
        F.lit(None).cast("bigint").alias("report_id"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(True).alias("settled"),
        F.col("sales").alias("settled_sales"),
    )


def reconcile(rows: DataFrame) -> DataFrame:
    """Merge settled rows and reports into one row per series and date, also retaining the settled value.

    Every aggregate is a maximum, so the merge is idempotent and independent of how the reports are
    ordered or batched.
    """
    merged = rows.groupBy(*SERIES_DAY_KEY).agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS, "sales")).alias("latest"),
        F.max("settled").alias("settled"),
        F.max("settled_sales").alias("settled_sales"),
    )
    return merged.select(*SERIES_DAY_KEY, "latest.*", "settled", "settled_sales")


def with_change_type(reconciled: DataFrame) -> DataFrame:
    """Add a ``change`` column indicating whether the feed inserted the row, updated it or left it unchanged."""
    change_type = (
        F.when(F.isnull("settled"), "inserted")
        .when(F.equal_null("sales", "settled_sales"), "kept")
        .otherwise("updated")
    )
    return reconciled.withColumn("change", change_type)
