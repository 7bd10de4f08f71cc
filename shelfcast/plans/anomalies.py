"""Anomaly detection jobs for values that would bias demand models or inflate safety stock."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import anomalies
from shelfcast.plans.inputs import InputTables

__all__ = ["suspected_stockouts", "sales_spikes", "price_outliers"]


def suspected_stockouts(
    spark: SparkSession, data_dir: str, *, chance: float = 1e-6
) -> DataFrame:
    """Detect zero-sales runs that are improbably long for their series, and estimate the lost units."""
    return anomalies.find_unlikely_zero_runs(
        InputTables(spark, data_dir).series(), chance
    )


def sales_spikes(
    spark: SparkSession, data_dir: str, *, deviations: float = 6.0, min_values: int = 7
) -> DataFrame:
    """Detect spikes far above a series' recent sales, such as bulk orders, which lag features cannot predict."""
    return anomalies.find_sales_spikes(
        InputTables(spark, data_dir).series(), deviations, min_values=min_values
    )


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: float = anomalies.PRICE_OUTLIER_FACTOR
) -> DataFrame:
    """Detect likely data entry errors in weekly prices, each of which creates two spurious price changes."""
    return anomalies.find_price_outliers(InputTables(spark, data_dir).prices, factor)
