"""Helpers for building small DataFrames in operator tests."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.series import pack_series

DAY_ONE = date(2020, 1, 1)
DAILY_SCHEMA = "store_id STRING, item_id STRING, date DATE, sales BIGINT"


def day(number: int) -> date:
    """Return the date for a 1-based day number."""
    return DAY_ONE + timedelta(number - 1)


def make_series(
    spark: SparkSession, **sales_by_item: Sequence[int | None]
) -> DataFrame:
    """Build one packed series per keyword argument, all for the same store and starting on day 1."""
    rows = [
        ("S", item, day(number), units)
        for item, values in sales_by_item.items()
        for number, units in enumerate(values, 1)
    ]
    return pack_series(spark.createDataFrame(rows, DAILY_SCHEMA))


def collect_by_item(df: DataFrame, column: str) -> dict[str, list]:
    """Collect a column's values for each item, in date order."""
    values_by_item = {}
    for row in df.select("item_id", "date", column).orderBy("date").collect():
        values_by_item.setdefault(row[0], []).append(row[2])
    return values_by_item
