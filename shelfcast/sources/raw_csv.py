"""Readers for the raw CSV exports: wide-format sales, calendar and weekly prices.

Types are declared, never inferred. Columns are matched by header name, regardless of order or case,
and unknown columns are dropped. A value that cannot be parsed as its declared type fails the job.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.results import CSV_OPTIONS

SALES_COLUMNS = {"item_id": "STRING", "dept_id": "STRING", "store_id": "STRING"}
PRICE_COLUMNS = {
    "store_id": "STRING",
    "item_id": "STRING",
    "wm_yr_wk": "BIGINT",
    "sell_price": "DOUBLE",
}
CALENDAR_COLUMNS = {
    "date": "DATE",
    "d": "STRING",
    "wm_yr_wk": "BIGINT",
    "weekday": "STRING",
    "wday": "INT",
    "month": "INT",
    "year": "INT",
    "event_name_1": "STRING",
    "event_type_1": "STRING",
    "event_name_2": "STRING",
    "event_type_2": "STRING",
}

# Use a null marker that never occurs in the data, so an empty field is null while "" stays an empty string.
_STRICT_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "nullValue": "\0",
}


@dataclass(frozen=True)
class RawFileNames:
    """Names of the exports in the raw folder. Each is a file or a folder of files with the same schema."""

    sales_file: str = "sales.csv"
    calendar_file: str = "calendar.csv"
    prices_file: str = "sell_prices.csv"


def _read_raw_csv(
    spark: SparkSession,
    path: str,
    required_columns: Mapping[str, str],
    prefix_types: Mapping[str, str],
    **options: bool,
) -> DataFrame:
    options = {**_STRICT_CSV_OPTIONS, **options}
    header = [name.lower() for name in spark.read.options(**options).csv(path).columns]
    if missing_columns := sorted(required_columns.keys() - set(header)):
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    column_types = {
        name: dtype
        for prefix, dtype in prefix_types.items()
        for name in header
        if name.startswith(prefix)
    }
    column_types.update(required_columns)
    schema = ", ".join(
        f"`{name}` {column_types.get(name, 'STRING')}" for name in header
    )
    df = spark.read.options(**options).schema(schema).csv(path)
    return df.drop(*[name for name in header if name not in column_types])


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read wide-format sales: the ID columns and every ``d_`` column in the header."""
    return _read_raw_csv(spark, path, SALES_COLUMNS, {"d_": "BIGINT"})


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Read the calendar, including each state's ``snap_`` benefit flag found in the header."""
    return _read_raw_csv(
        spark, path, CALENDAR_COLUMNS, {"snap_": "INT"}, multiLine=True
    )


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read weekly shelf prices."""
    return _read_raw_csv(spark, path, PRICE_COLUMNS, {})
