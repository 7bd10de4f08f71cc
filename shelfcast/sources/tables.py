"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory.

A published ``SeriesTables`` directory is also accepted: missing tables are read from its source directory.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.bucketed import SeriesTables

# The wide sales table is omitted because its schema varies: it has one column per day.
SCHEMAS = {
    "daily_sales": "store_id STRING, item_id STRING, date DATE, sales BIGINT, loaded_at TIMESTAMP_NTZ",
    "retail_calendar": (
        "date DATE, d STRING, wm_yr_wk BIGINT, weekday STRING, wday INT, month INT, year INT, "
        "event_name_1 STRING, event_type_1 STRING, event_name_2 STRING, event_type_2 STRING, "
        "snap_ca INT, snap_tx INT, snap_nv INT"
    ),
    "stores": "store_id STRING, state_id STRING, store_name STRING",
    "sell_prices": "store_id STRING, item_id STRING, wm_yr_wk BIGINT, sell_price DOUBLE",
    "sales_reports": (
        "report_id BIGINT, store_id STRING, item_id STRING, date DATE, sales BIGINT, "
        "received_at TIMESTAMP_NTZ, note STRING"
    ),
    "issued_forecasts": (
        "model STRING, cutoff DATE, store_id STRING, item_id STRING, date DATE, sales_pred DOUBLE"
    ),
    "stock_counts": "store_id STRING, item_id STRING, date DATE, on_hand BIGINT, on_order BIGINT, lead_days INT",
    "csv_lines": "file_id BIGINT, kind STRING, line_no INT, line_text STRING",
}


def resolve_source_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the landing directory for new files: ``data_dir``, or the directory it was published from."""
    published = SeriesTables.find(spark, data_dir)
    return published.source_dir if published else data_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as stored, without deduplication."""
    if published := SeriesTables.find(spark, data_dir):
        if name in published.tables:
            return published.table(name)
        data_dir = published.source_dir
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # By default, Spark ignores files more than a week older than the newest, which could drop late-arriving files.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The braces turn the path into a glob, so the file source also accepts a single file.
    return reader.parquet(
        f"{resolve_source_folder(spark, data_dir)}/{{{name}}}.parquet"
    )
