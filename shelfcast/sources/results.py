"""Write job results, and check that they are complete before reading them back.

A failed write leaves the previous result in place.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.files import is_write_complete, write_text
from shelfcast.sources.staging import resolve_current_folder, staged
from shelfcast.workspace import run_in_parallel, new_scratch_path

# Escape quotes by doubling them and preserve whitespace, as spreadsheets and other CSV readers expect.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The Parquet reader decodes up to 4,096 rows of a row group per batch, which is millions of days for packed series.
_SERIES_PER_ROW_GROUP = 256


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back, so that downstream steps do not recompute it."""
    with staged(rows.sparkSession, path) as staging_dir:
        rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_to_parquet(
    rows: DataFrame, label: str, options: Mapping[str, int] | None = None
) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder. Unlike a checkpoint, Parquet supports column pruning."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_series(series_df: DataFrame) -> DataFrame:
    """Materialize packed series as Parquet, which takes 2-3 bytes per day versus up to 80 in a checkpoint."""
    return materialize_to_parquet(
        series_df, "series", {"parquet.block.row.count.limit": _SERIES_PER_ROW_GROUP}
    )


def overwrite_partitions(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the Parquet partitions present in ``rows``, committing once all of them are written."""
    rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_columns
    ).parquet(path, mode="overwrite")
    # Spark does not write a _SUCCESS marker for a dynamic partition overwrite.
    write_text(rows.sparkSession, f"{path}/_SUCCESS", "")


def resolve_completed_folder(spark: SparkSession, path: str) -> str:
    """Return an upstream job's result folder, raising ``FileNotFoundError`` if it is missing or incomplete."""
    folder = resolve_current_folder(spark, path)
    if not is_write_complete(spark, folder):
        raise FileNotFoundError(
            f"{path} is missing or half-written; run the job that makes it first."
        )
    return folder


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table written by an upstream job."""
    return spark.read.parquet(resolve_completed_folder(spark, path))


def write_csv(rows: DataFrame, path: str, decimals: int | None = None) -> None:
    """Overwrite a folder of CSV files with headers, optionally rounding doubles half to even."""
    if decimals is not None:
        double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
        rows = rows.withColumns(
            {name: F.bround(name, decimals) for name in double_columns}
        )
    with staged(rows.sparkSession, path) as staging_dir:
        rows.write.options(**CSV_OPTIONS).csv(staging_dir)


def write_reports(out_dir: str, **reports: DataFrame) -> None:
    """Write the reports in parallel, each as CSV to ``<out_dir>/reports/<name>``."""
    spark = next(iter(reports.values())).sparkSession
    write_tasks = [
        partial(write_csv, df, f"{out_dir}/reports/{name}")
        for name, df in reports.items()
    ]
    run_in_parallel(spark, write_tasks)
