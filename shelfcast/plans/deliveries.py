"""CSV ingestion jobs that quarantine invalid lines instead of failing the load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import deliveries
from shelfcast.plans.inputs import InputTables
from shelfcast.sources.results import write_reports, write_table
from shelfcast.workspace import checkpointed, run_in_parallel, new_scratch_path

__all__ = ["load_sales_files", "load_price_files"]


def load_sales_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load wide sales files with any number and order of columns, and unpivot them to daily rows.

    Writes ``delivered_sales``, ``quarantined_sales_lines`` and a report of day labels missing from the calendar.
    """
    out_dir = out_dir or new_scratch_path(spark, "sales_files")
    inputs = InputTables(spark, data_dir)
    lines = inputs.table("csv_lines")
    parsed = checkpointed(deliveries.parse_sales_lines(lines))
    write_tasks = [
        partial(
            write_table,
            deliveries.unpivot_sales(parsed, inputs.calendar),
            f"{out_dir}/delivered_sales",
        ),
        partial(
            write_table,
            deliveries.get_rejected_lines(parsed),
            f"{out_dir}/quarantined_sales_lines",
        ),
        partial(
            write_reports,
            out_dir,
            unknown_day_labels=deliveries.unknown_day_labels(lines, inputs.calendar),
        ),
    ]
    return run_in_parallel(spark, write_tasks)[0]


def load_price_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse weekly price files and return each line with its status: accepted or a rejection reason.

    Writes ``delivered_prices`` and ``quarantined_price_lines``.
    """
    out_dir = out_dir or new_scratch_path(spark, "price_files")
    parsed = checkpointed(
        deliveries.parse_price_lines(InputTables(spark, data_dir).table("csv_lines"))
    )
    accepted = parsed.filter(F.col("status") == deliveries.STATUS_OK).drop(
        "line_text", "status"
    )
    write_tasks = [
        partial(write_table, accepted, f"{out_dir}/delivered_prices"),
        partial(
            write_table,
            deliveries.get_rejected_lines(parsed),
            f"{out_dir}/quarantined_price_lines",
        ),
    ]
    run_in_parallel(spark, write_tasks)
    return parsed.drop("line_text")
