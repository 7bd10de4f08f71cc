"""Parsing of CSV deliveries stored as one row per line, where each file has its own header.

Parsing is distributed by line; a file never has to be collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.text import (
    csv_fields,
    signed_integer,
    parse_unsigned_decimal,
    parse_unsigned_integer,
)
from shelfcast.operators.prices import PRICE_KEY
from shelfcast.operators.reshape import DAY_PREFIX
from shelfcast.operators.series import SERIES_KEY

# Uniquely identifies a line and defines precedence: later files take priority, then later lines.
LINE_KEY = ["file_id", "line_no"]
STATUS_OK = "ok"

_LINES_PER_CHUNK = 1000


def _with_header(lines: DataFrame, kind: str, **header_columns: Column) -> DataFrame:
    """Return the data lines of the given ``kind`` with their parsed ``fields`` and their file's column ``names``.

    The header is replicated for each chunk of its file, so a large file is spread across many tasks.
    ``header_columns`` are computed once per header. Blank lines and repeated headers are skipped.
    """
    chunked_df = lines.filter(F.col("kind") == kind).withColumn(
        "chunk", F.expr(f"line_no div {_LINES_PER_CHUNK}")
    )
    headers = (
        chunked_df.groupBy("file_id")
        .agg(
            F.max(F.when(F.col("line_no") == 1, F.col("line_text"))).alias("header"),
            F.collect_set("chunk").alias("chunk"),
        )
        .withColumn("names", csv_fields(F.col("header")))
        .withColumns(header_columns)
        .withColumn("chunk", F.explode("chunk"))
    )
    return (
        chunked_df.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))
        .join(headers.hint("merge"), ["file_id", "chunk"], "left")
        .filter(~F.equal_null("line_text", "header"))
        .withColumn("fields", csv_fields(F.col("line_text")))
    )


def _get_field(name: str) -> Column:
    """Return the line's value for the first column called ``name``, or null if it is empty or missing."""
    return F.nullif(
        F.get("fields", F.array_position("names", name).cast("int") - 1), F.lit("")
    )


def _is_malformed() -> Column:
    return ~F.coalesce(F.array_size("fields") == F.array_size("names"), F.lit(False))


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse each price line, returning its raw text, ``status`` and, if that is ``STATUS_OK``, its typed values."""
    raw_df = _with_header(lines, "prices").withColumns(
        {name: _get_field(name) for name in (*PRICE_KEY, "sell_price")}
    )
    week = parse_unsigned_integer(F.col("wm_yr_wk"))
    price = parse_unsigned_decimal(F.col("sell_price"))
    status = (
        F.when(_is_malformed(), "bad_shape")
        .when(
            F.isnull("store_id") | F.isnull("item_id") | F.isnull("wm_yr_wk"),
            "missing_key",
        )
        .when(
            week.isNull() | (F.isnotnull("sell_price") & price.isNull()), "bad_number"
        )
        .otherwise(STATUS_OK)
    )
    values = {
        "store_id": F.col("store_id"),
        "item_id": F.col("item_id"),
        "wm_yr_wk": week,
        "sell_price": price,
    }
    typed_columns = [
        F.when(F.col("status") == STATUS_OK, value).alias(name)
        for name, value in values.items()
    ]
    return raw_df.withColumn("status", status).select(
        *LINE_KEY, "line_text", "status", *typed_columns
    )


def extract_price_updates(parsed_df: DataFrame) -> DataFrame:
    """Return the valid price lines with a non-null price. An empty price is neither an insert nor a delete."""
    return parsed_df.filter(F.isnotnull("sell_price")).select(
        *PRICE_KEY, "sell_price", *LINE_KEY
    )


def _extract_day_labels(names: Column) -> Column:
    return F.array_distinct(F.filter(names, lambda name: name.startswith(DAY_PREFIX)))


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse each sales line, returning its raw text, ``status``, ids, and parallel ``labels`` and ``units`` arrays."""
    labels = _extract_day_labels(F.col("names"))
    positions = F.transform(
        labels, lambda label: F.array_position(F.col("names"), label).cast("int") - 1
    )
    parsed_df = (
        _with_header(lines, "sales", labels=labels, positions=positions)
        .withColumns({name: _get_field(name) for name in (*SERIES_KEY, "dept_id")})
        .withColumn(
            "cells",
            F.transform("positions", lambda position: F.get("fields", position)),
        )
        .withColumn("units", F.transform("cells", signed_integer))
    )
    has_invalid_number = F.size(F.array_remove("cells", "")) > F.size(
        F.array_compact("units")
    )
    status = (
        F.when(_is_malformed(), "bad_shape")
        .when(F.isnull("store_id") | F.isnull("item_id"), "missing_key")
        .when(has_invalid_number, "bad_number")
        .otherwise(STATUS_OK)
    )
    return parsed_df.select(
        *LINE_KEY,
        "line_text",
        status.alias("status"),
        *SERIES_KEY,
        "dept_id",
        "labels",
        "units",
    )


def unpivot_sales(parsed_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Unpivot valid sales lines to one row per line and day, dropping day labels missing from the calendar."""
    daily_sales = F.inline(F.arrays_zip("labels", "units")).alias("d", "sales")
    return (
        parsed_df.filter(F.col("status") == STATUS_OK)
        .select(*LINE_KEY, *SERIES_KEY, "dept_id", daily_sales)
        .join(F.broadcast(calendar.select("d", "date")), "d")
        .select(*LINE_KEY, *SERIES_KEY, "dept_id", "date", "sales")
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and rejection reason."""
    return parsed_df.filter(F.col("status") != STATUS_OK).select(
        *LINE_KEY, "status", "line_text"
    )


def unknown_day_labels(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find the day labels ``d`` in each sales file's header that are missing from the calendar."""
    headers = lines.filter((F.col("kind") == "sales") & (F.col("line_no") == 1))
    labels = headers.select(
        "file_id",
        F.explode(_extract_day_labels(csv_fields(F.col("line_text")))).alias("d"),
    )
    return labels.join(F.broadcast(calendar.select("d")), "d", "left_anti").select(
        "file_id", "d"
    )
