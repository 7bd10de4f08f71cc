"""Data quality checks for daily tables. They report issues without modifying the data."""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.operators.frames import create_literal_table
from shelfcast.operators.series import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    aggregate_day_bitmaps,
    collect_bitmap_dates,
    build_day_bitmaps,
)
from shelfcast.workspace import checkpointed


def _unpivot_null_counts(df: DataFrame, count_exprs: Mapping[str, Column]) -> DataFrame:
    totals = df.agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    return totals.unpivot([], list(count_exprs), "column_name", "n_missing").filter(
        F.col("n_missing") > 0
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count nulls per column, omitting columns that have none."""
    return _unpivot_null_counts(
        df, {name: F.count_if(F.isnull(name)) for name in df.columns}
    )


@dataclass(frozen=True)
class DailyChecks:
    """Quality checks for a daily table. ``blocks`` has one row per series and 64-day block; ``zero_rows`` counts zero-sales rows."""

    blocks: DataFrame
    zero_rows: Column

    @classmethod
    def of(cls, df: DataFrame) -> "DailyChecks":
        """Build the checks by scanning the table's key and sales columns."""
        return cls(
            checkpointed(build_day_bitmaps(df)), F.zeroifnull(F.sum("zero_rows"))
        )

    def summary(self) -> DataFrame:
        """Return a one-row summary of table size, date range, duplicate keys, incomplete series and zero sales.

        A series is incomplete when its row count differs from the table's number of dates, so a duplicate
        row can mask a gap. Use ``find_date_gaps`` to locate the gaps.
        """
        dates = collect_bitmap_dates(self.blocks)
        n_rows, n_days = (F.zeroifnull(F.sum(name)) for name in ("n_rows", "n_days"))
        return aggregate_day_bitmaps(self.blocks).agg(
            n_rows.alias("n_rows"),
            F.lit(min(dates, default=None)).cast("date").alias("first_date"),
            F.lit(max(dates, default=None)).cast("date").alias("last_date"),
            F.count_distinct("item_id").alias("n_items"),
            F.count_distinct("store_id").alias("n_stores"),
            F.count("*").alias("n_series"),
            F.lit(len(dates)).cast("bigint").alias("n_dates"),
            (n_rows - n_days).alias("duplicate_rows"),
            F.count_if(F.col("n_rows") != len(dates)).alias("incomplete_series"),
            self.zero_rows.alias("zero_rows"),
            F.try_divide(self.zero_rows, n_rows).alias("zero_share"),
        )


def write_and_check(
    df: DataFrame, write: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame, DailyChecks]:
    """Save a daily table with ``write`` and return the saved table, its null counts and its quality checks.

    Row, null and zero-sales counts are observed during the write, so only the key columns are read back.
    """
    observation = Observation()
    non_null_counts = [F.count(name).alias(f"known_{name}") for name in df.columns]
    totals = F.count("*").alias("n_rows"), F.count_if(F.col("sales") == 0).alias(
        "zero_rows"
    )
    saved_df = write(df.observe(observation, *totals, *non_null_counts))
    blocks = checkpointed(
        build_day_bitmaps(
            saved_df.select(*SERIES_DAY_KEY, F.lit(None).cast("bigint").alias("sales"))
        )
    )
    # Spark optimizes away an observation when its input is known to be empty.
    metrics = Counter() if blocks.isEmpty() else observation.get
    null_counts = [
        (name, n_missing)
        for name in df.columns
        if (n_missing := metrics["n_rows"] - metrics[f"known_{name}"])
    ]
    null_counts_df = create_literal_table(
        df.sparkSession, null_counts, "column_name STRING, n_missing BIGINT"
    )
    return (
        saved_df,
        null_counts_df,
        DailyChecks(blocks, F.lit(metrics["zero_rows"]).cast("bigint")),
    )


def summarize_quality(df: DataFrame) -> DataFrame:
    """Run the quality checks on a daily table and return their summary."""
    return DailyChecks.of(df).summary()


def find_date_gaps(df: DataFrame) -> DataFrame:
    """Find each range of missing dates between a series' first and last date."""
    series_dates = df.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_set("date")).alias("dates")
    )
    exploded_dates = series_dates.select(
        "*", F.posexplode("dates").alias("position", "date")
    )
    previous_date = F.get("dates", F.col("position") - 1)
    return exploded_dates.select(
        *SERIES_KEY,
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", previous_date) - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)
