"""Core operators for time series, the basic unit of processing.

A series is one item in one store. Long tables have one row per series and date. Packed tables have one
row per series, with a ``days`` array holding those rows in date order. Packing requires one shuffle, after
which tails, lags, forecasts and per-series statistics are shuffle-free. An array has at most one entry
per date, so its size scales with the date range rather than the size of the table.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.sources.results import materialize_series

SERIES_KEY = ["store_id", "item_id"]
SERIES_DAY_KEY = [*SERIES_KEY, "date"]
# Day entries per range partition: the minimum justifies a task's overhead, the maximum still sorts in memory.
_MIN_RANGE_DAYS = 200_000
_MAX_RANGE_DAYS = 1_000_000


def pack_series(
    rows: DataFrame,
    columns: Sequence[str] = ("sales",),
    key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Collect each series' distinct ``(date, *columns)`` entries into one row with a sorted ``days`` array.

    Duplicates are removed before the shuffle, so a heavily duplicated row does not cause task skew.
    """
    return rows.groupBy(*key).agg(
        F.sort_array(F.collect_set(F.struct("date", *columns))).alias("days")
    )


def cluster_within_partitions(rows: DataFrame) -> DataFrame:
    """Cluster rows by series within each partition to speed up ``pack_series`` on long histories.

    Packing many series sorts by two string keys. Presorting by one integer hash lets that sort move contiguous runs.
    """
    return rows.sortWithinPartitions(F.hash(*SERIES_KEY))


def unpack_series(series: DataFrame, position_col: str | None = None) -> DataFrame:
    """Explode a packed table to long format, still partitioned by series, with an optional zero-based position.

    The outer generator stops Spark from inferring a size filter that would evaluate ``days`` twice.
    """
    exploded = series.select(
        "*", F.posexplode_outer("days").alias("_position", "_day")
    ).filter(F.isnotnull("_position"))
    position_exprs = [F.col("_position").alias(position_col)] if position_col else []
    return exploded.select(
        *[name for name in series.columns if name != "days"], "_day.*", *position_exprs
    )


def with_days(series: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Replace ``days`` by zipping the per-day arrays in ``fields``. Shorter arrays are padded with nulls.

    The single-row generator blocks predicate pushdown, so ``days`` is evaluated once however often it is used.
    """
    days = F.arrays_zip(*(values.alias(name) for name, values in fields.items()))
    days_generator = F.inline(F.array(F.struct(F.col("_days").alias("days"))))
    return series.withColumn("_days", days).select(
        *(days_generator if name == "days" else name for name in series.columns)
    )


def get_day_fields(series: DataFrame) -> dict[str, Column]:
    """Return each field of ``days`` as a separate array column, keyed by field name."""
    return {
        name: F.col("days")[name]
        for name in series.schema["days"].dataType.elementType.names
    }


def range_partition_series(series: DataFrame, *leading_cols: Column) -> DataFrame:
    """Range-partition packed series into partitions of bounded size, sorted by ``leading_cols`` and then series key.

    ``series`` is materialized once and shuffled as one array per field, which compresses much better than structs.
    """
    fields = series.schema["days"].dataType.elementType.names
    materialized = materialize_series(
        series.withColumns({name: F.col("days")[name] for name in fields}).drop("days")
    )
    n_days = materialized.agg(F.sum(F.size("date"))).first()[0] or 1
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(
        max(n_days / _MAX_RANGE_DAYS, min(n_days / _MIN_RANGE_DAYS, parallelism))
    )
    partitioned = materialized.repartitionByRange(
        n_partitions, *leading_cols, *SERIES_KEY
    ).sortWithinPartitions(*leading_cols, *SERIES_KEY)
    return partitioned.withColumn("days", F.arrays_zip(*fields)).select(series.columns)


def build_day_bitmaps(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``n_rows``, ``zero_rows`` and date bitmaps ``day_bits`` and ``zero_bits`` per series and 64-day ``block``.

    This is cheaper than packing when only counts are needed: duplicates set the same bit, and only the
    aggregated blocks are shuffled.
    """
    block = F.expr("shiftright(unix_date(date), 6)")
    bit = F.expr("shiftleft(1L, unix_date(date) & 63)")
    is_zero = F.col("sales") == 0
    return rows.groupBy(*SERIES_KEY, block.alias("block")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_zero).alias("zero_rows"),
        F.bit_or(bit).alias("day_bits"),
        F.bit_or(F.when(is_zero, bit).otherwise(0)).alias("zero_bits"),
        *extra_aggs,
    )


def collect_bitmap_dates(bitmaps: DataFrame) -> list[date]:
    """Collect the distinct dates in the output of ``build_day_bitmaps``, in ascending order."""
    merged = bitmaps.groupBy("block").agg(F.bit_or("day_bits")).collect()
    epoch_days = (
        64 * block + bit
        for block, bits in merged
        for bit in range(64)
        if bits >> bit & 1
    )
    return [date(1970, 1, 1) + timedelta(epoch_day) for epoch_day in sorted(epoch_days)]


def aggregate_day_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Compute raw ``n_rows`` and ``zero_rows``, distinct ``n_days`` and ``zero_days``, and ``zero_share`` per series."""
    totals = bitmaps.groupBy(*SERIES_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("zero_rows").alias("zero_rows"),
        F.sum(F.bit_count("day_bits")).alias("n_days"),
        F.sum(F.bit_count("zero_bits")).alias("zero_days"),
    )
    return totals.withColumn("zero_share", F.col("zero_days") / F.col("n_days"))


def count_days(rows: DataFrame) -> DataFrame:
    """Compute the per-series counts of ``aggregate_day_bitmaps`` from daily rows."""
    return aggregate_day_bitmaps(build_day_bitmaps(rows))


def join_series(
    rows: DataFrame, per_series: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join ``rows`` to a table with one row per series.

    That table grows with the assortment and is much larger in memory than Spark estimates from
    compressed files, so it is never broadcast. Inputs already partitioned by series are not reshuffled.
    """
    return rows.join(per_series.hint("merge"), SERIES_KEY, how)


def upsert_days(series: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the days of packed ``updates`` into packed ``series``, matching on series key and date.

    ``changed_dates`` lists the dates that were inserted or whose values changed.
    """
    joined = join_series(series, updates.withColumnRenamed("days", "updates"), "full")
    empty_days = F.array().cast(series.schema["days"].dataType)
    old_and_new = joined.select(
        *SERIES_KEY,
        F.coalesce("days", empty_days).alias("old"),
        F.coalesce("updates", empty_days).alias("new"),
    )

    def merge_days(matched_dates: Column) -> Column:
        def is_matched(day: Column) -> Column:
            return F.when(
                day["date"] >= F.get(matched_dates, 0),
                F.array_contains(matched_dates, day["date"]),
            ).otherwise(False)

        return F.struct(
            F.sort_array(
                F.concat(F.filter("old", lambda day: ~is_matched(day)), "new")
            ).alias("days"),
            F.array_except("new", F.filter("old", is_matched))["date"].alias(
                "changed_dates"
            ),
        )

    merged = old_and_new.withColumn(
        "merged",
        arrays.bind_once(F.array_intersect("old.date", "new.date"), merge_days),
    )
    return merged.select(*SERIES_KEY, "merged.*")


def build_placeholder_days(dates: Column) -> Column:
    """Build ``days`` entries with null sales for the given dates."""
    return F.transform(
        dates,
        lambda day: F.struct(
            day.alias("date"), F.lit(None).cast("bigint").alias("sales")
        ),
    )


def project_sales_days() -> Column:
    """Project ``days`` to its date and sales fields. Other fields are pruned when scanning a stored table."""
    return F.arrays_zip(
        F.col("days.date").alias("date"), F.col("days.sales").alias("sales")
    )


def days_before(cutoff: Column | date | None) -> Column:
    """Return the ``days`` entries before ``cutoff``, or an empty array if the cutoff is null."""
    return F.filter("days", lambda day: day["date"] < F.lit(cutoff))


def days_between(
    start_date: Column | date | None, end_date: Column | date | None
) -> Column:
    """Return the ``days`` entries from ``start_date`` to ``end_date``, inclusive."""
    return F.filter(
        "days", lambda day: day["date"].between(F.lit(start_date), F.lit(end_date))
    )


def count_rows_before(series: DataFrame, cutoff: date | None) -> int:
    """Count the ``days`` entries before ``cutoff`` across all packed series."""
    return (
        series.agg(
            F.sum(F.size(F.filter("days.date", lambda day: day < F.lit(cutoff))))
        ).first()[0]
        or 0
    )


def keep_last_days(series: DataFrame, count: int) -> DataFrame:
    """Keep the last ``count`` days of each packed series."""
    return series.withColumn("days", arrays.take_last(F.col("days"), count))


def filter_series(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Filter to the given (store, item) pairs. The filters on each ID are pushed down to a stored table's scan."""
    store_ids, item_ids = ([pair[index] for pair in pairs] for index in (0, 1))
    matches_pair = F.array(*SERIES_KEY).isin([F.lit(list(pair)) for pair in pairs])
    return rows.filter(
        F.col("store_id").isin(store_ids)
        & F.col("item_id").isin(item_ids)
        & matches_pair
    )


def raise_on_error(rows: DataFrame, error: Column) -> DataFrame:
    """Return ``rows`` unchanged, but fail the job with the series key when a row with a non-null ``error`` is evaluated.

    The check is a filter in the query plan, so it needs no extra pass and survives column pruning.
    """
    message = F.format_string(
        "Cannot forecast store '%s', item '%s': %s", *SERIES_KEY, error
    )
    return rows.filter(F.when(error.isNull(), True).otherwise(F.raise_error(message)))


def rank_top_series(series: DataFrame, selected_days: Column, count: int) -> DataFrame:
    """Return the top ``count`` packed series by total ``units`` over ``selected_days``, with their ``rank``.

    Series with no selected days are excluded. Each task emits only its local top ``count`` rows.
    """
    sort_cols = [F.desc("units"), *SERIES_KEY]
    # The explode drops series with no selected days. A filter would evaluate selected_days a second time.
    units = arrays.bind_once(
        selected_days["sales"],
        lambda sales: F.when(F.size(sales) > 0, F.array(arrays.total(sales))),
    )
    candidates = series.withColumn("units", F.explode(units))
    return (
        candidates.orderBy(*sort_cols)
        .limit(count)
        .withColumn("rank", F.row_number().over(Window.orderBy(*sort_cols)))
    )
