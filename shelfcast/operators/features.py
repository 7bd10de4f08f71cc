"""Feature engineering: lagged and rolling sales, daily covariates and label-encoded ids."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import all_not_null
from shelfcast.operators.frames import broadcast_if_small, number_distinct
from shelfcast.operators.series import (
    SERIES_KEY,
    SERIES_DAY_KEY,
    raise_on_error,
    unpack_series,
)
from shelfcast.sources.results import read_result, write_table
from shelfcast.workspace import checkpointed, run_in_parallel

# Lags and rolling windows count rows of a series, not calendar days.
LAGS = (7, 14, 28)
WINDOWS = (7, 28)
LOOKBACK = max(*LAGS, *WINDOWS)

SALES_FEATURES = [
    *(f"lag_{lag}" for lag in LAGS),
    *(
        f"roll_{statistic}_{window}"
        for window in WINDOWS
        for statistic in ("mean", "std")
    ),
]
# Features known ahead of the forecast date.
COVARIATES = ["wday", "month", "is_event", "snap", "sell_price", "price_change_flag"]
ID_FEATURES = ["store_enc", "item_enc"]
FEATURES = [*SALES_FEATURES, *COVARIATES, *ID_FEATURES]


def explode_with_positions(series: DataFrame) -> DataFrame:
    """Explode packed series into daily rows, each with the full ``sales_path`` array and its ``position`` in it."""
    return unpack_series(
        series.withColumn("sales_path", F.col("days.sales").cast("array<double>")),
        "position",
    )


def with_sales_features(df: DataFrame, position_col: str = "position") -> DataFrame:
    """Add ``SALES_FEATURES`` computed from the ``sales_path`` values before the index in ``position_col``.

    A rolling statistic is null if any value in its window is missing. The sums are unrolled so that Spark
    compiles them to plain array reads; sliding window frames need a sort and run several times slower.
    Missing values are represented internally as NaN to avoid a null check per term in the generated code.
    """
    start = f"greatest({position_col} - {LOOKBACK}, 0) + 1"
    length = f"least(greatest({position_col}, 0), {LOOKBACK})"
    lookback_df = df.selectExpr(
        "*", f"reverse(slice(sales_path, {start}, {length})) AS newest_first"
    )
    lag_exprs = [
        f"coalesce(get(newest_first, {index}), double('NaN')) AS lag_{index + 1}"
        for index in range(LOOKBACK)
    ]
    mean_exprs, std_exprs = [], []
    for window in WINDOWS:
        lags, mean = [
            f"lag_{offset}" for offset in range(1, window + 1)
        ], f"roll_mean_{window}"
        squared_diffs = [f"({lag} - {mean}) * ({lag} - {mean})" for lag in lags]
        mean_exprs.append(
            f"coalesce(({' + '.join(lags)}) / {window}, double('NaN')) AS {mean}"
        )
        std_exprs.append(
            f"sqrt(({' + '.join(squared_diffs)}) / {window - 1}) AS roll_std_{window}"
        )
    features_df = (
        lookback_df.selectExpr("*", *lag_exprs)
        .selectExpr("*", *mean_exprs)
        .selectExpr("*", *std_exprs)
    )
    features = F.struct(
        *[F.nanvl(name, F.lit(None)).alias(name) for name in SALES_FEATURES]
    )
    # The single-row generator blocks predicate pushdown. Without it, a later filter on a feature would be
    # pushed down with all these terms inlined, and planning time would grow exponentially in their number.
    return features_df.select(*df.columns, F.inline(F.array(features)))


def compute_lag_features(series: DataFrame) -> DataFrame:
    """Explode packed series to long format and add ``SALES_FEATURES``, which never use the current row's sales."""
    return with_sales_features(explode_with_positions(series)).drop(
        "sales_path", "position"
    )


def compute_incremental_lag_features(series: DataFrame) -> DataFrame:
    """Like ``compute_lag_features``, but only for ``changed_dates`` and rows whose lookback window includes one."""
    lookback_start = F.get(
        "all_dates", F.greatest(F.col("position") - LOOKBACK, F.lit(0))
    )
    affected_df = (
        explode_with_positions(
            series.filter(F.size("changed_dates") > 0).withColumn(
                "all_dates", F.col("days.date")
            )
        )
        .filter(F.col("date") >= F.get("changed_dates", 0))
        .filter(F.arrays_overlap("changed_dates", F.sequence(lookback_start, "date")))
    )
    return with_sales_features(affected_df).drop(
        "sales_path", "position", "all_dates", "changed_dates"
    )


def filter_to_lookback_window(daily: DataFrame, updates: DataFrame) -> DataFrame:
    """Filter ``daily`` to the rows needed to recompute features from the first date in the packed ``updates`` onward.

    For most series, the ``2 * LOOKBACK`` days before that date contain enough rows, so the scan skips older
    data. Older rows are read only for series left with too few rows because of gaps or a recent start.
    """
    first_updates = updates.select(
        *SERIES_KEY, F.get("days", 0)["date"].alias("first_update")
    )
    start_date = F.date_sub("first_update", 2 * LOOKBACK)
    min_start, max_start = first_updates.agg(
        F.min(start_date), F.max(start_date)
    ).first()
    daily = daily.select(*SERIES_DAY_KEY, "sales")
    pruned_df = daily.filter(F.col("date") >= F.lit(min_start)).join(
        broadcast_if_small(first_updates), SERIES_KEY
    )
    recent_df = checkpointed(pruned_df.filter(F.col("date") >= start_date))

    counts = (
        recent_df.filter(F.col("date") < F.col("first_update"))
        .groupBy(*SERIES_KEY)
        .count()
    )
    short_series = checkpointed(
        first_updates.join(
            counts.filter(F.col("count") >= LOOKBACK), SERIES_KEY, "left_anti"
        )
    )
    if short_series.isEmpty():
        return recent_df.select(daily.columns)
    older_df = (
        daily.filter(F.col("date") < max_start)
        .join(broadcast_if_small(short_series), SERIES_KEY)
        .filter(F.col("date") < start_date)
    )
    return recent_df.union(older_df).select(daily.columns)


def unseen_id_type() -> Column:
    """Return which id of an encoded row was not seen during fitting, or null if both were seen."""
    return F.when(F.isnull("store_enc"), "unseen_store").when(
        F.isnull("item_enc"), "unseen_item"
    )


@dataclass(frozen=True)
class IdCodes:
    """Label encodings for store and item ids, numbered from 0 in lexicographic order."""

    stores: DataFrame
    items: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> "IdCodes":
        """Fit the encodings on the distinct ids in ``history``."""
        fit_stores = partial(number_distinct, history, "store_id", "store_enc")
        fit_items = partial(number_distinct, history, "item_id", "item_enc")
        return cls(*run_in_parallel(history.sparkSession, [fit_stores, fit_items]))

    @classmethod
    def before(cls, series: DataFrame, cutoff: date | None) -> "IdCodes":
        """Fit the encodings on the packed series that start before ``cutoff``."""
        return cls.fit(series.filter(F.get("days", 0)["date"] < F.lit(cutoff)))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "IdCodes":
        """Load the mapping tables written by ``save``."""
        return cls(
            read_result(spark, f"{directory}/store_codes"),
            read_result(spark, f"{directory}/item_codes"),
        )

    def save(self, directory: str) -> "IdCodes":
        """Write both mapping tables as Parquet and return an ``IdCodes`` backed by the saved tables."""
        write_stores = partial(write_table, self.stores, f"{directory}/store_codes")
        write_items = partial(write_table, self.items, f"{directory}/item_codes")
        return IdCodes(
            *run_in_parallel(self.stores.sparkSession, [write_stores, write_items])
        )

    def encode(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Add ``store_enc`` and ``item_enc``. Ids not seen during fitting get null, or raise an error if ``strict``."""
        encoded_df = (
            df.join(broadcast_if_small(self.stores), "store_id", "left")
            .join(broadcast_if_small(self.items), "item_id", "left")
            .select(*df.columns, *ID_FEATURES)
        )
        return raise_on_error(encoded_df, unseen_id_type()) if strict else encoded_df


def build_training_rows(
    panel: DataFrame, codes: IdCodes, cutoff: date | None
) -> DataFrame:
    """Build training rows from a packed panel: days before ``cutoff`` whose label and ``FEATURES`` are all non-null."""
    is_training_row = (F.col("date") < F.lit(cutoff)) & all_not_null("sales", *FEATURES)
    return (
        compute_lag_features(codes.encode(panel))
        .filter(is_training_row)
        .select(*SERIES_DAY_KEY, "sales", *FEATURES)
    )
