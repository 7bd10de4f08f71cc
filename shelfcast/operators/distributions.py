"""Medians, percentiles and histograms of columns too large for one machine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import TOLERANCE
from shelfcast.operators.frames import cross_join_values

MAX_SORTED_VALUES = 10_000
_RANK_ERROR = 0.001


def exact_median(
    df: DataFrame, column: str, max_sorted: int = MAX_SORTED_VALUES
) -> float | None:
    """Compute the exact median of a column's non-null values. Scans ``df`` several times.

    Spark's ``median`` collects every distinct value in a single task. Instead, this uses a quantile sketch
    to bound the middle ranks and an exact count to discard values outside the bounds. Each pass shrinks
    the candidate set about 150-fold, until at most ``max_sorted`` values are left to sort.
    """
    value = F.col(column)
    candidates = df.select(column).dropna()
    count = candidates.count()
    if count == 0:
        return None
    ranks, middle_values = sorted({(count + 1) // 2, count // 2 + 1}), []
    while ranks and count > max_sorted:
        margin = 2 * _RANK_ERROR + 1 / count
        probabilities = [
            max(ranks[0] / count - margin, 0.0),
            min(ranks[-1] / count + margin, 1.0),
        ]
        low, high = candidates.approxQuantile(column, probabilities, _RANK_ERROR)
        n_up_to_low, n_below_high = candidates.agg(
            F.count_if(value <= low), F.count_if(value < high)
        ).first()
        unresolved_ranks = [
            rank for rank in ranks if n_up_to_low < rank <= n_below_high
        ]
        middle_values += [
            low if rank <= n_up_to_low else high
            for rank in ranks
            if rank not in unresolved_ranks
        ]
        ranks = [rank - n_up_to_low for rank in unresolved_ranks]
        candidates, count = (
            candidates.filter((value > low) & (value < high)),
            n_below_high - n_up_to_low,
        )
    if ranks:
        middle_values += [
            row[0]
            for row in candidates.orderBy(column).offset(ranks[0] - 1).take(len(ranks))
        ]
    return sum(middle_values) / len(middle_values)


def unpivot_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``(measure, value)`` rows, dropping null values."""
    return df.unpivot([], list(measures), "measure", "value").dropna(subset="value")


def compute_approx_percentiles(
    df: DataFrame, group_cols: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the exact ``n_values`` and an ``estimate`` of each requested ``percentile`` per group.

    Estimates come from a mergeable sketch with a relative rank error of at most 1/10,000.
    """
    aggregated_df = df.groupBy(*group_cols).agg(
        F.count(column).alias("n_values"),
        F.percentile_approx(
            column, [percentile / 100 for percentile in percentiles], 10_000
        ).alias("estimate"),
    )
    entries = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), F.col("estimate")
    )
    return aggregated_df.select(*group_cols, "n_values", F.inline(entries)).select(
        *group_cols, "percentile", "n_values", "estimate"
    )


def compute_histograms(
    df: DataFrame, measures: Sequence[str], n_bins: int
) -> DataFrame:
    """Count each measure's values in equal-width bins from its minimum to its maximum, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A constant measure's range is padded
    by 0.5 on each side. Scans ``df`` twice; the broadcast bounds have one row per measure.
    """
    values_df = unpivot_measures(df, measures)
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds_df = values_df.groupBy("measure").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low, bin_number = F.col("low"), F.col("bin")
    width = (F.col("high") - low) / n_bins
    assigned_bin = (
        F.least(
            F.floor((F.col("value") - low + TOLERANCE) / width), F.lit(n_bins - 1)
        ).cast("int")
        + 1
    )
    binned_df = values_df.join(F.broadcast(bounds_df), "measure").withColumn(
        "bin", assigned_bin
    )
    return (
        binned_df.unionByName(
            cross_join_values(bounds_df, bin=range(1, n_bins + 1)),
            allowMissingColumns=True,
        )
        .groupBy("measure", "bin", "low", "high")
        .agg(F.count("value").alias("n_values"))
        .select(
            "measure",
            "bin",
            (low + (bin_number - 1) * width).alias("bin_low"),
            F.when(bin_number == n_bins, F.col("high"))
            .otherwise(low + bin_number * width)
            .alias("bin_high"),
            "n_values",
        )
    )
