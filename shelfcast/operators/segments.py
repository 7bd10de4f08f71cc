"""Per-series demand statistics and segmentation into stable and volatile series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.operators.distributions import exact_median, compute_histograms
from shelfcast.workspace import checkpointed

STABLE = "stable"
VOLATILE = "volatile"
OVERALL = "overall"
INTERMITTENCY_THRESHOLD = 0.2
HISTOGRAM_BINS = 30
# Within this limit, no array's sum of squares can overflow a bigint, which is much faster to sum than a decimal.
_SMALL_SALES_LIMIT = 1 << 15

# Additive statistics that can be merged across any partitioning of a series' days.
MOMENT_COLUMNS = ["n_days", "zero_days", "n_values", "units", "squares"]


def with_moments(series: DataFrame) -> DataFrame:
    """Add ``MOMENT_COLUMNS`` to each packed series. Null sales count only toward ``n_days``."""
    non_null_sales = F.col("known_sales")
    fits_bigint = (F.array_min(non_null_sales) >= -_SMALL_SALES_LIMIT) & (
        F.array_max(non_null_sales) <= _SMALL_SALES_LIMIT
    )
    bigint_sum = F.aggregate(
        non_null_sales,
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x.cast("bigint") * x,
    )
    decimal_sum = F.aggregate(
        non_null_sales,
        F.lit(0).cast("decimal(38,0)"),
        lambda acc, x: acc + x.cast("decimal(19,0)") * x,
    )
    sum_of_squares = F.when(fits_bigint, bigint_sum.cast("decimal(38,0)")).otherwise(
        decimal_sum
    )
    moments = {
        "n_days": F.size("days").cast("bigint"),
        "zero_days": (
            F.size(non_null_sales) - F.size(F.array_remove(non_null_sales, 0))
        ).cast("bigint"),
        "n_values": F.size(non_null_sales).cast("bigint"),
        "units": arrays.total(non_null_sales),
        "squares": sum_of_squares,
    }
    return (
        series.withColumn("known_sales", F.array_compact("days.sales"))
        .withColumns(moments)
        .drop("known_sales")
    )


def with_ratios(moments: DataFrame) -> DataFrame:
    """Add ``mean``, ``std`` (sample standard deviation), ``cv`` (coefficient of variation) and ``zero_share``.

    The sums are exact integers, so series with the same values get an identical ``cv`` regardless of
    row order, and a constant series has a standard deviation of exactly 0.
    """
    count, units = F.col("n_values"), F.col("units")
    variance_numerator = count * F.col("squares") - units.cast("decimal(19,0)") * units
    mean = F.try_divide(units, count)
    std = F.sqrt(F.try_divide(variance_numerator.cast("double"), count * (count - 1)))
    zero_share = F.try_divide("zero_days", "n_days")
    return moments.withColumns(
        {
            "mean": mean,
            "std": std,
            "cv": F.try_divide(std, mean),
            "zero_share": zero_share,
        }
    )


def with_profile(series: DataFrame) -> DataFrame:
    """Add moments and their derived ratios to each packed series."""
    return with_ratios(with_moments(series))


def is_intermittent() -> Column:
    """Return whether a profiled series has zero sales on more than 20% of its days."""
    return F.col("zero_share") > INTERMITTENCY_THRESHOLD


def with_segments(profiles: DataFrame) -> DataFrame:
    """Add ``segment``: stable if ``cv`` is below the median, otherwise volatile (including null ``cv``).

    ``profiles`` is checkpointed to compute the median, so drop unneeded columns first.
    """
    profiles = checkpointed(profiles)
    below_median = F.col("cv") < F.lit(exact_median(profiles, "cv"))
    return profiles.withColumn(
        "segment", F.when(below_median, STABLE).otherwise(VOLATILE)
    )


def summarize_volatility(profiles: DataFrame) -> DataFrame:
    """Summarize the range and median (the segment threshold) of ``cv`` in one row. Scans ``profiles`` several times."""
    return profiles.agg(
        F.count("*").alias("n_series"),
        F.count("cv").alias("n_defined"),
        F.min("cv").alias("min_cv"),
        F.lit(exact_median(profiles, "cv")).cast("double").alias("median_cv"),
        F.max("cv").alias("max_cv"),
    )


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return the series count, sales volume and ``cv`` range per segment."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("n_series"),
        F.sum("units").alias("units"),
        F.try_divide(F.sum("units"), F.sum("n_values")).alias("mean_sales"),
        F.min("cv").alias("min_cv"),
        F.max("cv").alias("max_cv"),
    )


def summarize_intermittency(profiles: DataFrame) -> DataFrame:
    """Summarize zero-sales shares in one row, weighting all series equally. Scans ``profiles`` several times."""
    return profiles.agg(
        F.count("*").alias("n_series"),
        F.count_if(is_intermittent()).alias("n_intermittent"),
        F.avg("zero_share").alias("mean_zero_share"),
        F.lit(exact_median(profiles, "zero_share"))
        .cast("double")
        .alias("median_zero_share"),
    )


def build_profile_histograms(
    profiles: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count series per histogram bin for ``cv`` and for the percentage of zero-sales days."""
    with_zero_pct = profiles.withColumn(
        "zero_pct", F.try_divide(100 * F.col("zero_days"), "n_days")
    )
    return compute_histograms(
        with_zero_pct, ["cv", "zero_pct"], bins
    ).withColumnRenamed("n_values", "n_series")
