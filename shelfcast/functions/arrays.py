"""Column expressions for arrays that hold a single time series in date order."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_array(dates: Iterable[date]) -> Column:
    """Build a date array literal from one SQL expression, avoiding a JVM call per element."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return F.expr(f"array({literals})").cast("array<date>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), func)[0]


def take_last(values: Column, count: Column | int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)


def last_element(values: Column) -> Column:
    """Return the last element, or null for an empty array."""
    return F.try_element_at(values, F.lit(-1))


def cyclic_element_at(values: Column, index: Column) -> Column:
    """Return the element at a zero-based index, wrapping around at the end of the array."""
    return F.get(values, F.try_mod(index, F.size(values)))


def total(values: Column) -> Column:
    """Sum an integer array, treating null elements as 0."""
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0))
    )


def count_non_null(values: Column) -> Column:
    """Count the non-null elements."""
    return F.size(F.array_compact(values)).cast("bigint")


def mean(values: Column) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return F.try_divide(total(values), count_non_null(values))


def array_indices(values: Column) -> Column:
    """Return the zero-based indices of all elements."""
    return F.when(
        F.size(values) > 0, F.sequence(F.lit(0), F.size(values) - 1)
    ).otherwise(F.array())


def array_indices_where(
    values: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return the zero-based indices of the elements that satisfy ``predicate``."""
    return F.array_compact(
        F.transform(values, lambda value, index: F.when(predicate(value), index))
    )


def fill_gaps(values: Column) -> Column:
    """Forward-fill nulls, and backfill leading nulls with the first non-null value.

    Runs in linear time by repeating each non-null value up to the next. An all-null array becomes empty.
    """

    def fill_nulls(values: Column) -> Column:
        def expand_runs(run_starts: Column) -> Column:
            def expand_run(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(run_starts, run_index + 1), F.size(values))
                return F.array_repeat(
                    F.get(values, start),
                    F.when(run_index == 0, end).otherwise(end - start),
                )

            return F.flatten(F.transform(run_starts, expand_run))

        return bind_once(array_indices_where(values, F.isnotnull), expand_runs)

    return bind_once(values, fill_nulls)
