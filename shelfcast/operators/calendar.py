"""Calendar attributes and food-benefit (SNAP) days.

The calendar has one row per date, 36,525 for a century, so it is always safe to broadcast.
"""

import json
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import arrays
from shelfcast.operators.frames import broadcast_if_small, create_parameter_grid

CALENDAR_ATTRIBUTES = [
    "wm_yr_wk",
    "weekday",
    "wday",
    "month",
    "year",
    "event_name_1",
    "event_type_1",
    "event_name_2",
    "event_type_2",
]
_SNAP_PREFIX = "snap_"


def is_event() -> Column:
    """Return whether either event name is non-null; false for dates missing from the calendar."""
    return F.coalesce("event_name_1", "event_name_2").isNotNull()


def get_snap_columns(calendar: DataFrame) -> dict[str, str]:
    """Map each state that has a SNAP flag to its calendar column name."""
    snap_columns = [name for name in calendar.columns if name.startswith(_SNAP_PREFIX)]
    return {name.removeprefix(_SNAP_PREFIX).upper(): name for name in snap_columns}


def with_event_flag(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``is_event`` by joining to the calendar on ``date``."""
    events = calendar.select("date", is_event().alias("is_event"))
    return df.join(F.broadcast(events), "date", "left").fillna({"is_event": False})


def with_state(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store's ``state_id``, or null for an unknown store."""
    return df.join(
        broadcast_if_small(stores.select("store_id", "state_id")), "store_id", "left"
    )


def state_snap_flag(
    calendar: DataFrame, get_column: Callable[[str], Column] = F.col
) -> Column:
    """Return the SNAP flag for the row's ``state_id``, using ``get_column`` to resolve calendar columns."""
    snap_columns = get_snap_columns(calendar).items()
    return F.coalesce(
        *[
            F.when(F.col("state_id") == state, get_column(name))
            for state, name in snap_columns
        ]
    )


def with_calendar(df: DataFrame, calendar: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the calendar attributes, the ``snap`` flag for the store's state, and ``is_event``.

    Rows with an unknown date or store are kept, with nulls for the unmatched attributes.
    """
    enriched_df = with_state_calendar(with_state(df, stores), calendar)
    return enriched_df.select(*df.columns, *CALENDAR_ATTRIBUTES, "snap", "is_event")


def with_state_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Like ``with_calendar``, for rows that already have ``state_id``. Preserves partitioning and row order."""
    flags = [state_snap_flag(calendar).alias("snap"), is_event().alias("is_event")]
    return df.join(F.broadcast(calendar), "date", "left").select(
        *df.columns, *CALENDAR_ATTRIBUTES, *flags
    )


def _array_literal(values: list, element_type: str = "int") -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


class DateLookup:
    """Looks up numeric calendar ``attributes`` for the dates in packed series.

    Dates nested in packed series cannot be joined on, so each column becomes an array literal indexed by day.
    Its first and last elements are sentinels for all dates before and after the calendar range.
    """

    def __init__(self, attributes: DataFrame) -> None:
        by_date = {row["date"]: row for row in attributes.collect()}
        self._first, self._last = (
            agg_fn(by_date, default=date(1970, 1, 1)) for agg_fn in (min, max)
        )
        rows = (
            by_date.get(self._first + timedelta(offset))
            for offset in range((self._last - self._first).days + 1)
        )
        self._rows = [None, *rows, None]
        self._kinds = dict(attributes.dtypes)

    def on(self, day: Column, name: str) -> Column:
        """Return the value of attribute ``name`` on the given date."""
        return F.get(self._column(name), self._index(day))

    def stretches(self, dates: Column) -> Column:
        """Split ``dates`` into contiguous ranges, each with its ``position``, calendar ``start`` index and ``length``.

        Gap detection is skipped when the dates match a single contiguous slice of the calendar.
        """

        def split_at_gaps(dates: Column) -> Column:
            def is_range_start(position: Column) -> Column:
                day = F.get(dates, position)
                is_consecutive = F.datediff(day, F.get(dates, position - 1)).eqNullSafe(
                    1
                )
                return (
                    ~is_consecutive
                    | (day <= F.lit(self._first))
                    | (day > F.lit(self._last))
                )

            def build_ranges(starts: Column) -> Column:
                def build_range(position: Column, index: Column) -> Column:
                    start = F.least(
                        F.greatest(self._index(F.get(dates, position)), F.lit(0)),
                        F.lit(max_index),
                    )
                    end = F.coalesce(F.get(starts, index + 1), F.size(dates))
                    return F.struct(
                        position.alias("position"),
                        start.alias("start"),
                        (end - position).alias("length"),
                    )

                return F.transform(starts, build_range)

            is_contiguous = dates == F.slice(
                all_dates,
                F.greatest(self._index(F.get(dates, 0)), F.lit(1)),
                F.size(dates),
            )
            fast_path = F.when(is_contiguous & (F.size(dates) > 0), F.array(F.lit(0)))
            return arrays.bind_once(
                fast_path.otherwise(
                    F.filter(arrays.array_indices(dates), is_range_start)
                ),
                build_ranges,
            )

        max_index = len(self._rows) - 1
        all_dates = F.sequence(F.lit(self._first), F.lit(self._last))
        return arrays.bind_once(dates, split_at_gaps)

    def along(
        self, date_ranges: Column, name: str, default: int | None = None
    ) -> Column:
        """Return the value for each day in ``date_ranges``, or ``default`` if missing, using one slice per range."""
        values = self._column(name, default)
        return F.flatten(
            F.transform(
                date_ranges,
                lambda span: F.slice(values, span["start"] + 1, span["length"]),
            )
        )

    def run_starts(self, date_ranges: Column, name: str) -> Column:
        """Return the positions where a date range starts or the value changes, without scanning the other days."""
        change_flags = [
            False,
            *(
                previous != current
                for previous, current in pairwise(self._values(name))
            ),
        ]
        change_indices = _array_literal(
            [index for index, has_changed in enumerate(change_flags) if has_changed]
        )
        cumulative_changes = _array_literal(list(accumulate(map(int, change_flags))))

        def find_run_starts(span: Column) -> Column:
            lower, upper = (
                F.get(cumulative_changes, span["start"] + offset)
                for offset in (0, span["length"] - 1)
            )
            indices = F.concat(
                F.array(span["start"]),
                F.slice(change_indices, lower + 1, upper - lower),
            )
            return F.transform(
                indices, lambda index: index - span["start"] + span["position"]
            )

        return F.flatten(F.transform(date_ranges, find_run_starts))

    def _values(self, name: str, default: int | None = None) -> list:
        return [
            default if row is None or row[name] is None else row[name]
            for row in self._rows
        ]

    def _column(self, name: str, default: int | None = None) -> Column:
        return _array_literal(self._values(name, default), self._kinds[name])

    def _index(self, day: Column) -> Column:
        return F.datediff(day, F.date_sub(F.lit(self._first), 1))


def stores_without_benefit_flag(
    df: DataFrame, calendar: DataFrame, stores: DataFrame
) -> DataFrame:
    """Find the stores in ``df`` that are unknown or whose state has no SNAP flag."""
    snap_stores = stores.filter(F.col("state_id").isin(*get_snap_columns(calendar)))
    return df.select("store_id").distinct().join(snap_stores, "store_id", "left_anti")


def build_stores_from_ids(store_ids: Sequence[str], calendar: DataFrame) -> DataFrame:
    """Build a store table from ids of the form ``<state>_<number>``. Each state must have a SNAP flag."""
    states = get_snap_columns(calendar)
    if invalid_ids := [
        store for store in store_ids if store.partition("_")[0] not in states
    ]:
        raise ValueError(
            f"The calendar has no benefit flag for the stores {', '.join(invalid_ids)}"
        )
    stores = create_parameter_grid(
        calendar.sparkSession, store_id=sorted(set(store_ids))
    )
    return stores.withColumn("state_id", F.substring_index("store_id", "_", 1))
