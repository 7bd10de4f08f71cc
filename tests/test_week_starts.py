"""Test that a series' week boundaries are looked up in the calendar for each contiguous date range."""

from pyspark.sql import functions as F

from shelfcast.operators.calendar import DateLookup
from tests.frames import day


def test_runs_start_at_week_boundaries_and_after_date_gaps(spark):
    calendar_rows = [
        (day(day_number), (day_number - 1) // 7)
        for day_number in range(1, 29)
        if day_number != 24
    ]
    lookup = DateLookup(spark.createDataFrame(calendar_rows, "date DATE, week INT"))
    expected = {
        (): [],
        (8,): [0],
        tuple(range(1, 17)): [0, 7, 14],
        (6, 7, 8, 10, 11): [0, 2, 3],
        (2, 3, 3, 5): [0, 2, 3],
        (23, 24, 25, 26): [0, 1, 2],
        (-1, 0, 1, 2): [0, 1, 2],
        (27, 28, 29, 30): [0, 2, 3],
    }
    series_df = spark.createDataFrame(
        [(list(map(day, day_numbers)),) for day_numbers in expected],
        "dates ARRAY<DATE>",
    )
    actual = series_df.select(
        lookup.run_starts(lookup.stretches(F.col("dates")), "week")
    ).collect()
    assert [starts for (starts,) in actual] == list(expected.values())
