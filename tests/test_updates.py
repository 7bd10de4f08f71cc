"""Test that upsert and streaming jobs produce the same tables regardless of batching, replays or interruptions."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from shelfcast.definitions import load_sql_definition
from shelfcast.jobs import JOBS
from shelfcast.operators.features import filter_to_lookback_window, compute_lag_features
from shelfcast.operators.series import pack_series, unpack_series
from shelfcast.plans import maintenance, preparation
from shelfcast.sources.catalog import open_table
from shelfcast.sources.stored_table import StoredTable
from shelfcast.streaming.batches import TriggerConfig
from tests import made_up
from tests.comparison import assert_same_rows, run_sql
from tests.frames import collect_by_item, day, make_series


@contextmanager
def stop_after_writing(table_name: str):
    """Inject and expect a failure right after the job upserts into the given table, before it records its progress."""
    original_upsert = StoredTable.upsert

    def upsert_then_fail(table, df):
        written_df = original_upsert(table, df)
        if table.path.endswith(table_name):
            raise RuntimeError("stopped")
        return written_df

    with patch.object(StoredTable, "upsert", upsert_then_fail), pytest.raises(
        Exception, match="stopped"
    ):
        yield


def split_in_half(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Split shuffled rows into two batches so that duplicates, corrections and lines from one file span both."""
    return rows[::2], rows[1::2]


def count_rows_on_disk(folder: str) -> int:
    """Count the rows in all Parquet part files under a folder, including superseded versions."""
    return sum(
        pq.read_metadata(part).num_rows for part in Path(folder).rglob("part-*.parquet")
    )


@pytest.mark.parametrize(
    ("name", "arriving", "first_written"),
    [
        ("upsert_daily_sales", "sales_reports", "merged_sales"),
        ("upsert_prices", "csv_lines", "merged_prices"),
        ("refresh_panel_from_files", "csv_lines", "merged_panel"),
        ("publish_latest_forecasts", "issued_forecasts", "serving_forecasts"),
        ("stream_report_upsert", "sales_reports", "live_sales"),
        ("stream_store_daily_totals", "sales_reports", "live_sales"),
        ("stream_forecast_accuracy", "sales_reports", "live_sales"),
        ("stream_moving_average", "sales_reports", "live_moving_average"),
        ("stream_feed_quality", "sales_reports", "report_arrivals"),
        ("stream_series_profile", "daily_sales", "series_months"),
    ],
)
def test_two_batches_with_restart_match_single_batch(
    spark, tmp_path, out_dir, name, arriving, first_written
):
    job = JOBS[name]
    tables = made_up.make_edge_case_tables()
    first_batch, second_batch = split_in_half(tables[arriving])
    data_dir = made_up.write_tables(tmp_path / "in", tables | {arriving: first_batch})
    job(spark, data_dir, out_dir)

    made_up.append_input_file(data_dir, arriving, second_batch)
    with stop_after_writing(first_written):
        job(spark, data_dir, out_dir)
    assert_same_rows(
        job(spark, data_dir, out_dir), run_sql(load_sql_definition(job), data_dir)
    )


def test_invalid_reports_are_quarantined_once_across_batches(spark, tmp_path, out_dir):
    tables = made_up.make_edge_case_tables()
    data_dir = made_up.write_tables(tmp_path / "in", tables)
    made_up.append_input_file(
        data_dir,
        "sales_reports",
        [row for row in tables["sales_reports"] if row[4] is None],
    )
    totals = JOBS["stream_store_daily_totals"](
        spark, data_dir, out_dir, pace=TriggerConfig(files_per_batch=1)
    )
    assert_same_rows(
        totals,
        run_sql(load_sql_definition(JOBS["stream_store_daily_totals"]), data_dir),
    )
    statuses = sorted(
        row.status
        for row in open_table(spark, out_dir, "report_quarantine").read().collect()
    )
    assert statuses == [
        "missing_key",
        "missing_key",
        "missing_sales",
        "unknown_date",
        "unknown_store",
    ]


def test_polling_stream_ingests_new_files_while_running(spark, tmp_path, out_dir):
    job = JOBS["stream_report_upsert"]
    tables = made_up.make_edge_case_tables()
    first_batch, second_batch = split_in_half(tables["sales_reports"])
    data_dir = made_up.write_tables(
        tmp_path / "in", tables | {"sales_reports": first_batch}
    )

    def add_file_then_stop(query):
        query.processAllAvailable()
        made_up.append_input_file(tmp_path / "outside", "sales_reports", second_batch)
        Path(data_dir, "sales_reports.parquet", "late.parquet").hardlink_to(
            next(tmp_path.glob("outside/*/*"))
        )
        query.processAllAvailable()
        query.stop()

    with patch.object(StreamingQuery, "awaitTermination", add_file_then_stop):
        live_sales_df = job(
            spark, data_dir, out_dir, pace=TriggerConfig(poll_seconds=1)
        )
    assert_same_rows(live_sales_df, run_sql(load_sql_definition(job), data_dir))


def test_processed_price_files_are_not_merged_again(spark, awkward_dir, out_dir):
    initial_df = maintenance.upsert_prices(spark, awkward_dir, out_dir)
    assert (
        maintenance.upsert_prices(spark, awkward_dir, out_dir).inputFiles()
        == initial_df.inputFiles()
    )
    assert open_table(spark, out_dir, "line_quarantine").read().count() == 14


def test_late_arriving_lines_of_a_processed_file_are_merged(spark, tmp_path, out_dir):
    raw_lines = ["store_id,item_id,wm_yr_wk,sell_price", "S,A,1,2.5", "S,A,2,3.5"]
    lines = [(1, "prices", line_no, text) for line_no, text in enumerate(raw_lines, 1)]
    data_dir = made_up.write_tables(
        tmp_path / "in", {"sell_prices": [], "csv_lines": lines[:2]}
    )
    assert maintenance.upsert_prices(spark, data_dir, out_dir).count() == 1
    made_up.append_input_file(data_dir, "csv_lines", lines[2:])
    merged_df = maintenance.upsert_prices(spark, data_dir, out_dir)
    assert sorted(merged_df.collect()) == [("S", "A", 1, 2.5, 1), ("S", "A", 2, 3.5, 1)]


def test_line_is_released_from_quarantine_when_its_header_arrives(
    spark, tmp_path, out_dir
):
    data_dir = made_up.write_tables(
        tmp_path / "in",
        {"sell_prices": [], "csv_lines": [(1, "prices", 2, "S,A,1,2.5")]},
    )
    assert maintenance.upsert_prices(spark, data_dir, out_dir).isEmpty()
    made_up.append_input_file(
        data_dir,
        "csv_lines",
        [(1, "prices", 1, "store_id,item_id,wm_yr_wk,sell_price")],
    )
    assert maintenance.upsert_prices(spark, data_dir, out_dir).count() == 1
    assert [
        row.status
        for row in open_table(spark, out_dir, "line_quarantine").read().collect()
    ] == ["ok"]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_moving_average", "live_moving_average"),
        ("stream_series_profile", "live_series_profile"),
        ("refresh_features", "sales_features"),
    ],
)
def test_appending_one_day_to_one_series_writes_one_row(
    spark, tmp_path, out_dir, name, table
):
    tables = made_up.make_edge_case_tables()
    arrival_ts = datetime(2015, 1, 1)
    tables["daily_sales"] = [
        ("CA_1", str(item), made_up.DAYS[10], item, arrival_ts) for item in range(2000)
    ]
    data_dir = made_up.write_tables(tmp_path / "in", tables | {"sales_reports": []})
    JOBS[name](spark, data_dir, out_dir)
    assert count_rows_on_disk(f"{out_dir}/{table}") == 2000

    made_up.append_input_file(
        data_dir, "daily_sales", [("CA_1", "7", made_up.DAYS[11], 3, arrival_ts)]
    )
    made_up.append_input_file(
        data_dir,
        "sales_reports",
        [(1, "CA_1", "7", made_up.DAYS[11], 3, arrival_ts, None)],
    )
    JOBS[name](spark, data_dir, out_dir)
    assert count_rows_on_disk(f"{out_dir}/{table}") == 2001


@pytest.mark.parametrize(
    ("name", "tables_read"),
    [
        ("stream_moving_average", ["live_moving_average"]),
        ("stream_series_profile", ["series_months", "live_series_profile"]),
        ("refresh_panel_from_files", ["merged_panel"]),
    ],
)
def test_batch_spanning_most_partitions_reads_at_most_one_file_per_series(
    spark, tmp_path, out_dir, name, tables_read
):
    session = spark.newSession()
    arrival_ts = datetime(2015, 1, 1)
    items = [str(item) for item in range(0, 2000, 100)]
    session.conf.set("spark.sql.files.maxRecordsPerFile", 20)
    tables = made_up.make_edge_case_tables() | {"sales_reports": [], "csv_lines": []}
    tables["daily_sales"] = [
        ("CA_1", str(item), made_up.DAYS[10], item, arrival_ts) for item in range(2000)
    ]
    tables["sales_wide"] = [
        (str(item), "FOODS_3", "CA_1", *[1] * 191) for item in range(2000)
    ]
    job_kwargs = (
        {"start_date": made_up.WIDE_DAYS[-1]}
        if name == "refresh_panel_from_files"
        else {}
    )
    data_dir = made_up.write_tables(tmp_path / "in", tables)
    JOBS[name](session, data_dir, out_dir, **job_kwargs)
    files_by_table = {
        table: set(open_table(session, out_dir, table).read().inputFiles())
        for table in tables_read
    }

    lines = ["store_id,item_id,d_190", *(f"CA_1,{item},3" for item in items)]
    made_up.append_input_file(
        data_dir,
        "csv_lines",
        [(1, "sales", line_no, text) for line_no, text in enumerate(lines, 1)],
    )
    new_sales = [("CA_1", item, made_up.DAYS[11], 3, arrival_ts) for item in items]
    made_up.append_input_file(data_dir, "daily_sales", new_sales)
    made_up.append_input_file(
        data_dir, "sales_reports", [(i, *row, None) for i, row in enumerate(new_sales)]
    )
    original_look_up = StoredTable.look_up
    scanned_files = set()

    def look_up_and_record_files(table, keys_df):
        matched_df = original_look_up(table, keys_df)
        scanned_files.update(matched_df.inputFiles())
        return matched_df

    with patch.object(StoredTable, "look_up", look_up_and_record_files):
        JOBS[name](session, data_dir, out_dir, **job_kwargs)
    assert all(
        0 < len(scanned_files & files) <= len(items) <= len(files) / 5
        for files in files_by_table.values()
    )


def test_processed_files_are_not_merged_into_the_panel_again(
    spark, awkward_dir, out_dir
):
    initial_df = maintenance.refresh_panel_from_files(spark, awkward_dir, out_dir)
    n_rows = count_rows_on_disk(out_dir)
    assert_same_rows(
        maintenance.refresh_panel_from_files(spark, awkward_dir, out_dir), initial_df
    )
    assert count_rows_on_disk(out_dir) == n_rows


def test_refresh_reads_older_history_only_for_series_with_too_few_recent_rows(spark):
    daily_df = unpack_series(
        make_series(spark, dense=[1] * 400, ended=[1] * 100, unreported=[1] * 400)
    )
    updates_df = pack_series(
        spark.createDataFrame(
            [("S", item, day(401), 2) for item in ("dense", "ended")], daily_df.schema
        )
    )
    dates = collect_by_item(filter_to_lookback_window(daily_df, updates_df), "date")
    assert dates == {
        "dense": list(map(day, range(345, 401))),
        "ended": list(map(day, range(1, 101))),
    }


def test_refreshed_features_match_full_rebuild(spark, awkward_dir, out_dir):
    assert maintenance.refresh_features(spark, awkward_dir, out_dir).count() > 0
    assert maintenance.refresh_features(spark, awkward_dir, out_dir).count() == 0
    rebuilt_df = compute_lag_features(
        pack_series(maintenance.upsert_daily_sales(spark, awkward_dir))
    )
    assert_same_rows(open_table(spark, out_dir, "sales_features").read(), rebuilt_df)


def test_refreshed_panel_matches_full_rebuild(spark, awkward_dir, out_dir):
    maintenance.refresh_panel_from_files(spark, awkward_dir, out_dir)
    merged_days_sql = """(
        SELECT store_id, item_id, date, coalesce(u.sales, w.sales) AS sales FROM wide_days w FULL JOIN (
            SELECT store_id, item_id, date, arg_max(sales, (file_id, line_no)) AS sales FROM delivered_sales
            WHERE date >= DATE '2013-01-01' AND sales IS NOT NULL GROUP BY ALL
        ) u USING (store_id, item_id, date)
    )"""
    shared_ctes, marker, panel_sql = load_sql_definition(
        preparation.prepare_full_panel
    ).rpartition("WITH filled")
    rebuild_sql = (
        shared_ctes
        + marker
        + panel_sql.replace("wide_days", merged_days_sql).replace(
            "weekly_prices", "merged_prices"
        )
    )
    assert_same_rows(
        open_table(spark, out_dir, "merged_panel").read(),
        run_sql(rebuild_sql, awkward_dir),
    )
