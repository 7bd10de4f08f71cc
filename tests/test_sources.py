"""Test raw file readers, result writers, stored table upserts and the shared workspace."""

from pathlib import Path
from unittest.mock import DEFAULT, Mock, patch

import pytest
from pyspark.sql import functions as F

from shelfcast.sources import raw_csv, staging, stored_table
from shelfcast.sources.files import write_text
from shelfcast.sources.results import read_result, write_csv, write_table
from shelfcast.sources.stored_table import MAX_LAYERS, StoredTable
from shelfcast.sources.tables import read_table
from shelfcast.workspace import new_scratch_path, get_shared_root
from tests.comparison import assert_same_rows, read_csv_folder


def test_calendar_survives_a_csv_round_trip(spark, awkward_dir, out_dir):
    edge_cases = F.lit(["", ' "a", b ', "two\nlines", "back\\slash", None])
    calendar = read_table(spark, awkward_dir, "retail_calendar").withColumn(
        "event_name_2", F.get(edge_cases, "wday")
    )
    calendar = calendar.withColumn("event_type_2", F.get(edge_cases, F.col("wday") - 1))
    write_csv(calendar, out_dir)
    assert_same_rows(raw_csv.read_calendar(spark, out_dir), calendar)


def test_raw_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "d_2,id,Store_ID,d_1,item_id,dept_id\n,x,CA_1,-4,007,\n"
    )
    sales = raw_csv.read_sales(spark, str(tmp_path / "sales.csv"))
    assert sales.first().asDict() == {
        "d_2": None,
        "store_id": "CA_1",
        "d_1": -4,
        "item_id": "007",
        "dept_id": None,
    }


def test_raw_readers_raise_on_missing_columns_or_malformed_values(spark, tmp_path):
    # This file is deliberately malformed.
    (tmp_path / "prices.csv").write_text(
        "store_id,item_id,wm_yr_wk,sell_price\nCA_1,A,1,cheap\n"
    )
    with pytest.raises(ValueError, match="dept_id"):
        raw_csv.read_sales(spark, str(tmp_path / "prices.csv"))
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        raw_csv.read_prices(spark, str(tmp_path / "prices.csv")).collect()


def test_reports_are_rounded_half_to_even(spark, out_dir):
    write_csv(
        spark.createDataFrame([(0.0625, 0.1875)], "a DOUBLE, b DOUBLE"),
        out_dir,
        decimals=3,
    )
    assert read_csv_folder(out_dir) == [{"a": "0.062", "b": "0.188"}]


def inject_failure(df):
    return df.filter(F.assert_true(F.col("key") < 0, "stopped").isNull())


def test_incomplete_result_is_unreadable_until_rewritten(spark, out_dir):
    df = spark.range(3).toDF("key")
    with pytest.raises(Exception, match="stopped"):
        inject_failure(df).write.parquet(out_dir)
    with pytest.raises(Exception, match="stopped"):
        write_table(inject_failure(df), out_dir)
    with pytest.raises(FileNotFoundError):
        read_result(spark, out_dir)
    write_table(df, out_dir)
    assert read_result(spark, out_dir).count() == 3


def test_failed_write_preserves_existing_table_and_report(spark, out_dir):
    df = spark.range(3).toDF("key")
    for write, name in ((write_table, "table"), (write_csv, "report")):
        write(df, f"{out_dir}/{name}")
        with pytest.raises(Exception, match="stopped"):
            write(inject_failure(df), f"{out_dir}/{name}")
    assert (
        read_result(spark, f"{out_dir}/table").count()
        == len(read_csv_folder(f"{out_dir}/report"))
        == 3
    )


@pytest.mark.parametrize(("n_moves", "in_force"), [(0, 3), (1, 3), (2, 5)])
def test_failure_between_renames_leaves_a_complete_table(
    spark, out_dir, n_moves, in_force
):
    write_table(spark.range(3), out_dir)
    failing_move = Mock(
        wraps=staging.move, side_effect=[*[DEFAULT] * n_moves, OSError("stopped")]
    )
    with patch.object(staging, "move", failing_move), pytest.raises(
        OSError, match="stopped"
    ):
        write_table(spark.range(5), out_dir)
    assert read_result(spark, out_dir).count() == in_force
    assert (
        write_table(spark.range(7), out_dir).count()
        == read_result(spark, out_dir).count()
        == 7
    )
    assert sorted(
        spark.read.parquet(folder).count()
        for folder in staging.list_stale_folders(spark, out_dir)
    ) == [3, 5]


def test_write_table_can_overwrite_its_own_source(spark, out_dir):
    assert (
        write_table(
            write_table(spark.range(5), out_dir).filter("id > 1"), out_dir
        ).count()
        == 3
    )


@pytest.fixture
def table(spark, out_dir):
    table = StoredTable(
        spark, out_dir, "key BIGINT, value STRING", ["key"], "key div 10"
    )
    table.seed(spark.createDataFrame([(1, "a"), (2, "b"), (11, "c")], table.schema))
    return table


def test_upsert_writes_only_incoming_keys(spark, table):
    before_df = table.read()
    written_df = table.upsert(
        spark.createDataFrame([(2, "B"), (25, "d")], table.schema)
    )
    assert dict(table.read().collect()) == {1: "a", 2: "B", 11: "c", 25: "d"}
    assert dict(before_df.collect()) == {1: "a", 2: "b", 11: "c"}
    assert dict(written_df.collect()) == {2: "B", 25: "d"}
    assert set(table.read().inputFiles()) == {
        *before_df.inputFiles(),
        *written_df.inputFiles(),
    }


def test_partition_is_compacted_when_deltas_exceed_base_size(spark, table):
    table.upsert(
        spark.range(2, 10).selectExpr("id AS key", "sha2(string(id), 512) AS value")
    )
    assert sorted(row.key for row in table.read().collect()) == [*range(1, 10), 11]
    assert len(table.read().inputFiles()) == 2
    assert [Path(folder).name[:9] for folder in table.superseded_folders()] == [
        "part=0",
        "version-2",
    ]


def test_file_listings_and_reads_stay_bounded_across_batches(spark, out_dir):
    table = StoredTable(
        spark, out_dir, "key BIGINT, value BIGINT", ["key"], "key div 100000"
    )
    base_files = table.upsert(
        spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value")
    ).inputFiles()
    # Simulate 200 earlier versions with empty folders.
    for version in range(200):
        Path(out_dir, f"version-0-{version}", "part=0").mkdir(parents=True)
    for batch in range(2 * MAX_LAYERS):
        with patch.object(
            stored_table, "list_names", wraps=stored_table.list_names
        ) as list_names_spy:
            table.upsert(spark.sql(f"SELECT {batch % 3}L AS key, {batch}L AS value"))
        assert list_names_spy.call_count <= 2 and out_dir not in [
            call.args[1] for call in list_names_spy.call_args_list
        ]
    df = table.read()
    assert set(base_files) < set(df.inputFiles()) and len(df.inputFiles()) <= MAX_LAYERS
    assert df.count() == 20_000 and dict(df.filter("key < 3").collect()) == {
        0: 15,
        1: 13,
        2: 14,
    }


def test_reseeding_is_a_noop(spark, table):
    table.seed(spark.createDataFrame([(1, "other")], table.schema))
    assert dict(table.read().collect())[1] == "a"


def test_partially_written_version_is_never_read(spark, table):
    def write_half_then_fail(session, path, text):
        write_text(session, path, text[: len(text) // 2])
        raise OSError("stopped")

    with patch.object(stored_table, "write_text", write_half_then_fail), pytest.raises(
        OSError
    ):
        table.upsert(spark.createDataFrame([(4, "lost")], table.schema))
    assert table.read().count() == 3
    (orphaned_folder,) = table.superseded_folders()
    table.add(spark.createDataFrame([(1, "a"), (3, "new"), (3, "new")], table.schema))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b"), (3, "new"), (11, "c")]
    assert orphaned_folder in table.superseded_folders()


def test_scratch_paths_are_under_the_checkpoint_dir(spark):
    assert new_scratch_path(spark, "scratch").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_a_local_folder(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session)
