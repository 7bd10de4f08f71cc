"""Tests for bucketed and indexed tables: shuffle elimination, file pruning and no data loss on failed writes."""

import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import JOBS
from shelfcast.operators.quality import count_nulls, summarize_quality, write_and_check
from shelfcast.operators.series import SERIES_KEY
from shelfcast.plans.inputs import InputTables
from shelfcast.plans.preparation import prepare_full_panel
from shelfcast.plans.publishing import panel_lookup, publish_series_tables
from shelfcast.sources import skipping
from shelfcast.sources.bucketed import SeriesTables, compute_num_buckets
from shelfcast.sources.results import write_table
from shelfcast.sources.tables import read_table
from tests.comparison import assert_same_rows, read_csv_folder

REQUESTS = [
    ("CA_1", "É_1"),
    ("CA_1", "É_1"),
    ("TX_1", "A_9"),
    ("ca_1", "A_9"),
    ("CA_1", None),
    ("ZZ", "last"),
]


@pytest.fixture(scope="module")
def published_dir(spark, awkward_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("published") / "the store's tables"
    publish_series_tables(spark, awkward_dir, str(out_dir), n_buckets=16)
    return f"{out_dir}/series_tables"


@pytest.fixture
def requests(spark):
    return spark.createDataFrame(REQUESTS, "store_id STRING, item_id STRING").coalesce(
        1
    )


def get_shuffle_exchanges(df, capsys):
    df.explain()
    return re.findall(r"- Exchange .*", capsys.readouterr().out)


@pytest.mark.parametrize("name", ["daily_sales", "sell_prices"])
def test_registered_tables_contain_all_distinct_source_rows(
    spark, awkward_dir, published_dir, name
):
    session = spark.newSession()
    SeriesTables.find(session, published_dir).register()
    assert_same_rows(
        session.sql(f"SELECT * FROM published_{name}"),
        read_table(spark, awkward_dir, name).distinct(),
    )


@pytest.mark.parametrize(
    "name",
    ["daily_prices", "lag_rolling_features", "training_table", "forecast_readiness"],
)
def test_jobs_on_bucketed_tables_return_same_rows_without_shuffle(
    spark, awkward_dir, published_dir, capsys, name
):
    bucketed_df = JOBS[name](spark, published_dir)
    unbucketed_df = JOBS[name](spark, awkward_dir)
    assert get_shuffle_exchanges(unbucketed_df, capsys) and not get_shuffle_exchanges(
        bucketed_df, capsys
    )
    assert_same_rows(bucketed_df, unbucketed_df)


def test_publish_is_atomic_and_idempotent(spark, awkward_dir, out_dir, capsys):
    tables_dir = f"{out_dir}/series_tables"
    inputs = InputTables(spark, awkward_dir)
    summary_df = publish_series_tables(spark, awkward_dir, out_dir)
    assert not get_shuffle_exchanges(summary_df, capsys)
    initial_summary = summary_df.toArrow()
    failing_df = inputs.prices.filter(
        F.assert_true(F.col("wm_yr_wk") < 201310, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        tables = {
            "daily_sales": (inputs.sales.limit(1), "date"),
            "sell_prices": (failing_df, "wm_yr_wk"),
        }
        SeriesTables.publish(tables_dir, tables, 4, awkward_dir)
    for name, count_col in (("daily_sales", "n_days"), ("sell_prices", "n_weeks")):
        n_rows = initial_summary[count_col].to_numpy().sum()
        assert (
            read_table(spark, tables_dir, name).count()
            == spark.table(f"published_{name}").count()
            == n_rows
        )
    assert_same_rows(
        publish_series_tables(spark, tables_dir, out_dir, n_buckets=3), initial_summary
    )


def test_lookup_reads_only_buckets_of_requested_series(spark, published_dir, requests):
    tables = SeriesTables.find(spark, published_dir)
    result_df = tables.look_up("daily_sales", requests)
    full_df = tables.table("daily_sales")
    assert (
        len(result_df.inputFiles()) <= 4 < len(full_df.inputFiles()) / 2
        and result_df.count() == 2 * 489
    )
    assert_same_rows(result_df, full_df.join(requests, SERIES_KEY, "left_semi"))


def test_bucket_count_scales_with_table_size():
    assert [compute_num_buckets(size) for size in (0, 10**9, 10**12, 10**15)] == [
        8,
        16,
        16_384,
        65_536,
    ]


def test_indexed_panel_lookup_prunes_files_and_matches_full_scan(
    spark, awkward_dir, out_dir, requests, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 100)
    panel_df = prepare_full_panel(session, awkward_dir, out_dir, indexed=True)
    paths = {"panel_path": f"{out_dir}/panel", "requests_path": f"{out_dir}/requests"}
    write_table(requests, paths["requests_path"])
    result_df = panel_lookup(spark, awkward_dir, out_dir, **paths)
    expected_df = panel_df.join(requests, SERIES_KEY, "left_semi")
    assert (
        len(result_df.inputFiles()) <= 6 < len(panel_df.inputFiles()) / 5
        and result_df.count() == 2 * 179
    )
    assert_same_rows(result_df, expected_df.select(panel_df.columns))
    assert len(read_csv_folder(f"{out_dir}/reports/unmatched_requests")) == 3

    assert skipping.look_up(paths["panel_path"], requests.limit(0)).inputFiles() == []
    monkeypatch.setattr(skipping, "MAX_BROADCAST_ROWS", 1)
    assert_same_rows(skipping.look_up(paths["panel_path"], requests), result_df)


def test_bloom_filter_is_written_when_item_ids_exceed_dictionary_size(spark, out_dir):
    items_df = spark.range(30_000, numPartitions=1).selectExpr(
        "'S' AS store_id", "sha2(string(id), 256) AS item_id"
    )
    skipping.write_indexed(items_df, out_dir)
    (parquet_file,) = Path(out_dir).glob("*.parquet")
    probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{parquet_file}', 'item_id', 'absent')"
    assert duckdb.sql(probe_sql).fetchall() == [(True,)]


@pytest.mark.parametrize("condition", ["true", "sales < -1000", "false"])
def test_observed_write_metrics_match_scan_and_only_keys_are_read_back(
    spark, awkward_dir, out_dir, condition
):
    df = (
        InputTables(spark, awkward_dir)
        .sales.filter(condition)
        .withColumn("note", F.expr("nullif(store_id, 'CA_1')"))
    )

    def write_and_fail_on_value_read(observed_df):
        failing_cols = dict.fromkeys(
            ("sales", "note"), F.raise_error(F.lit("read back")).cast("bigint")
        )
        return write_table(observed_df, out_dir).withColumns(failing_cols)

    _, null_counts_df, checks = write_and_check(
        df.repartitionByRange(3, "date"), write_and_fail_on_value_read
    )
    assert_same_rows(null_counts_df, count_nulls(df))
    assert_same_rows(checks.summary(), summarize_quality(df))


def test_bucket_count_scales_with_row_count_regardless_of_compression(
    spark, awkward_dir, out_dir, monkeypatch
):
    monkeypatch.setattr("shelfcast.sources.bucketed._BUCKET_BYTES", 40_000)
    publish_series_tables(spark, awkward_dir, out_dir)
    n_buckets = SeriesTables.find(spark, f"{out_dir}/series_tables").n_buckets
    assert (
        n_buckets > 8
        and read_table(spark, awkward_dir, "daily_sales").count() / n_buckets <= 1000
    )
