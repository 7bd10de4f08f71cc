"""Data skipping for looking up a few series in a large table without a full scan.

A table sorted by series stores each file's min and max series key in ``_key_ranges.json``, so a lookup
opens only the files that may contain a match. Within those files, Parquet skips pages by min/max statistics,
and row groups by the ``item_id`` dictionary or, when there are too many items for one, by a Bloom filter.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.frames import MAX_BROADCAST_ROWS, semi_join_keys
from shelfcast.operators.series import SERIES_KEY
from shelfcast.sources.files import read_text, write_text
from shelfcast.sources.results import resolve_completed_folder
from shelfcast.sources.staging import staged

BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#item_id": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}
_KEY_RANGES_FILE = "_key_ranges.json"
# A longer IN list costs more in query planning than it saves in the scan.
_MAX_PUSHDOWN_IDS = 1000


def write_key_ranges(spark: SparkSession, folders: Sequence[str]) -> None:
    """Write the min and max series key of each file in the sibling ``folders``, using one scan of the key columns."""
    keys_df = spark.read.schema(
        ", ".join(f"{name} STRING" for name in SERIES_KEY)
    ).parquet(*folders)
    file_keys_df = keys_df.select(
        F.col("_metadata.file_path").alias("file"), *SERIES_KEY
    ).distinct()
    key_ranges = {basename(folder): {} for folder in folders}
    for file_path, *key_range in (
        file_keys_df.groupBy("file")
        .agg(F.min(F.array(*SERIES_KEY)), F.max(F.array(*SERIES_KEY)))
        .collect()
    ):
        *_, folder, file_name = file_path.split("/")
        key_ranges[folder][file_name] = key_range
    for folder in folders:
        write_text(
            spark,
            f"{folder}/{_KEY_RANGES_FILE}",
            json.dumps(key_ranges[basename(folder)]),
        )


def write_indexed(rows: DataFrame, path: str) -> DataFrame:
    """Write a table like ``write_table``, adding key ranges and Bloom filters for ``look_up``.

    The less the files' key ranges overlap, the fewer files a lookup opens.
    """
    with staged(rows.sparkSession, path) as staging_dir:
        rows.write.options(**BLOOM_FILTER_OPTIONS).parquet(staging_dir)
        write_key_ranges(rows.sparkSession, [staging_dir])
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def collect_lookup_keys(
    requests_df: DataFrame, *extra_columns: Column
) -> list[Row] | None:
    """Collect the sorted, distinct series keys, or return ``None`` if there are so many that a scan is cheaper."""
    keys = (
        requests_df.dropna(subset=SERIES_KEY)
        .select(*SERIES_KEY, *extra_columns)
        .distinct()
        .take(MAX_BROADCAST_ROWS + 1)
    )
    return sorted(keys) if len(keys) <= MAX_BROADCAST_ROWS else None


def prune_files(spark: SparkSession, folder: str, series: Sequence[Row]) -> list[str]:
    """Return the files whose key range covers any of the sorted ``series``, or the whole folder if it has no index."""
    if not (ranges_json := read_text(spark, f"{folder}/{_KEY_RANGES_FILE}")):
        return [folder]

    def has_key_in_range(min_key: list[str], max_key: list[str]) -> bool:
        index = bisect_left(series, tuple(min_key))
        return index < len(series) and series[index][:2] <= tuple(max_key)

    return [
        f"{folder}/{name}"
        for name, key_range in json.loads(ranges_json).items()
        if has_key_in_range(*key_range)
    ]


def apply_id_filters(rows: DataFrame, series: Sequence[Row]) -> DataFrame:
    """Filter on the store and item IDs in ``series``, using predicates that push down to the Parquet reader."""
    for column in SERIES_KEY:
        if len(ids := {key[column] for key in series}) <= _MAX_PUSHDOWN_IDS:
            rows = rows.filter(F.col(column).isin(sorted(ids)))
    return rows


def lookup_series_rows(table_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the rows of the series in ``requests_df``. IDs must match exactly, and nulls never match."""
    return semi_join_keys(table_df, requests_df.select(*SERIES_KEY)).select(
        table_df.columns
    )


def read_files(
    table_df: DataFrame, files: Sequence[str], series: Sequence[Row]
) -> DataFrame:
    """Read a subset of a table's files, pushing down ID filters for ``series``."""
    reader = table_df.sparkSession.read.schema(table_df.schema)
    return (
        apply_id_filters(reader.parquet(*files), series) if files else table_df.limit(0)
    )


def look_up(path: str, requests_df: DataFrame) -> DataFrame:
    """Apply ``lookup_series_rows`` to a saved table, pruning files by key range."""
    spark = requests_df.sparkSession
    folder = resolve_completed_folder(spark, path)
    table_df = spark.read.parquet(folder)
    if (keys := collect_lookup_keys(requests_df)) is not None:
        table_df = read_files(table_df, prune_files(spark, folder, keys), keys)
    return lookup_series_rows(table_df, requests_df)
