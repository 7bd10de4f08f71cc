"""Input tables bucketed by series key, so that downstream jobs can group and join them without a shuffle.

All tables in a folder share the same bucket count and are replaced together. Their metadata is stored in
``_layout.json``, which lets any session register them in its own catalog without a metastore.
"""

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.series import SERIES_KEY
from shelfcast.sources.files import list_names, qualify_path, read_text, write_text
from shelfcast.sources.skipping import (
    BLOOM_FILTER_OPTIONS,
    collect_lookup_keys,
    read_files,
    lookup_series_rows,
)
from shelfcast.sources.staging import resolve_current_folder, staged
from shelfcast.workspace import run_in_parallel

VIEW_PREFIX = "published_"
_LAYOUT_FILE = "_layout.json"
_BUCKET_BYTES = 64 << 20
_BYTES_PER_FIELD = 8
_MIN_BUCKETS, _MAX_BUCKETS = 8, 65_536
# Spark appends the bucket ID to the name of each bucket file.
_BUCKET_FILE_PATTERN = re.compile(r"part-.*_(\d+)\.c\d+\..*")


def compute_num_buckets(n_bytes: int) -> int:
    """Return a power-of-two bucket count that keeps each bucket small enough for one task to sort."""
    return min(
        max(1 << (n_bytes // _BUCKET_BYTES).bit_length(), _MIN_BUCKETS), _MAX_BUCKETS
    )


def estimate_shuffle_bytes(rows: DataFrame) -> int:
    """Estimate a table's shuffle size. File size is a poor proxy, since a row may compress to 1-2 bytes."""
    return rows.count() * len(rows.columns) * _BYTES_PER_FIELD


def _write_buckets(
    rows: DataFrame, time_column: str, n_buckets: int, path: str
) -> None:
    """Write one sorted file per bucket. Bucketing requires ``saveAsTable``, so a temporary catalog entry is used."""
    spark = rows.sparkSession
    temp_table_name = f"draft_{uuid.uuid4().hex}"
    writer = (
        rows.repartition(n_buckets, *SERIES_KEY)
        .write.bucketBy(n_buckets, *SERIES_KEY)
        .sortBy(*SERIES_KEY, time_column)
    )
    writer.saveAsTable(
        temp_table_name,
        "parquet",
        path=qualify_path(spark, path),
        **BLOOM_FILTER_OPTIONS,
    )
    spark.sql(f"DROP TABLE {temp_table_name}")


@dataclass(frozen=True)
class SeriesTables:
    """A published folder of bucketed tables.

    ``tables`` maps each table name to its schema and time column. All other tables remain in ``source_dir``.
    """

    spark: SparkSession
    folder: str
    version: str
    n_buckets: int
    tables: Mapping[str, list[str]]
    source_dir: str

    @classmethod
    def publish(
        cls,
        folder: str,
        tables: Mapping[str, tuple[DataFrame, str]],
        n_buckets: int,
        source_dir: str,
    ) -> "SeriesTables":
        """Write each table, sorted by series key and time column. A failure leaves the previous tables intact."""
        spark = next(iter(tables.values()))[0].sparkSession
        layout = {
            "version": uuid.uuid4().hex,
            "n_buckets": n_buckets,
            "tables": {
                name: [df.schema.toNullable().toDDL(), time_column]
                for name, (df, time_column) in tables.items()
            },
            "source_dir": qualify_path(spark, source_dir),
        }
        with staged(spark, folder) as staging_dir:
            write_tasks = [
                partial(
                    _write_buckets,
                    *tables[name],
                    n_buckets,
                    f"{staging_dir}/{name}.parquet",
                )
                for name in tables
            ]
            run_in_parallel(spark, write_tasks)
            write_text(spark, f"{staging_dir}/{_LAYOUT_FILE}", json.dumps(layout))
        return cls(spark, folder, **layout)

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> "SeriesTables | None":
        """Return the tables published to ``folder``, or ``None`` if it has no layout file."""
        folder = resolve_current_folder(spark, folder)
        layout_json = read_text(spark, f"{folder}/{_LAYOUT_FILE}")
        return cls(spark, folder, **json.loads(layout_json)) if layout_json else None

    def table(self, name: str) -> DataFrame:
        """Return a table, registering it with its bucket spec in the session catalog if needed."""
        schema, time_column = self.tables[name]
        location = qualify_path(self.spark, self._path(name))
        registered_name = (
            f"{name}_{sha256(f'{self.version} {location}'.encode()).hexdigest()[:16]}"
        )
        key_columns = ", ".join(SERIES_KEY)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {registered_name} ({schema}) USING parquet CLUSTERED BY ({key_columns}) "
            f"SORTED BY ({key_columns}, {time_column}) INTO {self.n_buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        return self.spark.table(registered_name)

    def register(self) -> None:
        """Register each table as a temporary view named ``published_<name>``."""
        for name in self.tables:
            self.table(name).createOrReplaceTempView(VIEW_PREFIX + name)

    def look_up(self, name: str, requests_df: DataFrame) -> DataFrame:
        """Return the rows of the series in ``requests_df``, reading only the matching buckets.

        Buckets are pruned manually because Spark only prunes single-column bucket keys.
        """
        table_df = self.table(name)
        if (
            keys := collect_lookup_keys(
                requests_df, F.pmod(F.hash(*SERIES_KEY), self.n_buckets).alias("bucket")
            )
        ) is not None:
            bucket_ids = {key.bucket for key in keys}
            matches = map(
                _BUCKET_FILE_PATTERN.fullmatch, list_names(self.spark, self._path(name))
            )
            files = [
                f"{self._path(name)}/{match[0]}"
                for match in matches
                if match and int(match[1]) in bucket_ids
            ]
            table_df = read_files(table_df, files, keys)
        return lookup_series_rows(table_df, requests_df)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
