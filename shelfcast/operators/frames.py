"""Generic DataFrame transformations that tolerate skewed keys."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfcast.workspace import checkpointed

MAX_BROADCAST_ROWS = 200_000
# ``monotonically_increasing_id`` stores the row number in this many low bits, and the partition ID above them.
ROW_BITS = 33


def _has_at_most_n_rows(rows: DataFrame, n: int) -> bool:
    return rows.select().offset(n).isEmpty()


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow lookup table if it has at most ``max_rows`` rows.

    Larger tables use a sort-merge join, so that adaptive query execution can split skewed partitions.
    """
    return (
        F.broadcast(lookup)
        if _has_at_most_n_rows(lookup, max_rows)
        else lookup.hint("merge")
    )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter rows with a bounded-size broadcast Bloom filter of ``keys``. False positives may remain."""
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {MAX_BROADCAST_ROWS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    cast_keys = keys.select(
        [F.col(name).try_cast(rows.schema[name].dataType) for name in keys.columns]
    )
    bloom_filter = cast_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Semi join a table with many rows per key. If ``keys`` is too large to broadcast, a Bloom filter reduces the shuffle."""
    keys = keys.distinct()
    if _has_at_most_n_rows(keys, max_rows):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    return apply_bloom_filter(rows, keys).join(
        keys.hint("shuffle_hash"), keys.columns, "left_semi"
    )


def cross_join_values(rows: DataFrame, **values: Sequence) -> DataFrame:
    """Repeat every row for each combination of the given constants, adding one column per keyword."""
    for name, choices in values.items():
        rows = rows.withColumn(name, F.explode(F.lit(list(choices))))
    return rows


def create_parameter_grid(spark: SparkSession, **values: Sequence) -> DataFrame:
    """Create a DataFrame with one row for each combination of the given constants."""
    return cross_join_values(spark.range(1, numPartitions=1), **values).drop("id")


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from JSON-serializable rows. Unlike ``createDataFrame``, it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return create_parameter_grid(spark).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(struct_type)))
    )


def pad_missing_groups(rows: DataFrame, **values: Sequence) -> DataFrame:
    """Add a row of nulls for each expected group, so that aggregations include empty groups."""
    return rows.unionByName(
        create_parameter_grid(rows.sparkSession, **values), allowMissingColumns=True
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``precedence``. Nulls rank lowest.

    Uses an aggregate instead of a ranking window, so skewed keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in (*key, *precedence)]
    latest = rows.groupBy(*key).agg(
        F.max(F.struct(*precedence, *value_columns)).alias("latest")
    )
    return latest.select(*key, "latest.*").select(*rows.columns)


def number_distinct(rows: DataFrame, column: str, number: str) -> DataFrame:
    """Assign a zero-based index to the distinct non-null values of ``column`` in ascending order.

    Each range partition is indexed independently, then offset by the row count of the preceding partitions.
    The checkpoint fixes the sampled range boundaries, so that a retried task sees the same partitions.
    """
    distinct_values = rows.select(column).dropna().distinct().repartitionByRange(column)
    partitioned = checkpointed(
        distinct_values.withColumn("range", F.spark_partition_id())
    )
    partition_sizes = dict(partitioned.groupBy("range").count().collect())
    offsets = [0]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    local_index = F.row_number().over(Window.partitionBy("range").orderBy(column)) - 1
    return partitioned.select(
        column, (F.get(F.lit(offsets), "range") + local_index).alias(number)
    )


def long_array(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` literal in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def get_partition_sizes(rows: DataFrame, id_column: str) -> list[int]:
    """Return each partition's row count at the time ``monotonically_increasing_id`` generated ``id_column``."""
    partition_sizes = dict(
        rows.groupBy(F.shiftright(id_column, ROW_BITS)).count().collect()
    )
    return [
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0) + 1)
    ]


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], number: str
) -> DataFrame:
    """Add a zero-based row number by ``order_by`` (ascending, nulls first), using one task per range partition.

    ``rows`` is evaluated twice, because Spark samples it to find the range boundaries.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = checkpointed(
        sorted_df.withColumn(number, F.monotonically_increasing_id())
    )
    offsets = long_array([0, *accumulate(get_partition_sizes(with_ids, number))])
    offset = F.get(offsets, F.shiftright(number, ROW_BITS).cast("int"))
    return with_ids.withColumn(number, offset + F.col(number) % (1 << ROW_BITS))
