"""Shuffle helpers for high-cardinality keys that are nearly unique per row, such as (file, date).

Map-side aggregation on such keys only adds sorts and spills, and hashing the full key spreads a series across
partitions, which hurts compression. These helpers co-locate each year of a series and size tasks by row count
rather than by bytes.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

ROWS_PER_TASK_CONF = "spark.rateflow.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_500_000
# Smaller tasks are not worth the overhead, even when cores are idle.
MIN_ROWS_PER_TASK = 10_000
NUM_BUCKETS = 1024
# A bucket is skewed if its row count exceeds both the per-task target and this multiple of the mean bucket size.
SKEW_THRESHOLD_BUCKETS = 4

_DIMENSION_TYPES = (BooleanType, IntegralType, StringType, TimestampType)
_VALUE_TYPES = (DateType, FractionalType)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to use all cores and keep the mean rows per task within `ROWS_PER_TASK_CONF`."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(math.ceil(row_count / _get_rows_per_task(spark)), parallelism, 2)


def reduce_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    reducer: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Compute ``reducer(df, key_cols)`` with one compact shuffle shared by all its aggregations and windows.

    ``reducer`` must process each group of the keys it receives independently. Rows are first counted per hash
    bucket. Skewed buckets are reduced separately, so hot keys still benefit from map-side aggregation.
    """
    year_cols, shuffle_keys = _series_year_keys(df, key_cols)
    df = df.withColumns(year_cols)
    keys = [*key_cols, *year_cols]
    bucket = F.pmod(F.xxhash64(*shuffle_keys), F.lit(NUM_BUCKETS))

    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    skewed_buckets = _find_skewed_partitions(df.sparkSession, bucket_sizes)

    non_skewed_df = df.filter(~bucket.isin(skewed_buckets)) if skewed_buckets else df
    result_df = reducer(
        non_skewed_df.repartition(
            estimate_task_count(df.sparkSession, row_count), *shuffle_keys
        ),
        keys,
    )
    if skewed_buckets:
        result_df = result_df.union(
            reducer(df.filter(bucket.isin(skewed_buckets)), keys)
        )
    return result_df.drop(*year_cols)


def repartition_for_write(
    df: DataFrame, key_cols: Sequence[str], partition: Column
) -> tuple[DataFrame, WindowSpec] | None:
    """Shuffle ``df`` once for both a per-key window and a partitioned write, and return it with the window spec.

    ``partition`` must be an integer expression determined by the key. Output partitions are ordered and split into
    equal-sized task ranges, so each task writes to few partitions and a large partition spans several tasks.
    Return None if any hash bucket is too skewed for a window.
    """
    spark, (year_cols, shuffle_keys) = df.sparkSession, _series_year_keys(df, key_cols)
    df = df.withColumns(year_cols | {"_partition": F.coalesce(partition, F.lit(0))})
    series_hash = F.xxhash64(*shuffle_keys)

    bucketed_df = df.select(
        "_partition", F.pmod(series_hash, F.lit(NUM_BUCKETS)).alias("_slot")
    )
    counts = (
        bucketed_df.groupingSets([["_partition"], ["_slot"]], "_partition", "_slot")
        .count()
        .collect()
    )
    if _find_skewed_partitions(
        spark, {bucket: size for _, bucket, size in counts if bucket is not None}
    ):
        return None
    sizes = dict(
        sorted(
            (partition_id, size)
            for partition_id, bucket, size in counts
            if bucket is None
        )
    )
    *offsets, row_count = accumulate(sizes.values(), initial=0)

    def lookup_by_partition(values: Iterable[int]) -> Column:
        return F.map_from_arrays(
            F.lit(list(sizes)).cast("array<bigint>"), F.lit(list(values))
        )[F.col("_partition")]

    num_tasks = estimate_task_count(spark, row_count)
    position = lookup_by_partition(offsets) + F.pmod(
        series_hash, lookup_by_partition(sizes.values())
    )
    df = df.withColumn("_task", (position / row_count * num_tasks).cast("int")).drop(
        *year_cols
    )
    df = shuffle_packed_rows(
        df, lambda packed_df: packed_df.repartitionById(num_tasks, "_task")
    )
    return df, Window.partitionBy("_partition", *key_cols, "_task")


def shuffle_packed_rows(
    df: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``shuffle(df)``, packing rows into arrays to reduce the shuffle size.

    ``shuffle`` must partition only by dimension columns (integer, string, timestamp or boolean). Rows with the same
    dimensions are packed into one row, with their dates and rates in arrays, which compress better. Packing is done
    per Arrow batch, so it needs no sort or spill. If ``df`` has no date column or has unsupported column types, it
    is shuffled without packing.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    dim_cols = [
        name for name, dtype in dtypes.items() if isinstance(dtype, _DIMENSION_TYPES)
    ]
    value_cols = [
        name for name, dtype in dtypes.items() if isinstance(dtype, _VALUE_TYPES)
    ]
    if DateType() not in dtypes.values() or len(dim_cols) + len(value_cols) < len(
        dtypes
    ):
        return shuffle(df)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                dim_cols, use_threads=False
            )
            packed = groups.aggregate([(name, "list") for name in value_cols])
            columns = {name: packed[name] for name in dim_cols} | {
                name: packed[f"{name}_list"] for name in value_cols
            }
            yield from pa.table(columns).to_batches()

    schema = df.select(
        *dim_cols, *[F.array(name).alias(name) for name in value_cols]
    ).schema.toNullable()
    return (
        shuffle(df.mapInArrow(pack, schema))
        .select(*dim_cols, F.inline(F.arrays_zip(*value_cols)))
        .select(*dtypes)
    )


def _series_year_keys(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[dict[str, Column], list[str]]:
    """Return a year expression for each date key, and the column names that identify one year of a series."""
    dtypes = dict(df.dtypes)
    year_cols = {
        f"_year_of_{name}": F.year(name) for name in key_cols if dtypes[name] == "date"
    }
    return year_cols, [
        *[name for name in key_cols if dtypes[name] != "date"],
        *year_cols,
    ]


def _find_skewed_partitions(
    spark: SparkSession, bucket_sizes: Mapping[int, int]
) -> list[int]:
    threshold = max(
        _get_rows_per_task(spark),
        SKEW_THRESHOLD_BUCKETS * sum(bucket_sizes.values()) / NUM_BUCKETS,
    )
    return [bucket for bucket, size in bucket_sizes.items() if size > threshold]


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
