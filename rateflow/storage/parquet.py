"""Read and write Parquet data with an explicit schema."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.types import StructType

from rateflow.session import temporary_settings, get_unset_settings

# Files are only splittable at row group boundaries, and the size limit alone would allow 40 million rows per group.
WRITE_OPTIONS = {"parquet.block.row.count.limit": "100000"}
_WRITE_SETTINGS = {
    # Unlike Spark's default, this encoding has statistics, so a filter on ingestion time can skip old data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let tasks that write only a few partitions use concurrent writers instead of sorting their rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # At three bytes per row, Spark's default splits hold more rows than a task can sort or shuffle without spilling.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "128k",
}
_COMPACT_WRITE_SETTINGS = {
    # A month's rows contain many similar file names, which Spark's default codec compresses poorly.
    "spark.sql.parquet.compression.codec": "zstd",
    # The row limit already keeps batches of these narrow rows small. Per-row size checks double the bundling time.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}
# Above 32 paths Spark launches a listing job, which is slower than listing 20 years of months on the driver.
_READ_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "240"}


def parquet_write_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply this package's write settings without overriding any set by the caller."""
    return temporary_settings(spark, get_unset_settings(spark, _WRITE_SETTINGS))


def compact_write_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable stronger compression and faster bundling for table writes, unless already configured."""
    return temporary_settings(spark, get_unset_settings(spark, _COMPACT_WRITE_SETTINGS))


@contextmanager
def measured_writer(
    df: DataFrame, aggregates: Sequence[Column]
) -> Iterator[tuple[DataFrameWriter, list]]:
    """Yield a writer for ``df`` and a list that is filled on exit with the ``aggregates`` observed during the write."""
    names = [f"measure_{index}" for index in range(len(aggregates))]
    metrics = []
    observation = Observation()
    if aggregates:
        df = df.observe(
            observation,
            *[aggregate.alias(name) for name, aggregate in zip(names, aggregates)],
        )
    with parquet_write_settings(df.sparkSession):
        yield df.write.options(**WRITE_OPTIONS), metrics
    metrics.extend(observation.get[name] for name in names)


def write_parquet(
    df: DataFrame,
    path: str,
    aggregates: Sequence[Column] = (),
    partition_by: Sequence[str] = (),
) -> list:
    """Write ``df`` to ``path``, which must not exist, and return the ``aggregates`` observed during the write."""
    with measured_writer(df, aggregates) as (writer, metrics):
        writer.partitionBy(*partition_by).parquet(path)
    return metrics


def read_parquet(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Recursively read all files under ``paths``, or return an empty DataFrame if no paths are given."""
    if not paths:
        return no_rows(spark, schema)
    with temporary_settings(spark, get_unset_settings(spark, _READ_SETTINGS)):
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        [f"CAST({name} AS {data_type})" for name, data_type in _column_types(schema)]
    )


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _column_types(schema)
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def _column_types(schema: str) -> list[tuple[str, str]]:
    return [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]
