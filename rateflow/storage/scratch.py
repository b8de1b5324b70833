"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from rateflow.storage import folders
from rateflow.storage.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``. What is written there lasts until the application ends."""
    return f"{_application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back.

    This truncates the lineage, lets several consumers share one computation and gives the planner an accurate size.
    """
    return materialize_with_metrics(df)[0]


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Materialize ``df`` and return it, followed by the values of ``aggregates`` observed during the write."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    metrics = write_parquet(df, path, aggregates)
    return spark.read.schema(df.schema).parquet(path), *metrics


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def _application_folder(spark: SparkSession) -> str:
    folder = (
        f"{folders.qualify_path(spark, _shared_root(spark))}/{_application_label()}"
    )
    if not folders.exists(spark, folder):
        folders.make_temporary_folder(spark, folder)
    return folder


@cache
def _application_label() -> str:
    return f"rateflow-{uuid4().hex}"
