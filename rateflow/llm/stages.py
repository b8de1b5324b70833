"""Run checkpointed pipeline stages over a corpus, so that a failed job resumes after its last completed stage."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.storage import folders
from rateflow.storage.parquet import write_parquet

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Apply ``stages`` in order to ``docs``, which must be read directly from files, and return results by stage name.

    Each result is written atomically to ``<output_dir>/<name>`` and read back as the next stage's input. Stages whose
    output already exists are skipped. Raises ValueError if the directory belongs to other input files or stages.
    """
    spark = docs.sparkSession
    names = [name for name, _ in stages]
    if len(set(names)) < len(names):
        raise ValueError("Each stage needs a name of its own")
    _validate_or_create_run_marker(
        spark, output_dir, f"{','.join(names)} over {_files_digest(docs)}"
    )

    results = {}
    for name, stage in stages:
        target_path = f"{output_dir}/{name}"
        if not folders.exists(spark, target_path):
            temp_path = f"{output_dir}/_{name}-{uuid4().hex}"
            write_parquet(stage(spark, docs, data_dir), temp_path)
            folders.rename(spark, temp_path, target_path)
        results[name] = docs = spark.read.parquet(target_path)
    return results


def _files_digest(docs: DataFrame) -> str:
    """Hash the source file metadata of ``docs`` to detect added, removed or rewritten files. Reads no data columns."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    (digest,) = (
        docs.select(file_hash.alias("file")).distinct().agg(F.bit_xor("file")).first()
    )
    return f"{(digest or 0) % 2**64:016x}"


def _validate_or_create_run_marker(
    spark: SparkSession, output_dir: str, run_signature: str
) -> None:
    marker_path = f"{output_dir}/_run.txt"
    if folders.exists(spark, marker_path):
        if folders.read_text(spark, marker_path) != run_signature:
            raise ValueError(
                f"{output_dir} holds the results of other documents or stages; choose a new folder"
            )
    elif folders.list_names(spark, output_dir, r"[^_.].*"):
        raise ValueError(
            f"{output_dir} already holds other data, which is not taken over"
        )
    else:
        folders.publish_text(spark, marker_path, run_signature)
