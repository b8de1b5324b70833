"""Register and look up partitioned Parquet tables in the Spark catalog."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from rateflow.storage import folders
from rateflow.storage.scratch import new_scratch_path


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the storage location of table ``name``, or None if it is not in the catalog."""
    if not spark.catalog.tableExists(name):
        return None
    details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    return {row["col_name"]: row["data_type"] for row in details.collect()}["Location"]


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    partitioned_by: Sequence[str],
) -> None:
    """Create the external table ``name`` at ``path`` if it does not exist, then recover its partitions."""
    if not spark.catalog.tableExists(name):
        if namespace := name.rpartition(".")[0]:
            spark.sql(
                "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace}
            )
        folders.make_folder(spark, path)
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schema}) USING parquet "
            f"PARTITIONED BY ({', '.join(partitioned_by)}) LOCATION :path",
            {"name": name, "path": folders.qualify_path(spark, path)},
        )
    spark.catalog.recoverPartitions(name)


@contextmanager
def scratch_namespace(spark: SparkSession) -> Iterator[str]:
    """Create a temporary namespace and drop it from the catalog, along with its tables, on exit."""
    sql_params = {
        "name": f"rateflow_{uuid4().hex}",
        "path": new_scratch_path(spark, "namespace"),
    }
    spark.sql("CREATE NAMESPACE IDENTIFIER(:name) LOCATION :path", sql_params)
    try:
        yield sql_params["name"]
    finally:
        spark.sql("DROP NAMESPACE IDENTIFIER(:name) CASCADE", sql_params)
