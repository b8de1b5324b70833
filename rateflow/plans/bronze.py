"""Bronze: append newly landed files to the raw log."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.quality.gates import require_rows
from rateflow.schemas import FILE_KEY
from rateflow.sources.lakehouse import Lakehouse
from rateflow.streaming.ingest import resume_ingest

logger = logging.getLogger(__name__)


def ingest_bronze(lake: Lakehouse) -> int:
    """Ingest all pending files and return the raw log's row count. Fails if the log is empty afterwards."""
    resume_ingest(lake.landing, lake.bronze, lake.progress("bronze"))
    return verify_bronze(lake.bronze.read())


def verify_bronze(bronze: DataFrame) -> int:
    """Fail if the raw log is empty; otherwise log and return its row count."""
    require_rows(bronze, "bronze")
    row_count = bronze.count()
    logger.info("Bronze holds %d rows", row_count)
    return row_count


def compare_logs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two raw logs and return the old, new, added and removed row counts per file, including duplicates."""
    columns = (*FILE_KEY, "raw_date", "raw_value")
    both = old.select(*columns, F.lit(False).alias("is_new")).unionByName(
        new.select(*columns, F.lit(True).alias("is_new"))
    )
    counts = both.groupBy(*columns).agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    count_diff = F.col("new") - F.col("old")
    return counts.groupBy(*FILE_KEY).agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("rows_removed"),
    )
