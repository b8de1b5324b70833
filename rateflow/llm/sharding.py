"""Sharding that preserves the corpus's source distribution, using proportional stratified interleaving.

Each source's rows are randomly ordered and given evenly spaced positions between 0 and 1. Once sorted by position,
every contiguous range contains each source in proportion, so the shards are simply equal-sized ranges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateflow.llm.ranking import seeded_fraction, with_rank
from rateflow.storage.parquet import write_parquet
from rateflow.storage.scratch import materialize


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, stratify_by: str = "source"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within it, both zero-based. Shard sizes differ by at most one row.

    All columns are shuffled twice, so select only those needed; existing ``shard`` or ``slot`` columns are replaced.
    Nulls in ``stratify_by`` form their own stratum. The order is determined by ``seed`` and ``doc_id``, and rows with a
    duplicate or null ``doc_id`` get consecutive ranks. With fewer rows than shards, some shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    rows = materialize(docs.select(F.struct("*").alias("row")))
    source = F.col("row")[stratify_by]
    doc_id = F.col("row.doc_id")
    ranked = with_rank(rows, source, seeded_fraction(seed, doc_id), [doc_id])
    # Give each source its own offset. With a shared offset, the many small sources would all land in one shard.
    fraction = (F.col("rank") + seeded_fraction(seed, source)) / F.col("group_size")
    positioned = materialize(ranked.select("row", fraction.alias("fraction")))

    interleaved = with_rank(positioned, F.lit(0), F.col("fraction"), [source])
    sharded = interleaved.withColumn(
        "shard", F.expr(f"rank * {num_shards} div group_size")
    )
    slot = F.expr(f"rank - (shard * group_size + {num_shards - 1}) div {num_shards}")
    row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", slot)
    )
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory, as ``shard=<n>``, with files and rows in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_parquet(sorted_df, output_dir, partition_by=["shard"])
