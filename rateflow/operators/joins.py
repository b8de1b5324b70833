"""Skew-tolerant joins for data in which one market has a large share of the rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from rateflow.operators.windows import cumulative_frame
from rateflow.session import get_shuffle_partitions
from rateflow.storage.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_BYTES_CONF = "spark.rateflow.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
BYTES_PER_FIELD = 16
BUCKETS_PER_TASK = 8
# Several salts can hash to the same partition, so a hot key gets more salts than the number of tasks it should fill.
SALTS_PER_SHARE = 4
# These give a false positive rate of about 1% in a Bloom filter of 64-bit words.
BITS_PER_KEY = 3
KEYS_PER_WORD = 4

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


@dataclass(frozen=True)
class Lookup:
    """The materialized smaller side of a join and its estimated size in bytes. It may have any number of keys."""

    rows: DataFrame
    size: int | None

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        return cls(*materialize_with_metrics(rows, F.sum(estimate_row_bytes(rows))))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` with few rows per key.

    Uses a broadcast join if the lookup is small enough, and a salted join otherwise. Pass a `Lookup` to reuse its
    size estimate across joins.
    """
    if isinstance(lookup, DataFrame):
        lookup = Lookup.of(lookup)
    if fits_broadcast(facts.sparkSession, lookup.size):
        return _join(facts, F.broadcast(lookup.rows), on, how, condition)
    return salted_join(facts, lookup.rows, on, how, condition)


def sparse_join(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run a `lookup_join` on materialized, mostly unmatched ``facts``, shuffling only the candidate matches.

    ``how`` is "inner", "left", "left_semi" or "left_anti". For a large lookup, only a Bloom filter is broadcast,
    subject to the same size limit. Rows that pass the filter go through an exact join, so a saturated filter is
    slower but does not affect the result.
    """
    if isinstance(lookup, DataFrame):
        lookup = Lookup.of(lookup)
    if fits_broadcast(facts.sparkSession, lookup.size):
        return lookup_join(facts, lookup, on, how, condition)

    max_keys = lookup.size // (BYTES_PER_FIELD * len(lookup.rows.columns))
    num_words = max(
        1,
        min(
            max_keys // KEYS_PER_WORD,
            _get_broadcast_threshold(facts.sparkSession) // (2 * BYTES_PER_FIELD),
        ),
    )
    key_hash = _hash_join_key(facts, on)
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ],
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(num_words))
    bloom = F.broadcast(
        materialize(
            lookup.rows.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
    )
    may_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )

    candidates = materialize(facts.join(bloom, may_match, "left_semi"))
    joined = salted_join(candidates, lookup.rows.hint("merge"), on, how, condition)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        facts.join(bloom, may_match, "left_anti"), allowMissingColumns=True
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row. File sizes are a poor proxy, since these tables compress 30x."""
    size = F.lit(BYTES_PER_FIELD * len(rows.columns))
    for field in rows.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


def fits_broadcast(spark: SparkSession, size: int | None) -> bool:
    """Return whether ``size``, a sum of `estimate_row_bytes`, is within the session's `MAX_BROADCAST_BYTES_CONF`."""
    return (size or 0) <= _get_broadcast_threshold(spark)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting keys that hold more than one task's share of ``facts``.

    Fact rows are counted in a fixed number of hash buckets, and only the lookup rows in hot buckets are replicated.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    bucket = F.pmod(_hash_join_key(facts, on), F.lit(BUCKETS_PER_TASK * num_partitions))
    counts = dict(facts.groupBy(bucket).count().collect())
    rows_per_task = sum(counts.values()) / num_partitions
    hot_buckets = {
        b: math.ceil(SALTS_PER_SHARE * n / rows_per_task)
        for b, n in counts.items()
        if n > rows_per_task
    }
    if not hot_buckets:
        return _join(facts, lookup, on, how, condition)

    salts_by_bucket = F.map_from_arrays(
        F.lit(list(hot_buckets)), F.lit(list(hot_buckets.values()))
    )
    num_salts = F.coalesce(F.try_element_at(salts_by_bucket, bucket), F.lit(1))
    # Round-robin salting spreads even identical rows. Sorting first keeps the salts deterministic on task retry.
    salt = F.pmod(F.monotonically_increasing_id(), num_salts)
    sort_columns = [
        F.col(name).cast("string") if "map<" in dtype else name
        for name, dtype in facts.dtypes
    ]
    salted_facts = facts.sortWithinPartitions(*sort_columns).withColumn("_salt", salt)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(salted_facts, replicated_lookup, [*on, "_salt"], how, condition).drop(
        "_salt"
    )


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], on: str
) -> DataFrame:
    """Join each left row to the greatest right row with the same key and an ``on`` value at or before its own.

    Right rows are compared by their remaining columns, in order. Those columns are null for unmatched rows. Both
    sides are merged in one sorted pass per key, so reduce them to one row per key and date first.
    """
    value_columns = [name for name in right.columns if name not in (*keys, on)]
    candidates = right.select(*keys, on, F.struct(*value_columns).alias("_offer"))
    is_left = F.col("_offer").isNull()
    best_match = F.max("_offer").over(
        cumulative_frame(Window.partitionBy(*keys).orderBy(on, is_left))
    )
    merged = left.unionByName(candidates, allowMissingColumns=True).withColumn(
        "_best", best_match
    )
    return merged.filter(is_left).select(*left.columns, "_best.*")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def _hash_join_key(facts: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, cast to the column types of ``facts`` so that equal keys hash the same on both sides."""
    return F.xxhash64(*[F.col(key).try_cast(facts.schema[key].dataType) for key in on])


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in on}
    predicates = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return facts.join(lookup.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )
