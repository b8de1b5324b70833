"""Quality filters: fixed length and repetition thresholds, plus outlier detection on tokeniser fertility.

Typical fertility varies by language, since no vocabulary covers all languages equally well. Each document is therefore
compared with its peer group: documents in the same language, or in the same script if the language has too few. Token
entropy also grows with text length, so its bounds are computed per length bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateflow.llm.fertility import NO_SCRIPT, Vocabulary, fertility
from rateflow.llm.words import repeated_line_count, symbol_count, word_counts
from rateflow.operators.joins import Lookup, lookup_join
from rateflow.storage.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Minimum interquartile range (IQR) per metric, so that a low-variance group does not reject small deviations.
_MIN_SPREAD = {"chars_per_token": 0.03, "fallback_share": 0.02}
_MIN_ENTROPY_SPREAD = 0.05
# Mixing two kinds of valid prose, such as two languages, adds up to one bit of entropy.
_MIXING_BITS = 1.0
# Length bucket widths, in units of log2(token count). Wide buckets cover lengths with few documents.
_LENGTH_BUCKET_WIDTHS = (0.5, 1.0, 2.0, 32.0)


@dataclass(frozen=True)
class OutlierSettings:
    """Outliers lie more than ``width`` IQRs outside the quartiles of a group of at least ``min_documents``."""

    width: float = 3.0
    min_documents: int = 20


def measure_quality(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return ``doc_id``, ``lang``, text counts, ``base_failed`` and `fertility` metrics for each row.

    ``lang`` is null if the input has no such column. ``evenness`` is the token entropy divided by the maximum possible
    for that token count.
    """
    metrics = docs.select(
        "doc_id",
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang"),
        word_counts("text").alias("words"),
        symbol_count("text").alias("n_symbols"),
        repeated_line_count("text").alias("n_dup_lines"),
        fertility("text", vocabularies).alias("fertility"),
    ).select("doc_id", "lang", "words.*", "n_symbols", "n_dup_lines", "fertility.*")
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    evenness = F.col("token_entropy") / F.log2(F.greatest("n_tokens", F.lit(2)))
    return metrics.withColumns({"evenness": evenness, "base_failed": base_failed})


def compute_fertility_quartiles(metrics: DataFrame, min_documents: int) -> DataFrame:
    """Compute ``quartiles`` per language and per script (``peers``) over all documents that pass the fixed thresholds.

    The nested ``by_length`` field holds ``log_tokens`` and ``entropy`` quartiles for each length bucket with enough
    documents. Metrics are rounded first, so each task emits a small histogram regardless of the group's size.
    """
    rounded = {name: F.round(name, 3) for name in _MIN_SPREAD} | {
        "log_tokens": F.round(F.log2("n_tokens"), 1)
    }
    quartiles = F.struct(
        *[
            F.percentile(value, [0.25, 0.5, 0.75]).alias(name)
            for name, value in rounded.items()
        ]
    )
    valid_docs = metrics.filter(~F.col("base_failed")).withColumn(
        "peers", F.explode(F.array_compact(F.array(*_peer_group_keys())))
    )
    groups = valid_docs.groupBy("peers").agg(
        quartiles.alias("quartiles"), F.count("*").alias("documents")
    )
    groups = groups.filter(F.col("documents") >= min_documents).join(
        _entropy_quartiles(valid_docs, min_documents), "peers"
    )
    return groups.select(
        "peers",
        F.col("quartiles")
        .withField("by_length", F.col("by_length"))
        .alias("quartiles"),
    )


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    settings: OutlierSettings = OutlierSettings(),
) -> DataFrame:
    """Return the `measure_quality` columns plus fertility-based rejection ``reasons`` and a ``kept`` flag.

    A row is kept if it passes the fixed thresholds and has no rejection reason; null and empty texts fail the
    thresholds. Outlier bounds are inclusive and are skipped for rows without enough peers. Duplicate rows are each
    counted and evaluated, other columns are ignored, and empty input gives empty output.
    """
    enriched = metrics = materialize(measure_quality(docs, vocabularies))
    peer_stats = Lookup.of(compute_fertility_quartiles(metrics, settings.min_documents))
    for peer_key, name in zip(_peer_group_keys(), ("of_language", "of_script")):
        quartiles = Lookup(peer_stats.rows.toDF("peers", name), peer_stats.size)
        enriched = lookup_join(
            enriched.withColumn("peers", peer_key), quartiles, ["peers"], "left"
        )
    reasons = _rejection_reasons(
        F.coalesce("of_language", "of_script"), settings.width
    ).alias("reasons")
    return enriched.select(*metrics.columns, reasons).withColumn(
        "kept", F.expr("NOT base_failed AND size(reasons) = 0")
    )


def _peer_group_keys() -> list[Column]:
    return [F.concat(F.lit(f"{name}="), name) for name in ("lang", "script")]


def _entropy_quartiles(valid_docs: DataFrame, min_documents: int) -> DataFrame:
    log_tokens = F.log2("n_tokens")
    buckets = F.array(
        *[
            F.array(F.lit(width), F.floor(log_tokens / width))
            for width in _LENGTH_BUCKET_WIDTHS
        ]
    )
    rounded = {
        "log_tokens": F.round(log_tokens, 1),
        "entropy": F.round("token_entropy", 2),
    }
    quartiles = F.struct(
        *[
            F.percentile(value, [0.25, 0.5, 0.75]).alias(name)
            for name, value in rounded.items()
        ]
    )
    bucketed = valid_docs.withColumn("length_class", F.explode(buckets)).groupBy(
        "peers", "length_class"
    )
    groups = bucketed.agg(quartiles.alias("quartiles"), F.count("*").alias("documents"))
    eligible_groups = groups.filter(F.col("documents") >= min_documents)
    return eligible_groups.groupBy("peers").agg(
        F.collect_list("quartiles").alias("by_length")
    )


def _entropy_bounds(by_length: Column, iqr_multiplier: float) -> tuple[Column, Column]:
    """Return the tightest lower and upper entropy bounds for a text across all length buckets.

    Doubling a text's length adds between zero and one bit. A bucket therefore also bounds shorter and longer texts,
    with the bound on that side relaxed by one bit per doubling, so texts of rare lengths still get bounds.
    """
    log_tokens = F.log2(F.greatest("n_tokens", F.lit(1)))

    def margin(stats: Column) -> Column:
        return iqr_multiplier * F.greatest(
            stats["entropy"][2] - stats["entropy"][0], F.lit(_MIN_ENTROPY_SPREAD)
        )

    def lower_bound(stats: Column) -> Column:
        return (
            stats["entropy"][0]
            - margin(stats)
            - F.greatest(stats["log_tokens"][0] - log_tokens, F.lit(0))
        )

    def upper_bound(stats: Column) -> Column:
        tolerance = F.greatest(margin(stats), F.lit(_MIXING_BITS))
        return (
            stats["entropy"][2]
            + tolerance
            + F.greatest(log_tokens - stats["log_tokens"][2], F.lit(0))
        )

    return F.array_max(F.transform(by_length, lower_bound)), F.array_min(
        F.transform(by_length, upper_bound)
    )


def _rejection_reasons(quartiles: Column, iqr_multiplier: float) -> Column:
    # Texts shorter than most of their peers have noisier metrics, so their margins scale like a standard error.
    length_ratio = F.pow(2, quartiles["log_tokens"][0]) / F.greatest(
        "n_tokens", F.lit(1)
    )
    below, above = {}, {}
    for name, min_iqr in _MIN_SPREAD.items():
        q1, q3 = quartiles[name][0], quartiles[name][2]
        margin = (
            iqr_multiplier
            * F.greatest(q3 - q1, F.lit(min_iqr))
            * F.sqrt(F.greatest(length_ratio, F.lit(1)))
        )
        below[name], above[name] = F.col(name) < q1 - margin, F.col(name) > q3 + margin
    min_entropy, max_entropy = _entropy_bounds(quartiles["by_length"], iqr_multiplier)
    conditions = {
        "no_letters": F.col("script") == NO_SCRIPT,
        "short_tokens": below["chars_per_token"],
        "long_tokens": above["chars_per_token"],
        "byte_fallback": above["fallback_share"],
        "low_entropy": F.col("token_entropy") < min_entropy,
        "high_entropy": F.col("token_entropy") > max_entropy,
    }
    return F.array_compact(
        F.array(
            *[F.when(condition, reason) for reason, condition in conditions.items()]
        )
    )
