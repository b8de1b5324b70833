"""Entry points that run each operator with its production settings, as ``function(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` and ``embeddings.parquet``. Vocabularies are read from the directory set in
the TOKENIZER_DIR environment variable. Long outputs, such as ids and spans, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateflow.llm.bpe import load_byte_bpe, encode_and_decode, vocabulary_path
from rateflow.llm.embedding_dedup import dedup_embeddings
from rateflow.llm.fertility import (
    load_byte_bpe_vocabulary,
    load_sentencepiece_vocabulary,
)
from rateflow.llm.language_id import train_language_id
from rateflow.llm.licences import find_licences
from rateflow.llm.line_dedup import dedup_lines
from rateflow.llm.packing import compute_packing_layout
from rateflow.llm.quality import evaluate_quality
from rateflow.llm.sharding import assign_shards
from rateflow.llm.simhash import find_near_duplicate_groups

SHARDS = 24
# Size of the length prefix stored before each record's text in a shard.
RECORD_OVERHEAD_BYTES = 8
SENTENCEPIECE_VOCABULARY = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Flag the third of the documents held out of language identification training as a test set."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token range, checksum and position in a packed 1,024-token sequence."""
    return compute_packing_layout(
        read_documents(spark, data_dir), load_byte_bpe(vocabulary_path())
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges within its label (cosine threshold 0.93), its component and whether it is kept."""
    return dedup_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, training on the documents that are not held out."""
    docs = read_documents(spark, data_dir)
    model = train_language_id(docs.filter(~is_held_out()))
    predictions = model.predict_rows(docs.select("doc_id", "text")).select(
        "row.doc_id", "prediction"
    )
    return predictions.select("doc_id", is_held_out().alias("held_out"), "prediction.*")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 24 shards, balanced by rows and stratified by source."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(content).cast("bigint") + RECORD_OVERHEAD_BYTES
    records = read_documents(spark, data_dir).select(
        "doc_id", "source", size.alias("size"), F.crc32(content).alias("text_crc32")
    )
    # Shards are balanced by row count, so changing the number of shards reassigns all rows and grown_shard is null.
    balance_by = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assigned = assign_shards(records, SHARDS)
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fixed-phrase positions, detected licences and highest licence coverage (``score``)."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return find_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, fertility under two vocabularies and ``kept`` flag."""
    vocabularies = [
        load_byte_bpe_vocabulary(vocabulary_path()),
        load_sentencepiece_vocabulary(vocabulary_path(SENTENCEPIECE_VOCABULARY)),
    ]
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metric_columns = ("chars_per_token", "fallback_share", "token_entropy")
    return evaluate_quality(read_documents(spark, data_dir), vocabularies).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        *metric_columns,
        F.array_join("reasons", ",").alias("reasons"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    round_trip = encode_and_decode("text", load_byte_bpe(vocabulary_path())).alias(
        "trip"
    )
    encoded = (
        read_documents(spark, data_dir)
        .select("doc_id", round_trip)
        .select("doc_id", "trip.*")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without later duplicates of common lines, three-line spans or fifty-word spans."""
    deduped = dedup_lines(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
    )
