"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns and update ``n_chars`` where the text changed. Only ``doc_id``, ``text`` and ``lang`` are
read, so other columns are unconstrained. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rateflow.llm.bpe import load_byte_bpe, vocabulary_path
from rateflow.llm.language_id import drop_rejected, train_language_id
from rateflow.llm.line_dedup import drop_repeated_lines
from rateflow.llm.packing import pack_documents
from rateflow.llm.queries import is_held_out, read_documents
from rateflow.llm.secrets import SecretScanner, redact_secrets
from rateflow.llm.simhash import drop_near_duplicates
from rateflow.llm.stages import run_stages
from rateflow.session import build_session
from rateflow.storage.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``."""
    return drop_rejected(docs, train_language_id(docs.filter(~is_held_out())))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences and drop documents left empty. Identical rows get identical results."""
    return drop_repeated_lines(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance <= 2), keeping one lowest-id row per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each document. No rows are dropped, and null text stays null."""
    return redact_secrets(
        docs, SecretScanner.with_words_of(load_byte_bpe(vocabulary_path()))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, one row per chunk with its ids. Null text is treated as empty."""
    return pack_documents(docs, load_byte_bpe(vocabulary_path()))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the `STAGES` to ``documents.parquet`` in ``sf_dir``, materializing each stage's output as Parquet."""
    return run_stages(
        read_documents(spark, sf_dir), STAGES, sf_dir, new_scratch_path(spark, "corpus")
    )["packing"]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the `STAGES`, write their output to a persistent directory, and print each stage's row count."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="the folder for each stage's result; give it again to resume after a failure",
    )
    args = parser.parse_args(argv)
    docs = read_documents(SparkSession.getActiveSession() or build_session(), args.data)
    for name, stage_df in {
        "documents": docs,
        **run_stages(docs, STAGES, args.data, args.output),
    }.items():
        print(f"{name}: {stage_df.count()} rows")


if __name__ == "__main__":
    main()
