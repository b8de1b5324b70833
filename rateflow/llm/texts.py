"""Shared helpers for text operators: text sanitization, document keys and Python UDFs over size-limited batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rateflow.llm.arrays import bounded_slices
from rateflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Intermediate arrays are tens of times larger than their input, so limit how much text a task processes at a time.
BATCH_BYTES = 6 * 1024 * 1024


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null ``text`` with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key() -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or reused. Sorts by ``doc_id``, nulls first."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("digest")
    ).alias("document")


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return each row's `document_key`, with all its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if that column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that divide ``texts`` into batches of about `BATCH_BYTES`, without splitting any text."""
    for batch_slice in bounded_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES):
        yield batch_slice
        # Workers are reused across tasks, so memory retained by Arrow's pool would add to the next operator's usage.
        pa.default_memory_pool().release_unused()


def map_text_batches(
    func: Callable[[pa.Array], pa.Array | Sequence],
    return_type: str,
    text: Column | str,
) -> Column:
    """Apply ``func`` to batches of `sanitize_text` output. It must return one ``return_type`` value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[batch_slice]), arrow_type)
            for batch_slice in text_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each use of its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text))


def map_each_text(
    func: Callable[[str], object], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to one text at a time, using `map_text_batches`."""
    return map_text_batches(
        lambda texts: [func(value) for value in texts.to_pylist()], return_type, text
    )
