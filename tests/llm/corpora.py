"""Small test corpora. All prose, credentials and corrupted texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row document lines count rank group_size _lane fraction fingerprint component keeper is_keeper spans score "
    "removed_lines is_emptied piece length start ids words peers script is_calibration"
).split()
SYLLABLES = {
    "xa": "ka ko ki ta to mi mu na no ra ru sa shi ya".split(),
    "xb": "sch ein ung ver ber ach lich keit en er ge st pf".split(),
    "xc": "при ово ств ени ска тел ный дом ра ло ми".split(),
}


def generate_text(seed: int, num_words: int, language: str = "xa") -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id`` and ``text``, optionally followed by ``lang`` and ``source``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    docs = SparkSession.active().createDataFrame(table)
    return docs.selectExpr("*", "CAST(length(text) AS bigint) AS n_chars")


def make_numbered_documents(texts: Iterable[str | None]) -> DataFrame:
    return documents(enumerate(texts))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*",
        *[f"'extra' AS {name}" for name in CLASHING_COLUMNS],
        "map(1, 2) AS `odd.name`",
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using a naive reference algorithm."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
