import pytest
from pyspark.sql import functions as F

from rateflow.llm.stages import run_stages
from tests.llm.corpora import make_numbered_documents


def drop_first(spark, docs, data_dir):
    return docs.filter("text != 'a'")


def upper_case(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def die_while_writing(spark, docs, data_dir):
    return docs.withColumn(
        "text",
        F.when(F.col("text") == "c", F.raise_error("lost")).otherwise(F.col("text")),
    )


STAGES = [("filter", drop_first), ("rewrite", upper_case)]


@pytest.fixture
def store(spark, tmp_path):
    """Return a function that appends texts to a Parquet corpus and returns the full corpus."""

    def append_documents(texts):
        make_numbered_documents(texts).write.mode("append").parquet(
            str(tmp_path / "documents")
        )
        return spark.read.parquet(str(tmp_path / "documents"))

    return append_documents


def texts_by_stage(results):
    return {
        name: sorted(row.text for row in df.collect()) for name, df in results.items()
    }


def test_failed_run_resumes_after_last_completed_stage(store, tmp_path):
    docs = store(["a", "b", "c"])
    run_dir = str(tmp_path / "run")
    with pytest.raises(Exception, match="lost"):
        run_stages(
            docs, [("filter", drop_first), ("rewrite", die_while_writing)], "", run_dir
        )
    results = run_stages(
        docs, [("filter", die_while_writing), ("rewrite", upper_case)], "", run_dir
    )
    assert texts_by_stage(results) == {"filter": ["b", "c"], "rewrite": ["B", "C"]}


def test_resume_rejects_different_documents_or_stages(store, tmp_path):
    docs = store(["a", "b"])
    run_dir = str(tmp_path / "run")
    run_stages(docs, STAGES, "", run_dir)
    for other_docs, other_stages in [(docs, STAGES[::-1]), (store(["c"]), STAGES)]:
        with pytest.raises(ValueError, match="other documents or stages"):
            run_stages(other_docs, other_stages, "", run_dir)


def test_rejects_unrelated_data_in_run_dir_and_duplicate_stage_names(store, tmp_path):
    docs = store(["a"])
    with pytest.raises(ValueError, match="other data"):
        run_stages(docs, STAGES, "", str(tmp_path))
    with pytest.raises(ValueError, match="name of its own"):
        run_stages(docs, STAGES * 2, "", str(tmp_path / "run"))


def test_empty_corpus_returns_empty_results(store, tmp_path):
    assert texts_by_stage(run_stages(store([]), STAGES, "", str(tmp_path / "run"))) == {
        "filter": [],
        "rewrite": [],
    }
