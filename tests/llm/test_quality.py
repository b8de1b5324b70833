import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rateflow.llm import queries
from rateflow.llm.bpe import vocabulary_path
from rateflow.llm.fertility import (
    load_byte_bpe_vocabulary,
    fertility,
    load_sentencepiece_vocabulary,
)
from rateflow.llm.quality import evaluate_quality
from rateflow.llm.words import Words
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    with_clashing_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def vocabularies(vocabulary_file):
    sentencepiece_path = vocabulary_path(queries.SENTENCEPIECE_VOCABULARY)
    return [
        load_byte_bpe_vocabulary(vocabulary_file),
        load_sentencepiece_vocabulary(sentencepiece_path),
    ]


def reference_repeat_word_count(words, window):
    ngrams = [
        tuple(words[start : start + window]) for start in range(len(words) - window + 1)
    ]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
    )


def reference_quality_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    repeat_count, symbol_count = reference_repeat_word_count(words, 8), len(
        re.findall("[#*$%&|<>]", text)
    )
    base_failed = len(words) < 20 or 100 * repeat_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeat_count,
        base_failed,
    )


@given(
    st.lists(st.text("aab \n\x1c", max_size=60), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_repeated_word_counts_equal_brute_force(texts, window):
    words = Words.of(pa.array(texts))
    expected = [
        reference_repeat_word_count(re.findall(WORD_PATTERN, text), window)
        for text in texts
    ]
    assert words.per_text(words.are_repeated(window)).tolist() == expected


def test_fertility_metrics_match_direct_tokenization(vocabularies, tokenizer):
    texts = [
        generate_text(1, 80),
        generate_text(2, 80, "xc") + " ᚠᚢᚦ",
        "漢字 文字 abc",
        "12 34 !!",
    ]
    fertility_columns = [fertility("text", [vocabulary]) for vocabulary in vocabularies]
    actual = collect_by_id(
        make_numbered_documents(texts).select("doc_id", *fertility_columns)
    )
    model = SentencePieceProcessor(
        model_file=vocabulary_path(queries.SENTENCEPIECE_VOCABULARY)
    )
    for doc_id, text in enumerate(texts):
        _, bpe_metrics, sentencepiece_metrics = actual[doc_id]
        for metrics, token_ids in (
            (bpe_metrics, tokenizer.encode(f" {text}").ids),
            (sentencepiece_metrics, model.encode(text)),
        ):
            entropy = -sum(
                count / len(token_ids) * math.log2(count / len(token_ids))
                for count in Counter(token_ids).values()
            )
            assert metrics.chars_per_token == pytest.approx(
                len(text.replace(" ", "")) / len(token_ids)
            )
            assert metrics.token_entropy == pytest.approx(entropy)
        assert sentencepiece_metrics.fallback_share == pytest.approx(
            sum(map(model.is_byte, token_ids)) / len(token_ids)
        )
    assert [actual[doc_id][1].script for doc_id in range(4)] == [
        "Latin",
        "Cyrillic",
        "Han",
        "None",
    ]


def test_thresholds_accept_clean_text_in_each_language_and_reject_junk(vocabularies):
    # The junk text and the corrupted encoding are synthetic.
    rng = random.Random(0)
    junk_by_reason = {
        "short_tokens": " ".join(
            "".join(rng.choices(string.ascii_letters + string.digits, k=8))
            for _ in range(200)
        ),
        "byte_fallback": " ".join(f"{word}ᚠ" for word in generate_text(7, 200).split()),
        "low_entropy": " ".join(rng.choices(["to", "no", "mi", "na", "ko"], k=500)),
        "no_letters": " ".join(str(rng.random()) for _ in range(50)),
    }
    clean_rows = [
        (generate_text(seed, 200, lang), lang)
        for lang in ("xa", "xc")
        for seed in range(40)
    ]
    clean_rows += [
        (generate_text(50, 25), "xa"),
        (generate_text(51, 20_000), "xa"),
        (generate_text(52, 200, "xc"), None),
        (generate_text(53, 200), "rare"),
    ]
    rows = [*[(text, "xa") for text in junk_by_reason.values()], *clean_rows]
    actual = collect_by_id(
        evaluate_quality(
            documents((doc_id, *row) for doc_id, row in enumerate(rows)), vocabularies
        )
    )
    for doc_id, reason in enumerate(junk_by_reason):
        assert reason in actual[doc_id].reasons and not actual[doc_id].base_failed
    assert [actual[doc_id].kept for doc_id in range(len(rows))] == [False] * len(
        junk_by_reason
    ) + [True] * len(clean_rows)


def test_entropy_is_compared_across_texts_of_similar_length(vocabularies):
    # The junk text is synthetic. The second word list is far longer than any other text.
    junk_texts = [
        " | ".join(generate_text(0, word_count).split()) for word_count in (400, 20_000)
    ]
    junk_texts.append(
        "".join(random.Random(0).choices(string.ascii_letters + " " * 8, k=2_000))
    )
    clean_texts = [
        generate_text(seed, word_count)
        for word_count in (25, 60, 150, 600)
        for seed in range(30)
    ]
    docs_df = documents(
        (doc_id, text, "xa") for doc_id, text in enumerate([*junk_texts, *clean_texts])
    )
    actual = collect_by_id(evaluate_quality(docs_df, vocabularies))
    entropy_rejections = {
        (doc_id, reason)
        for doc_id, row in actual.items()
        for reason in row.reasons
        if "entropy" in reason
    }
    assert entropy_rejections == {
        (0, "low_entropy"),
        (1, "low_entropy"),
        (2, "high_entropy"),
    }


def test_edge_case_row_metrics_match_reference(vocabularies):
    texts = [
        None,
        "",
        " \n \n",
        "a <b>\n\na <b>\n\na <b> \n\xa0\n\xa0",
        generate_text(0, 19),
        generate_text(0, 20),
        generate_text(0, 100_000),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[5])]
    metrics_df = evaluate_quality(
        with_clashing_columns(documents(rows)), vocabularies
    ).select("doc_id", *METRIC_COLUMNS, "kept")
    expected = [
        (doc_id, *counts, not counts[-1])
        for doc_id, text in rows
        for counts in [reference_quality_counts(text or "")]
    ]
    assert Counter(map(tuple, metrics_df.collect())) == Counter(expected)
    assert (
        evaluate_quality(
            make_numbered_documents([]).drop("lang"), vocabularies
        ).collect()
        == []
    )


def test_query_matches_reference_counts_and_keeps_high_quality_documents(
    spark, medium_data, vocabulary_file
):
    actual = collect_by_id(queries.quality_verdicts(spark, medium_data))
    for doc in queries.read_documents(spark, medium_data).collect():
        assert actual[doc.doc_id][1:7] == reference_quality_counts(doc.text)
    labels = spark.read.parquet(f"{medium_data}/labels.parquet").collect()
    confusion_matrix = Counter(
        (row.quality, actual[row.doc_id].kept)
        for row in labels
        if not actual[row.doc_id].base_failed
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
