import math
import random
import string
import sys
import zlib
from collections import Counter

import numpy as np
import pytest

from rateflow.llm import queries
from rateflow.llm.language_id import (
    StoredLanguageIdentifier,
    drop_rejected,
    train_language_id,
)
from rateflow.operators.joins import MAX_BROADCAST_BYTES_CONF
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def identifier():
    rows = [
        (seed, generate_text(seed, 150, lang), lang)
        for lang in ("xa", "xb")
        for seed in range(80)
    ]
    invalid_rows = [
        (1, None, "xa"),
        (2, "", "empty"),
        (3, "123", "digits"),
        (None, generate_text(0, 500, "xc"), None),
    ]
    return train_language_id(
        with_clashing_columns(documents([*rows, rows[0], *invalid_rows]))
    )


def predict_languages(identifier, texts):
    predictions_df = identifier.predict_rows(make_numbered_documents(texts)).select(
        "row.doc_id", "prediction"
    )
    return [row[1] for row in sorted(predictions_df.collect())]


def char_ngrams(text, order):
    padded = "\x02" * (order - 1) + text
    return [padded[start : start + order] for start in range(len(text))]


def reference_cross_entropy(training_texts, text, order):
    counts_by_order = {
        order: Counter(
            ngram for example in training_texts for ngram in char_ngrams(example, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts_by_order[length] = Counter(
            ngram[1:] for ngram in counts_by_order[length + 1]
        )

    def probability(ngram):
        if not ngram:
            return 1 / (sys.maxunicode + 1)
        counts = counts_by_order[len(ngram)]
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        n1, n2 = (list(counts.values()).count(count) + 1 for count in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(
        math.log2(probability(ngram)) for ngram in char_ngrams(text, order)
    ) / len(text)


def test_cross_entropy_matches_kneser_ney_reference_and_ties_resolve_to_first_language():
    training_texts = [generate_text(seed, 30) for seed in range(5)]
    texts = [generate_text(9, 20), "k", "unseen ß letters"]
    tied_identifier = train_language_id(
        documents((0, text, lang) for text in training_texts for lang in ("b", "a")),
        order=3,
    )
    for text, prediction in zip(texts, predict_languages(tied_identifier, texts)):
        assert prediction.cross_entropy == pytest.approx(
            reference_cross_entropy(training_texts, text, 3), rel=1e-5
        )
        assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
            "a",
            0.5,
            False,
        )


def test_heavily_duplicated_text_does_not_evict_rare_ngrams():
    rare_text = "quixotic fjord"
    training_texts = [generate_text(0, 200)] * 200 + [rare_text]
    trained_identifier = train_language_id(
        documents((0, text, "xa") for text in training_texts)
    )
    ngrams = {
        ngram
        for text in set(training_texts)
        for order in range(1, 5)
        for ngram in char_ngrams(text, order)
    }
    assert len(trained_identifier.models["xa"].shares.hashes) == len(ngrams)
    (prediction,) = predict_languages(trained_identifier, [rare_text])
    assert prediction.cross_entropy == pytest.approx(
        reference_cross_entropy(training_texts, rare_text, 4), rel=1e-5
    )


def test_stored_model_predictions_match_in_memory_model(configure):
    configure(MAX_BROADCAST_BYTES_CONF, 0)
    training_df = documents(
        (seed, generate_text(seed, 60, lang), lang)
        for lang in ("xa", "xb")
        for seed in range(60)
    )
    in_memory = train_language_id(training_df)
    stored = train_language_id(training_df, grams_in_task=100)
    assert isinstance(stored, StoredLanguageIdentifier)
    texts = [
        generate_text(99, 80),
        generate_text(99, 80),
        generate_text(99, 80, "xb"),
        generate_text(99, 80, "xc"),
        "K 😀\n7 ",
        "12",
        "",
        None,
    ]
    docs_df = with_clashing_columns(make_numbered_documents(texts))
    expected, actual = (
        collect_by_id(model.predict_rows(docs_df).select("row.doc_id", "prediction.*"))
        for model in (in_memory, stored)
    )
    assert actual.keys() == expected.keys() and actual[3].rejected
    for doc_id, expected_row in expected.items():
        actual_row = actual[doc_id]
        assert (actual_row.lang_pred, actual_row.rejected) == (
            expected_row.lang_pred,
            expected_row.rejected,
        )
        assert actual_row.score == pytest.approx(expected_row.score, rel=1e-9)
        assert actual_row.cross_entropy == (
            expected_row.cross_entropy
            and pytest.approx(expected_row.cross_entropy, rel=1e-9)
        )


def test_conditional_probabilities_sum_to_one():
    model = train_language_id(
        documents([(0, generate_text(0, 2_000), "xa")]), order=3
    ).models["xa"]
    for context in ("a ", " k", "zz"):
        ngrams = np.tile(
            np.array([*map(ord, context), 0], np.uint32), (sys.maxunicode + 1, 1)
        )
        ngrams[:, -1] = np.arange(len(ngrams))
        assert np.exp2(-model.surprisal(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_training_on_many_languages_retains_all_ngrams():
    def generate_language_text(lang_index, seed):
        shuffled_alphabet = random.Random(lang_index).sample(string.ascii_lowercase, 26)
        return generate_text(seed, 300).translate(
            str.maketrans(string.ascii_lowercase, "".join(shuffled_alphabet))
        )

    rows = [
        (0, generate_language_text(lang_index, seed), str(lang_index))
        for lang_index in range(40)
        for seed in range(3)
    ]
    trained_identifier = train_language_id(documents(rows))
    ngrams = {
        (lang, ngram)
        for _, text, lang in rows
        for order in range(1, 5)
        for ngram in char_ngrams(text, order)
    }
    assert sum(
        len(model.shares.hashes) for model in trained_identifier.models.values()
    ) == len(ngrams)
    predictions = predict_languages(
        trained_identifier,
        [generate_language_text(lang_index, 9) for lang_index in range(40)],
    )
    assert [row.lang_pred for row in predictions] == [
        str(lang_index) for lang_index in range(40)
    ]


def test_unseen_text_of_any_length_is_identified_and_accepted(identifier):
    cases = [
        (lang, word_count)
        for lang in ("xa", "xb")
        for word_count in (3, 10, 100, 1_000, 400_000)
    ]
    predictions = predict_languages(
        identifier,
        [generate_text(1_000, word_count, lang) for lang, word_count in cases],
    )
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (lang, False) for lang, _ in cases
    ]


def test_prediction_uses_full_text(identifier):
    (prediction,) = predict_languages(
        identifier,
        [generate_text(1, 3_000, "xa") + " " + generate_text(1, 9_000, "xb")],
    )
    assert prediction.lang_pred == "xb"


def test_unknown_languages_and_texts_without_letters_are_rejected(identifier):
    gibberish = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=300))
    *unknown, null, empty, no_letters = predict_languages(
        identifier, [generate_text(1, 50, "xc"), gibberish, None, "", "12 !?\x00"]
    )
    assert all(row.rejected and row.lang_pred in ("xa", "xb") for row in unknown)
    assert null == empty == no_letters == ("und", 0.0, None, True)


def test_drop_rejected_returns_only_accepted_rows_unchanged(identifier):
    accepted_rows = [
        (1, generate_text(500, 80)),
        (1, generate_text(500, 80)),
        (None, generate_text(501, 80, "xb"), "mislabelled"),
    ]
    docs_df = with_clashing_columns(
        documents(
            [*accepted_rows, (2, None, "xa"), (3, generate_text(0, 80, "xc"), "xa")]
        )
    )
    expected = with_clashing_columns(documents(accepted_rows)).collect()
    assert Counter(map(repr, drop_rejected(docs_df, identifier).collect())) == Counter(
        map(repr, expected)
    )


def test_empty_training_set_predicts_undetermined():
    untrained_identifier = train_language_id(make_numbered_documents([]))
    assert predict_languages(untrained_identifier, ["words", ""]) == [
        ("und", 0.0, None, False),
        ("und", 0.0, None, True),
    ]


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    predictions = collect_by_id(queries.language_predictions(spark, medium_data))
    docs = queries.read_documents(spark, medium_data).collect()
    assert all(
        predictions[doc.doc_id].held_out
        == (zlib.crc32(str(doc.doc_id).encode()) % 3 == 1)
        for doc in docs
    )
    held_out = [
        (doc, predictions[doc.doc_id])
        for doc in docs
        if predictions[doc.doc_id].held_out
    ]
    assert sum(row.lang_pred == doc.lang for doc, row in held_out) > 0.98 * len(
        held_out
    )
    assert sum(row.rejected for _, row in held_out) < 0.02 * len(held_out)
