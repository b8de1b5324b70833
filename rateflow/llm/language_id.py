"""Language identification by selecting the character n-gram model with the lowest cross-entropy.

A text is rejected if its cross-entropy under the best model is far higher than is typical for that language. Rejection
thresholds are calibrated on labelled texts held out from a set of trial models.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rateflow.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    count_ngrams_by_text,
    estimate,
    iter_ngram_blocks,
    hash_estimates,
    compute_surprisal_by_join,
)
from rateflow.llm.texts import map_text_batches, text_slices, sanitize_text
from rateflow.operators.joins import lookup_join
from rateflow.session import register_pickle_by_value
from rateflow.storage.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
)
# One of these folds is held out from the trial models to calibrate the rejection thresholds.
CALIBRATION_FOLDS = 5
# Rejection is disabled for languages with fewer calibration texts than this.
MIN_CALIBRATION_TEXTS = 5
# Floor on the standard deviation, in bits per character, so a few very similar texts cannot set too tight a threshold.
MIN_SPREAD = 0.1
# Models with up to this many n-grams in total (about 100 MB) are sent to every task. Larger ones are applied via a join.
MAX_NGRAMS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class RejectionLimit:
    """A language's cross-entropy threshold: ``usual + margin`` bits per character for texts of ``usual_length``."""

    usual: float = 0.0
    margin: float = math.inf
    usual_length: float = 1.0

    def at(self, lengths: np.ndarray) -> np.ndarray:
        """Return the threshold for each length. Shorter texts are noisier, so their margin scales with the standard error."""
        return self.usual + self.margin * np.sqrt(
            np.maximum(1, self.usual_length / lengths)
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """An in-memory classifier with a character model of the given ``order`` and a rejection threshold per language."""

    order: int
    models: Mapping[str, CharacterModel]
    limits: Mapping[str, RejectionLimit] = field(default_factory=dict)

    def predict(self, text: Column | str = "text") -> Column:
        """Predict the language of the full text as a `PREDICTION_SCHEMA` struct.

        ``score`` is the predicted language's posterior under a uniform prior. Ties are broken alphabetically. A text
        that is null or has no letters is `UNDETERMINED` with score 0, and is rejected. If there are no trained models,
        all other texts are also undetermined, but not rejected.
        """
        return map_text_batches(self._predict, PREDICTION_SCHEMA, text)

    def predict_rows(self, docs: DataFrame) -> DataFrame:
        """Return each input row as the struct ``row``, with the ``prediction`` for its ``text``."""
        return docs.select(
            F.struct("*").alias("row"), self.predict("text").alias("prediction")
        )

    def _predict(self, texts: pa.Array) -> list[tuple]:
        languages = sorted(self.models)
        total_bits = np.zeros((len(languages), len(texts)))
        for block in iter_ngram_blocks(texts, self.order):
            for lang_idx, language in enumerate(languages):
                surprisal = self.models[language].surprisal(block.distinct)
                total_bits[lang_idx] += np.bincount(
                    block.text, surprisal[block.gram], len(texts)
                )
        return _predict_from_surprisal(texts, total_bits, languages, self.limits)


@dataclass(frozen=True)
class StoredLanguageIdentifier:
    """A join-based equivalent of `LanguageIdentifier` for stored ``estimates`` that are too large to send to tasks."""

    order: int
    languages: Sequence[str]
    estimates: DataFrame
    limits: Mapping[str, RejectionLimit] = field(default_factory=dict)

    def predict_rows(self, docs: DataFrame) -> DataFrame:
        """Return each input row as the struct ``row``, with the ``prediction`` for its ``text``."""
        languages = sorted(self.languages)
        limits = self.limits
        digest = F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")
        distinct_texts = (
            docs.select(sanitize_text().alias("text")).distinct().select(digest, "text")
        )
        counts = materialize(_ngram_counts_by_text(distinct_texts, self.order))
        scored = lookup_join(
            counts,
            compute_surprisal_by_join(counts, self.estimates, languages, self.order),
            ["gram"],
        )
        sum_exprs = [
            F.sum(F.col("frequency") * F.col("bits")[lang_idx])
            for lang_idx in range(len(languages))
        ]
        totals = scored.groupBy("digest").agg(F.array(*sum_exprs).alias("bits"))
        rows = lookup_join(
            docs.select(F.struct("*").alias("row"), digest), totals, ["digest"], "left"
        )
        arrow_type = to_arrow_type(DataType.fromDDL(PREDICTION_SCHEMA))

        def predict_batch(texts: pa.Array, bits: pa.Array) -> pa.Array:
            bits_by_text = bits.flatten().to_numpy().reshape(len(texts), len(languages))
            results = (
                _predict_from_surprisal(
                    texts[chunk], bits_by_text[chunk].T, languages, limits
                )
                for chunk in text_slices(texts)
            )
            return pa.array(
                [pred for chunk_preds in results for pred in chunk_preds], arrow_type
            )

        # Empty texts have no n-grams, so their totals are null after the left join.
        total_bits = F.coalesce("bits", F.array_repeat(F.lit(0.0), len(languages)))
        prediction = F.arrow_udf(predict_batch, PREDICTION_SCHEMA).asNondeterministic()(
            sanitize_text("row.text"), total_bits
        )
        return rows.select("row", prediction.alias("prediction"))


Identifier = LanguageIdentifier | StoredLanguageIdentifier


def train_language_id(
    labelled_docs: DataFrame,
    order: int = 4,
    *,
    deviations: float = 6.0,
    grams_in_task: int = MAX_NGRAMS_PER_TASK,
) -> Identifier:
    """Train a language identifier on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated and n-grams are not pruned. Models with more than ``grams_in_task`` n-grams in total stay
    in storage, which is slower but gives the same predictions; ``predict_rows`` works in either case. The rejection
    threshold is ``deviations`` standard deviations above the mean cross-entropy of the language's calibration texts.
    Empty input produces an identifier with no languages.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    # Assign folds by text hash so that duplicates cannot leak between the training and calibration sets.
    is_calibration = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    examples = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string"),
        is_calibration.alias("is_calibration"),
        sanitize_text().alias("text"),
    )
    counts = materialize(_aggregate_ngram_counts(examples, order))
    trial_flags = F.when(F.col("is_calibration"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    training_counts = counts.withColumn(
        "is_trial", F.explode(trial_flags)
    ).withColumnRenamed("lang", "model")
    is_trial = F.col("is_trial")
    estimates, num_ngrams = materialize_with_metrics(
        estimate(training_counts, ("is_trial", "model"), order), F.count_if(~is_trial)
    )

    load_identifier = _collect_identifier if num_ngrams <= grams_in_task else _stored
    trial_estimates, final_estimates = (
        estimates.filter(condition).drop("is_trial")
        for condition in (is_trial, ~is_trial)
    )
    limits = _calibrate_rejection_limits(
        load_identifier(trial_estimates, order),
        examples.filter("is_calibration"),
        deviations,
    )
    return replace(load_identifier(final_estimates, order), limits=limits)


def drop_rejected(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """Drop the rows whose text ``identifier`` rejects, leaving all input columns unchanged."""
    return (
        identifier.predict_rows(docs)
        .filter(~F.col("prediction.rejected"))
        .select("row.*")
    )


def _collect_identifier(estimates: DataFrame, order: int) -> Identifier:
    hashed = hash_estimates(estimates).toArrow()
    languages = hashed["model"].unique().to_pylist()
    models = {
        language: CharacterModel.of(hashed.filter(pc.field("model") == language))
        for language in languages
    }
    return LanguageIdentifier(order, models)


def _stored(estimates: DataFrame, order: int) -> Identifier:
    languages = [
        language for (language,) in estimates.select("model").distinct().collect()
    ]
    return (
        StoredLanguageIdentifier(order, languages, estimates)
        if languages
        else LanguageIdentifier(order, {})
    )


def _predict_from_surprisal(
    texts: pa.Array,
    total_bits: np.ndarray,
    languages: Sequence[str],
    limits: Mapping[str, RejectionLimit],
) -> list[tuple]:
    """Return a `PREDICTION_SCHEMA` tuple for each text, given ``total_bits`` of shape (languages, texts)."""
    values = texts.to_pylist()
    letter_mask = [any(map(str.isalpha, value)) for value in values]
    if not languages:
        return [(UNDETERMINED, 0.0, None, not has_letter) for has_letter in letter_mask]

    lengths = np.maximum(1, [len(value) for value in values])
    best_indices = total_bits.argmin(axis=0)
    min_bits = total_bits.min(axis=0)
    score = 1 / np.exp2(min_bits - total_bits).sum(axis=0)
    cross_entropy = min_bits / lengths
    thresholds = np.array(
        [limits.get(language, RejectionLimit()).at(lengths) for language in languages]
    )
    is_rejected = cross_entropy > thresholds[best_indices, np.arange(len(texts))]
    predictions = zip(
        [languages[lang_idx] for lang_idx in best_indices],
        score,
        cross_entropy,
        is_rejected,
    )
    return [
        pred if has_letter else (UNDETERMINED, 0.0, None, True)
        for pred, has_letter in zip(predictions, letter_mask)
    ]


def _ngram_counts_by_text(texts: DataFrame, order: int) -> DataFrame:
    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                digests = batch["digest"][chunk]
                for text_indices, ngrams, counts in count_ngrams_by_text(
                    batch["text"][chunk], order
                ):
                    yield pa.record_batch(
                        {
                            "digest": digests.take(text_indices),
                            "gram": ngrams,
                            "frequency": counts,
                        }
                    )

    return texts.mapInArrow(
        count_batch_ngrams, "digest binary, gram string, frequency bigint"
    )


def _aggregate_ngram_counts(examples: DataFrame, order: int) -> DataFrame:
    group_keys = ["lang", "is_calibration"]

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices in (
                batch.select(group_keys)
                .to_pandas()
                .groupby(group_keys)
                .indices.values()
            ):
                texts = batch["text"].take(row_indices)
                for chunk in text_slices(texts):
                    for ngrams, counts in count_ngrams(texts[chunk], order):
                        key_cols = {
                            key: pa.repeat(batch[key][row_indices[0]], len(ngrams))
                            for key in group_keys
                        }
                        yield pa.record_batch(
                            {**key_cols, "gram": ngrams, "frequency": counts}
                        )

    partial_counts = examples.mapInArrow(
        count_batch_ngrams,
        "lang string, is_calibration boolean, gram string, frequency bigint",
    )
    return partial_counts.groupBy(*group_keys, "gram").agg(
        F.sum("frequency").alias("frequency")
    )


def _calibrate_rejection_limits(
    trial_identifier: Identifier, examples: DataFrame, deviations: float
) -> dict[str, RejectionLimit]:
    """Compute per-language rejection thresholds from the correctly classified examples, weighted by text length."""
    predictions = trial_identifier.predict_rows(examples).withColumnRenamed(
        "prediction", "found"
    )
    scored = predictions.select(
        "row.lang", F.length("row.text").alias("length"), "found"
    )
    length = F.when(F.col("found.lang_pred") == F.col("lang"), F.col("length"))
    cross_entropy = F.col("found.cross_entropy")
    moments = [
        F.try_divide(F.sum(length * cross_entropy**power), F.sum(length))
        for power in (1, 2)
    ]
    limits = {}
    for language, num_texts, mean_length, mean, second_moment in (
        scored.groupBy("lang").agg(F.count(length), F.avg(length), *moments).collect()
    ):
        if num_texts >= MIN_CALIBRATION_TEXTS and mean is not None:
            stddev = math.sqrt(max(second_moment - mean**2, MIN_SPREAD**2))
            limits[language] = RejectionLimit(mean, deviations * stddev, mean_length)
    return limits
