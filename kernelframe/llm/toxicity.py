"""Score toxicity by comparing how well a text compresses with a toxic and a non-toxic dictionary.

A text is split into windows of a few words, and each window is compressed with both zstandard dictionaries.
Its gain is the number of bytes saved by the toxic dictionary, and is negative if the non-toxic one does better.
Gains above a threshold are summed per passage, and the highest sum is the text's evidence. A logistic regression
combines it with that passage's length and compression losses. The threshold and regression are calibrated on
examples held out from dictionary training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode_outer

from kernelframe.functions.batches import collect_small
from kernelframe.llm.chunks import chunked_udf, lengths_to_offsets
from kernelframe.llm.columns import text_or_empty
from kernelframe.llm.dictionaries import (
    DictionaryPair,
    TrainingExamples,
    TrainingConfig,
)

# Score corresponding to a 50% probability that the text is toxic.
TOXIC_SCORE_THRESHOLD = 0.7
# Candidate thresholds for the per-window gain, in bytes.
THRESHOLDS = (0, 1, 2, 3, 4)
PASSAGE_WINDOWS = 64
CALIBRATION_FOLDS = 3
# Passage features and the number of decimal places each is rounded to for calibration.
FEATURES = {"evidence": 1, "length": 1, "losses": 0}
# Initial regression weights, unchanged if there are no examples: the intercept, then one weight per feature.
PRIOR_WEIGHTS = np.array([-3.0, 2.0, 0.0, 0.0])
PRIOR_STRENGTH = 0.3
NEWTON_STEPS = 200


def _compute_features(gains: np.ndarray, threshold: int) -> list[float]:
    """Return the log-scaled evidence, length in windows and losses of a text's highest-gain passage."""
    prefix_sums = lengths_to_offsets(np.maximum(gains - threshold, 0))
    span = min(len(gains), PASSAGE_WINDOWS)
    evidence = prefix_sums[span:] - prefix_sums[: len(prefix_sums) - span]
    start = evidence.argmax()
    losses = np.maximum(-threshold - gains[start : start + span], 0).sum()
    return [math.log1p(evidence[start]), math.log1p(span), math.log1p(losses)]


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: two compression dictionaries, a gain threshold and logistic regression weights."""

    dictionaries: DictionaryPair
    threshold: int
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        label_col: str = "toxic",
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Fit the model on rows with a ``text`` and a ``label_col`` value of 1 (toxic) or 0.

        Null labels are ignored, and examples are deduplicated by text and label. Without toxic examples,
        no text scores as toxic.
        """
        examples = TrainingExamples.of(
            labelled_df, label_col, CALIBRATION_FOLDS, config
        )
        *fold_pairs, dictionaries = examples.train()
        features_df = reduce(
            DataFrame.union,
            (
                _extract_example_features(examples.in_fold(fold), pair)
                for fold, pair in enumerate(fold_pairs)
            ),
        )
        # Rounded log features have low cardinality regardless of the number of examples.
        rounded_cols = [
            F.round(name, decimals).alias(name) for name, decimals in FEATURES.items()
        ]
        counts = collect_small(
            features_df.groupBy("threshold", "is_toxic", *rounded_cols).count(),
            "the calibration table",
        )
        counts = counts.sort_by([(name, "ascending") for name in counts.column_names])
        fits = [
            _fit_logistic_regression(
                counts.filter(counts["threshold"].to_numpy() == threshold)
            )
            for threshold in THRESHOLDS
        ]
        best_index = int(np.argmin([loss for loss, _ in fits]))
        return cls(dictionaries, THRESHOLDS[best_index], fits[best_index][1])

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1, where ``TOXIC_SCORE_THRESHOLD`` means a 50% probability of toxicity.

        Surrounding clean text cannot mask a toxic passage. A null or empty text has no evidence and scores low.
        """
        intercept = self.weights[0] + np.log(
            TOXIC_SCORE_THRESHOLD / (1 - TOXIC_SCORE_THRESHOLD)
        )

        def make_scorer():
            compute_gains = self.dictionaries.gain_meter()

            def score_texts(texts):
                features = np.array(
                    [
                        _compute_features(gains, self.threshold)
                        for gains in compute_gains(texts)
                    ]
                )
                logits = intercept + features @ self.weights[1:]
                # Never classify a text without evidence as toxic, regardless of the training class balance.
                return pa.array(
                    _logistic(
                        np.where(features[:, 0] > 0, logits, np.minimum(logits, 0))
                    )
                )

            return score_texts

        return chunked_udf(make_scorer, "DOUBLE")(text_or_empty(text))

    def drop_toxic(
        self, docs_df: DataFrame, max_score: float = TOXIC_SCORE_THRESHOLD
    ) -> DataFrame:
        """Return the documents that score below ``max_score``."""
        return docs_df.filter(self.score() < max_score)


def _extract_example_features(
    examples_df: DataFrame, dictionaries: DictionaryPair
) -> DataFrame:
    """Return ``is_toxic, threshold`` and the feature columns, with one row per example and threshold."""

    def make_extractor():
        compute_gains = dictionaries.gain_meter()
        return lambda texts: pa.array(
            [
                [_compute_features(gains, threshold) for threshold in THRESHOLDS]
                for gains in compute_gains(texts)
            ]
        )

    features_by_threshold = chunked_udf(make_extractor, "ARRAY<ARRAY<DOUBLE>>")("text")
    exploded_df = examples_df.select(
        "is_toxic", posexplode_outer(features_by_threshold)
    )
    threshold = lit(list(THRESHOLDS))[col("pos")].alias("threshold")
    return exploded_df.select(
        "is_toxic",
        threshold,
        *(col("col")[i].alias(name) for i, name in enumerate(FEATURES)),
    )


def _fit_logistic_regression(table: pa.Table) -> tuple[float, np.ndarray]:
    """Fit a count-weighted logistic regression, regularized towards the prior, and return its loss and weights."""
    is_toxic, counts, *feature_values = (
        table[name].to_numpy() for name in ("is_toxic", "count", *FEATURES)
    )
    features = np.column_stack([np.ones(len(table)), *feature_values])
    weights = PRIOR_WEIGHTS
    for _ in range(NEWTON_STEPS):
        probs = _logistic(features @ weights)
        gradient = features.T @ (counts * (probs - is_toxic)) + PRIOR_STRENGTH * (
            weights - PRIOR_WEIGHTS
        )
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / (1 + np.linalg.norm(step))
    logits = features @ weights
    return float(counts @ np.logaddexp(0, np.where(is_toxic, -logits, logits))), weights
