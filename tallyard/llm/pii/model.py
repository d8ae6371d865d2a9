"""Train a PII span classifier from labeling function votes.

The label model follows Dawid and Skene (1979), with one accuracy parameter per labeler. It only
needs the frequency of each vote pattern, so Spark counts the patterns once and
expectation-maximisation iterates on that table, which has at most 3^labelers rows.

The classifier is a logistic regression on the votes and on hashed features (`traits`) that no labeler
uses: a value's shape and its neighbouring words. It is trained on the label model's predictions,
weighted by confidence, so it can classify candidates whose votes conflict or are missing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.columns import bounded_sample, sigmoid
from tallyard.llm.pii.labelers import LABELERS

# Each labeler's prior is 8 correct votes out of 10. Accuracy is clipped to stay above chance and below 1.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 10
ACCURACY_RANGE = (0.55, 0.99)
TRAITS, TRAIT_FEATURES = 3, 4096
MAX_STEPS = 200


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression model with one weight per labeler and one per hashed feature."""

    vote_weights: list[float]
    trait_weights: list[float]

    def probability(self) -> Column:
        """The probability that a row of `with_evidence` is personal data."""
        vote_terms = F.zip_with(
            "votes",
            _array_literal(self.vote_weights),
            lambda vote, weight: vote * weight,
        )
        feature_terms = F.transform(
            "traits", lambda index: _array_literal(self.trait_weights)[index]
        )
        return sigmoid(
            F.aggregate(
                F.concat(vote_terms, feature_terms), F.lit(0.0), lambda acc, x: acc + x
            )
        )


def extract_evidence(candidates: DataFrame) -> DataFrame:
    """Add each candidate's `votes` and `traits`, and drop its raw value and context so they are never stored."""
    shape = F.col("value")
    for pattern, replacement in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]", "9")):
        shape = F.regexp_replace(shape, pattern, replacement)
    word_before = F.regexp_extract("before", r"(\p{L}+)\P{L}*\z", 1)
    word_after = F.regexp_extract("after", r"\p{L}+", 0)
    hashed_features = [
        F.pmod(F.hash("kind", F.lit(index), feature), F.lit(TRAIT_FEATURES))
        for index, feature in enumerate(
            (shape, F.lower(word_before), F.lower(word_after))
        )
    ]
    evidence = {
        "votes": F.array(*(labeler() for labeler in LABELERS)),
        "traits": F.array(*hashed_features),
    }
    return candidates.withColumns(evidence).drop("value", "before", "after")


def estimate_labeler_accuracies(evidence: DataFrame) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from its agreement with the others on all candidates."""
    pattern_counts = sorted(evidence.groupBy("votes").count().collect())
    votes = np.reshape([pattern for pattern, _ in pattern_counts], (-1, len(LABELERS)))
    vote_counts = np.abs(votes) * np.reshape(
        [count for _, count in pattern_counts], (-1, 1)
    )
    accuracies = np.full(len(LABELERS), PRIOR_RELIABILITY)
    for _ in range(MAX_STEPS):
        prob_correct = _sigmoid(votes * (votes @ _logit(accuracies))[:, None])
        expected_correct = (vote_counts * prob_correct).sum(
            axis=0
        ) + PRIOR_RELIABILITY * PRIOR_VOTES
        accuracies = np.clip(
            expected_correct / (vote_counts.sum(axis=0) + PRIOR_VOTES), *ACCURACY_RANGE
        )
    return accuracies


def fit_span_classifier(evidence: DataFrame, max_examples: int) -> SpanClassifier:
    """Train on at most `max_examples` distinct rows of evidence, starting from the label model's weights."""
    initial_weights = np.concatenate(
        [_logit(estimate_labeler_accuracies(evidence)), np.zeros(TRAIT_FEATURES)]
    )
    examples = bounded_sample(
        evidence.select("votes", "traits").distinct(), max_examples
    ).collect()
    votes = np.reshape([row.votes for row in examples], (-1, len(LABELERS)))
    hashed_features = np.array([row.traits for row in examples], int).reshape(
        -1, TRAITS
    )
    indices = np.hstack([np.indices(votes.shape)[1], len(LABELERS) + hashed_features])
    values = np.hstack([votes, np.ones(hashed_features.shape)])
    posterior = _sigmoid(votes @ initial_weights[: len(LABELERS)])
    labels = posterior > 0.5
    confidence = np.abs(2 * posterior - 1)

    def sum_by_feature(per_example: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return np.bincount(
            indices.ravel(),
            (per_example[:, None] * factors).ravel(),
            len(initial_weights),
        )

    # Gradient descent with a unit L2 penalty around the initial weights. The curvature bound prevents overshooting.
    curvature = (
        sum_by_feature(confidence * np.abs(values).sum(axis=1) / 4, np.abs(values)) + 1
    )
    weights = initial_weights.copy()
    for _ in range(MAX_STEPS):
        errors = confidence * (
            _sigmoid((weights[indices] * values).sum(axis=1)) - labels
        )
        weights -= (
            sum_by_feature(errors, values) + weights - initial_weights
        ) / curvature
    return SpanClassifier(
        weights[: len(LABELERS)].tolist(), weights[len(LABELERS) :].tolist()
    )


def _array_literal(values: list[float]) -> Column:
    """Build an array literal with a single `lit` call instead of one per element."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
