"""Text quality classifier: a support vector machine on naive Bayes features (NBSVM, Wang and Manning 2012).

Each text is represented by its set of word n-grams and word shape n-grams, such as `Aa a, A!!`.
Shapes capture all-caps text, symbol noise and repetition, even in unseen words. Each binary feature
is scaled by its log-count ratio between good and bad texts, which Spark computes over all examples.
A linear hinge-loss model is then fitted on a bounded sample by dual coordinate descent (Hsieh et
al. 2008), and its margins are calibrated to probabilities on examples held out from both steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.columns import bounded_sample, sigmoid
from tallyard.llm.tasks import ColumnArrays, map_text_batches, apply_text_udf
from tallyard.llm.words import GOLDEN, RaggedArray, hash_strings, split_words
from tallyard.sources.tables import create_local_df

# N-grams are hashed into a fixed number of features, with separate index ranges for words and shapes.
WORD_FEATURES, SHAPE_FEATURES = 2**20, 2**16
NUM_FEATURES = WORD_FEATURES + SHAPE_FEATURES
WORD_NGRAMS, SHAPE_NGRAMS = (1, 2), (1, 2, 3)
SHAPE_REPLACEMENTS = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "9"))
CALIBRATION_FOLDS = 8
# Prior slope and intercept for mapping margins to log odds, refined by the calibration examples.
DEFAULT_CALIBRATION = (3.0, 0.0)


@dataclass(frozen=True)
class QualityModel:
    """Linear model that predicts the log odds of good quality from a text's L2-normalised binary features."""

    weights: np.ndarray
    bias: float

    @staticmethod
    def load(spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by `save`."""
        table = spark.read.parquet(path).toArrow()
        return QualityModel(
            np.asarray(table["weights"][0].values), table["bias"][0].as_py()
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory so that later crawls can be scored consistently."""
        weights = pa.ListArray.from_arrays([0, len(self.weights)], self.weights)
        table = pa.table({"weights": weights, "bias": [self.bias]})
        SparkSession.active().createDataFrame(table).write.parquet(path)

    def log_odds(self) -> Column:
        """Return the log odds for the full `text`, or just the bias if it is null or has no words."""

        def compute_log_odds(texts: pa.Array) -> ColumnArrays:
            terms = [
                features.holding(self.weights[features.values]).sums()
                * _l2_scale_factors(features)
                for features in _extract_features(texts)
            ]
            return {"log_odds": self.bias + sum(terms)}

        return apply_text_udf(compute_log_odds, "log_odds double")["log_odds"]

    def score(self) -> Column:
        """Return the probability that `text` is of good quality.

        Null text is scored as an empty string, and texts are never truncated. The score depends on no
        other column or row, so duplicate rows get the same score and empty input gives an empty result.
        """
        return sigmoid(self.log_odds())


def fit_quality(
    examples: DataFrame,
    *,
    cost: float = 1.0,
    max_examples: int = 10_000,
    max_bytes: int = 32 * 2**20,
) -> QualityModel:
    """Train a quality model on `examples` from `get_labelled_texts`, where label 1 means good quality.

    The SVM is trained on at most `max_examples` untruncated texts totalling at most `max_bytes`.
    `cost` (the SVM's C) weights the hinge loss against the L2 penalty. With no examples, every text scores 0.5.
    """
    is_calibration = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    train_examples = examples.where(~is_calibration)
    ratios = log_count_ratios(train_examples)
    labels, features, values = _sample_training_data(
        train_examples, max_examples, max_bytes
    )
    rows = [
        (indices, ratios[indices] * scales) for indices, scales in zip(features, values)
    ]
    weights, bias = dual_coordinate_descent(rows, 2 * labels - 1, NUM_FEATURES, cost)
    uncalibrated_model = QualityModel((weights * ratios).astype(np.float32), bias)
    slope, intercept = _fit_platt_scaling(
        examples.where(is_calibration), uncalibrated_model.log_odds()
    )
    return QualityModel(slope * uncalibrated_model.weights, slope * bias + intercept)


def log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Return the smoothed log ratio of each feature's relative document frequency in good versus bad texts."""

    def count_features(texts: pa.Array, labels: pa.Array) -> ColumnArrays:
        flat_indices = [
            2 * indices.values + np.asarray(labels)[indices.owners()]
            for indices in _extract_features(texts)
        ]
        counts = np.bincount(
            np.concatenate(flat_indices), minlength=2 * NUM_FEATURES
        ).reshape(NUM_FEATURES, 2)
        observed = np.flatnonzero(counts.any(axis=1))
        return {
            "feature": observed,
            "bad": counts[observed, 0],
            "good": counts[observed, 1],
        }

    partial_counts = map_text_batches(
        examples, count_features, "feature int, bad long, good long", "label"
    )
    features, bad_counts, good_counts = map(
        np.asarray,
        partial_counts.groupBy("feature").sum("bad", "good").toArrow().columns,
    )
    n_bad, n_good = examples.agg(
        *(F.count_if(F.col("label") == label) + 1 for label in (0, 1))
    ).first()
    # Smoothing both frequencies equally keeps rare features near 0 regardless of class imbalance.
    smoothing = 1 / min(n_bad, n_good)
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[features] = np.log(
        (good_counts / n_good + smoothing) / (bad_counts / n_bad + smoothing)
    )
    return ratios


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.01,
    max_passes: int = 50,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared norm plus `cost` times the total hinge loss.

    Each row is a sparse vector given as (distinct feature indices, values). `labels` are 1 or -1.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = np.zeros(len(rows))
    curvatures = [values @ values + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_update = 0.0
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = labels[i] * (weights[indices] @ values + bias) - 1
            step = min(max(duals[i] - gradient / curvatures[i], 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[indices] += step * labels[i] * values
                bias += step * labels[i]
                max_update = max(max_update, abs(step) * curvatures[i])
        if max_update < tolerance:
            break
    return weights, float(bias)


def _extract_features(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the distinct word feature indices and distinct shape feature indices of each text."""
    words = split_words(texts)
    vocab_shapes = words.vocabulary
    for pattern, replacement in SHAPE_REPLACEMENTS:
        vocab_shapes = pc.replace_substring_regex(vocab_shapes, pattern, replacement)
    shape_hashes = words.spread(hash_strings(vocab_shapes))
    codes = words.codes.values
    equals_next_word = (codes == np.roll(codes, -1)) & (words.codes.room() > 1)
    shape_hashes.values[equals_next_word] += GOLDEN
    return (
        _hash_ngrams(
            words.spread(hash_strings(pc.utf8_lower(words.vocabulary))),
            WORD_NGRAMS,
            0,
            WORD_FEATURES,
        ),
        _hash_ngrams(shape_hashes, SHAPE_NGRAMS, WORD_FEATURES, SHAPE_FEATURES),
    )


def _hash_ngrams(
    hashes: RaggedArray, ngram_sizes: tuple[int, ...], offset: int, n_features: int
) -> RaggedArray:
    """Hash each text's n-grams to distinct feature indices in `[offset, offset + n_features)`."""
    row_offsets = hashes.owners() * n_features
    keys = np.concatenate(
        [
            row_offsets + (hashes.windows(size).values % n_features).astype(np.int64)
            for size in ngram_sizes
        ]
    )
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return RaggedArray(
        offset + keys % n_features,
        np.searchsorted(keys, np.arange(len(hashes.offsets)) * n_features),
    )


def _l2_scale_factors(features: RaggedArray) -> np.ndarray:
    """Return the factor that L2-normalises each text's binary features, so long texts do not outweigh short ones."""
    return 1 / np.sqrt(np.maximum(features.sizes(), 1))


def _sample_training_data(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> tuple[np.ndarray, list, list]:
    """Sample texts within the row and byte limits and return their labels, feature indices and feature values."""
    keyed_examples = examples.withColumns(
        {"key": F.xxhash64("text", "label"), "size": F.octet_length("text")}
    )
    sampled_rows = bounded_sample(
        keyed_examples.where(F.col("size") <= max_bytes).select("key", "size"),
        max_examples,
    ).collect()
    selected_keys = [
        (row.key,)
        for row, total_bytes in zip(
            sampled_rows, accumulate(row.size for row in sampled_rows)
        )
        if total_bytes <= max_bytes
    ]
    selected_examples = keyed_examples.join(
        F.broadcast(create_local_df(examples.sparkSession, selected_keys, "key long")),
        "key",
        "semi",
    )

    def featurize(texts: pa.Array, keys: pa.Array, labels: pa.Array) -> ColumnArrays:
        words, shapes = _extract_features(texts)
        return {
            "key": keys,
            "label": labels,
            "words": words.to_arrow(),
            "shapes": shapes.to_arrow(),
        }

    schema = "key long, label int, words array<int>, shapes array<int>"
    table = (
        map_text_batches(selected_examples, featurize, schema, "key", "label")
        .toArrow()
        .sort_by("key")
    )
    feature_groups = [
        RaggedArray.from_arrow(table[name].combine_chunks())
        for name in ("words", "shapes")
    ]
    sizes = np.column_stack([group.sizes() for group in feature_groups])
    scales = np.column_stack(
        [_l2_scale_factors(group) for group in feature_groups]
    ).astype(np.float32)
    features = [
        np.concatenate(pair)
        for pair in zip(table["words"].to_numpy(), table["shapes"].to_numpy())
    ]
    return table["label"].to_numpy(), features, list(map(np.repeat, scales, sizes))


def _fit_platt_scaling(examples: DataFrame, margin: Column) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on a margin histogram with at most 2,001 bins."""
    margin_bin = F.round(
        F.greatest(F.least(margin, F.lit(10.0)), F.lit(-10.0)), 2
    ).alias("margin")
    histogram = (
        examples.select(margin_bin, "label")
        .groupBy("margin")
        .agg(F.sum("label"), F.count("*"))
    )
    margins, good_counts, total_counts = map(
        np.asarray, histogram.toArrow().sort_by("margin").columns
    )
    inputs = np.column_stack([margins, np.ones_like(margins)])
    params = np.array(DEFAULT_CALIBRATION)
    # Newton steps use an upper bound on the Hessian to prevent overshooting.
    inverse_hessian = np.linalg.inv(
        inputs.T @ (inputs * total_counts[:, None]) / 4 + np.eye(2)
    )
    for _ in range(1000):
        expected_counts = total_counts * (1 + np.tanh(inputs @ params / 2)) / 2
        params -= inverse_hessian @ (
            inputs.T @ (expected_counts - good_counts) + params - DEFAULT_CALIBRATION
        )
    return float(params[0]), float(params[1])
