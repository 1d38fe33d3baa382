"""Text quality classifier using a linear SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary features for its hashed word and word-shape n-grams. Features are scaled by
their log-count ratio between good and bad texts, and the hinge loss is minimized by dual coordinate descent
(Hsieh et al., 2008). The model is trained on a bounded sample of the labelled rows. It has a fixed size, and
scoring requires no shuffle.
"""

from collections.abc import Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.llm.arrays import (
    combine_hashes,
    to_list_array,
    mix64,
    lengths_to_segment_ids,
    find_run_starts,
    hash_spans,
    unpack_strings,
    find_word_spans,
)
from curbpulse.llm.kernels import map_texts
from curbpulse.llm.rows import DOC_ID, TEXT
from curbpulse.workspace import materialize

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
WORD_GRAMS = (1, 2)
SHAPE_GRAMS = (1, 2, 3, 4, 5, 6)

MAX_TRAINING_ROWS = 10_000
COST = 4.0
MAX_EPOCHS = 50
TOLERANCE = 0.01

# A text on the SVM margin scores about 0.95 or 0.05.
STEEPNESS = 3.0
GOOD_FROM = 0.5


def _compute_word_shapes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    word_hashes: np.ndarray,
    text: np.ndarray,
) -> np.ndarray:
    """Hash each word's shape: the character classes of its first and last byte, or a marker for a consecutive repeat."""
    char_classes = np.arange(256, dtype=np.uint64)
    char_classes[ord("a") : ord("z") + 1] = char_classes[0x80:] = ord("a")
    char_classes[ord("A") : ord("Z") + 1] = ord("A")
    char_classes[ord("0") : ord("9") + 1] = ord("0")
    shapes = char_classes[data[starts]] << 8 | char_classes[data[ends - 1]]
    shapes[1:][(word_hashes[1:] == word_hashes[:-1]) & (text[1:] == text[:-1])] = (
        1 << 16
    )
    return mix64(shapes)


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array with per-text offsets."""
    data, offsets = unpack_strings(texts)
    starts, ends, word_counts = find_word_spans(data, offsets)
    key_type = np.min_scalar_type((len(texts) + 1) << FEATURE_BITS)
    text_idx = lengths_to_segment_ids(word_counts).astype(key_type)
    word_hashes = hash_spans(data, starts, ends)
    keys = []
    for symbols, ngram_sizes in (
        (word_hashes, WORD_GRAMS),
        (_compute_word_shapes(data, starts, ends, word_hashes, text_idx), SHAPE_GRAMS),
    ):
        ngrams = symbols
        for n in range(1, max(ngram_sizes) + 1):
            if n in ngram_sizes:
                start_text_idx = text_idx[: len(ngrams)]
                feature_idx = (ngrams >> (64 - FEATURE_BITS)).astype(key_type)
                keys.append(
                    (start_text_idx << FEATURE_BITS | feature_idx)[
                        start_text_idx == text_idx[n - 1 :]
                    ]
                )
            ngrams = combine_hashes(ngrams[:-1], symbols[n:])
    keys = np.sort(np.concatenate(keys))
    keys = keys[find_run_starts(keys)]
    feature_offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=key_type) << FEATURE_BITS
    )
    return (keys & (FEATURES - 1)).astype(np.int32), feature_offsets


def log_count_ratios(examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return each feature's good-to-bad log-count ratio, or 0 if it occurs in fewer than two texts.

    Both classes are smoothed towards the feature's overall rate, so smoothing does not favour the minority class.
    """
    counts = np.zeros((2, FEATURES))
    for features, is_good in zip(examples, labels):
        counts[int(is_good), features] += 1
    doc_freq = counts.sum(axis=0)
    rates = (counts + (doc_freq + 1) / (len(labels) + 2)) / (
        np.bincount(labels, minlength=2)[:, None] + 1
    )
    return np.where(doc_freq >= 2, np.log(rates[1] / rates[0]), 0.0)


def fit_linear_svm(
    examples: Sequence[np.ndarray], scales: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize ``|w|^2 / 2 + cost * hinge loss``, using dual coordinate descent.

    Each example's features are weighted by ``scales``, L2-normalized, and augmented with a constant 1 for the bias.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(examples))
    norms = [float(np.linalg.norm(scales[features])) for features in examples]
    rng = np.random.default_rng(0)
    active_rows = all_rows = np.arange(len(examples))
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(active_rows):
            features, sign = examples[row], 1.0 if labels[row] else -1.0
            vector = scales[features] / (norms[row] or 1.0)
            gradient = sign * (weights[features] @ vector + bias) - 1
            step = (
                min(max(duals[row] - gradient / (vector @ vector + 1), 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[features] += step * sign * vector
                bias += step * sign
                max_step = max(max_step, abs(step))
        if max_step < TOLERANCE and len(active_rows) == len(all_rows):
            break
        # Shrinking heuristic: iterate over the support vectors until they converge, then recheck all examples.
        active_rows = all_rows if max_step < TOLERANCE else np.flatnonzero(duals)
    return weights, bias


class QualityModel:
    """NBSVM model with a log-count ratio and a weight for each of the ``FEATURES`` hashed n-grams, plus a bias."""

    def __init__(self, ratios: np.ndarray, weights: np.ndarray, bias: float):
        self.ratios = ratios.astype(np.float32)
        self.weights = weights.astype(np.float32)
        self.bias = float(bias)

    @classmethod
    def from_examples(
        cls, examples: Sequence[np.ndarray], labels: np.ndarray, cost: float = COST
    ) -> Self:
        """Fit a model on in-memory features from :func:`extract_binary_features`."""
        ratios = (
            log_count_ratios(examples, labels)
            if len(set(labels)) == 2
            else np.zeros(FEATURES)
        )
        return cls(ratios, *fit_linear_svm(examples, ratios, labels, cost))

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 to 1, where ``GOOD_FROM`` or higher is classified as good.

        The score is suitable for ranking but is not a calibrated probability. Each text is scored independently
        and without truncation. For null or blank text, the score depends only on the bias.
        """
        return map_texts(self.score_batch, text, "double")

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`score` for an in-memory batch of texts."""
        features, offsets = extract_binary_features(texts)
        text_idx = lengths_to_segment_ids(np.diff(offsets))
        ratios = self.ratios[features]
        norms = np.sqrt(np.bincount(text_idx, ratios * ratios, len(texts)))
        dot_products = np.bincount(
            text_idx, ratios * self.weights[features], len(texts)
        )
        margins = dot_products / np.where(norms > 0, norms, 1.0) + self.bias
        return pa.array((1 + np.tanh(STEEPNESS * margins / 2)) / 2)

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Filter to documents that score at least ``GOOD_FROM``, preserving their columns."""
        return documents.filter(self.score(TEXT) >= GOOD_FROM)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new single-row Parquet table."""
        columns = {
            "ratios": [self.ratios],
            "weights": [self.weights],
            "bias": [self.bias],
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        model_table = spark.read.parquet(path).toArrow()
        return cls(
            *(model_table[name].to_numpy()[0] for name in ("ratios", "weights", "bias"))
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    cost: float = COST,
) -> QualityModel:
    """Train on the full texts of at most ``max_training_rows`` labelled documents, sampled by id hash.

    Labels are 1 for good and 0 for bad. Rows with any other label or a null id are ignored, as are ids with
    conflicting labels. Duplicate ids count once. If only one class is present, the model always predicts it.
    If there are no labels, every text scores 0.5.
    """
    valid_labels = labels.select(
        DOC_ID, F.col(label_col).cast("double").alias("good")
    ).filter(F.col("good").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy(DOC_ID)
        .agg(F.avg("good").alias("good"))
        .filter(F.col("good").isin(0, 1))
    )
    matched_labels = consistent_labels.join(
        documents.select(DOC_ID), DOC_ID, "left_semi"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64(DOC_ID), DOC_ID).limit(max_training_rows)
    )
    labelled = documents.select(DOC_ID, TEXT).join(F.broadcast(sampled_labels), DOC_ID)
    texts = labelled.groupBy(DOC_ID, "good").agg(F.max(TEXT).alias(TEXT))
    features = map_texts(
        lambda batch: to_list_array(*extract_binary_features(batch)), TEXT, "array<int>"
    )
    sample = texts.select(DOC_ID, "good", features.alias("features")).toArrow()
    order = np.argsort(sample[DOC_ID].to_numpy())
    return QualityModel.from_examples(
        sample["features"].to_numpy()[order],
        sample["good"].to_numpy()[order] == 1,
        cost,
    )
