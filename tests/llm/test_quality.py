"""Tests for the quality classifier, including solver convergence and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbpulse.llm import quality
from curbpulse.llm.quality import (
    QualityModel,
    fit_linear_svm,
    extract_binary_features,
    log_count_ratios,
    train_quality_model,
)
from curbpulse.llm.queries import quality_scores
from curbpulse.sources.tables import read_table, create_small_table
from tests.llm.support import (
    documents,
    sorted_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text with uppercase words and excessive punctuation."""
    return " ".join(f"{word.upper()}?!" for word in generate_text(40, seed).split())


TEXTS = [
    (
        doc_id,
        generate_text(40, doc_id) if doc_id % 4 else generate_low_quality_text(doc_id),
    )
    for doc_id in range(80)
]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]


def train(spark, texts=TEXTS, labels=LABELS, **options) -> QualityModel:
    df = with_clashing_columns(documents(spark, texts), "good", "quality", "features")
    return train_quality_model(
        df, create_small_table(spark, labels, "doc_id bigint, quality int"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["one two", "two", "", "two two three four five six seven", " "]
    features, offsets = extract_binary_features(pa.array(texts))
    assert [
        text_features.tolist() for text_features in np.split(features, offsets[1:-1])
    ] == [extract_binary_features(pa.array([text]))[0].tolist() for text in texts]


def test_log_count_ratios_favour_class_containing_feature():
    examples = [np.array(features) for features in ([0, 2], [0, 2, 3], [1, 2], [1, 2])]
    positive, negative, shared, singleton = log_count_ratios(
        examples, np.array([True, True, False, False])
    )[:4]
    assert (
        positive == pytest.approx(np.log(5))
        and negative == pytest.approx(-np.log(5))
        and shared == singleton == 0
    )


def test_coordinate_descent_minimizes_regularized_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-7)
    monkeypatch.setattr(quality, "MAX_EPOCHS", 5000)
    rng = np.random.default_rng(1)
    feature_mask = rng.random((30, 6)) < 0.7
    scales = rng.normal(size=6)
    labels = rng.random(30) < 0.5
    vectors = np.column_stack(
        [
            feature_mask
            * scales
            / np.linalg.norm(feature_mask * scales, axis=1)[:, None],
            np.ones(30),
        ]
    )

    def loss(weights):
        return (
            weights @ weights / 2
            + np.maximum(0, 1 - np.where(labels, 1, -1) * (vectors @ weights)).sum()
        )

    fitted_weights = np.append(
        *fit_linear_svm(
            [np.flatnonzero(row) for row in feature_mask], scales, labels, 1.0
        )
    )
    assert all(
        loss(fitted_weights + rng.normal(size=7) * 0.01) > loss(fitted_weights) - 1e-6
        for _ in range(2000)
    )


def test_scores_and_filters_edge_case_rows(spark, model):
    high_quality_rows = [
        (None, generate_text(30, 100)),
        (1, generate_text(9, 101)),
        (1, generate_text(9, 101)),
        (2, generate_text(100_000, 102)),
    ]
    df = with_clashing_columns(
        documents(spark, [*high_quality_rows, (3, generate_low_quality_text(103))]),
        "score",
    )
    filtered_df = model.keep_good(df)
    assert filtered_df.columns == df.columns and sorted_rows(
        filtered_df.select("doc_id", "text")
    ) == sorted_rows(high_quality_rows)
    blank_scores = (
        documents(spark, [(1, None), (2, ""), (3, " \n")])
        .select(model.score("text"))
        .collect()
    )
    assert [row[0] for row in blank_scores] == [
        pytest.approx(1 / (1 + np.exp(-quality.STEEPNESS * model.bias)))
    ] * 3
    assert model.keep_good(documents(spark, [])).collect() == []


def test_training_ignores_invalid_and_duplicate_labels(spark, model):
    texts = [
        *TEXTS,
        *TEXTS[:9],
        (None, "no id"),
        (90, "no label"),
        (91, "two labels"),
        (92, "strange label"),
    ]
    labels = [
        *LABELS,
        *LABELS[:9],
        (None, 0),
        (90, None),
        (91, 0),
        (91, 1),
        (92, 7),
        (93, 0),
    ]
    assert np.array_equal(train(spark, texts, labels).weights, model.weights)


@pytest.mark.parametrize(
    "labels, side", [([], 0), ([(1, 1), (2, 1)], 1), ([(0, 0)], -1)]
)
def test_fewer_than_two_classes_yield_constant_prediction(spark, labels, side):
    scores = (
        train(spark, labels=labels)
        .score_batch(pa.array([generate_text(9, 1), generate_low_quality_text(1), ""]))
        .to_numpy()
    )
    assert set(np.sign(scores - 0.5)) == {side}


def test_training_respects_max_training_rows(spark, monkeypatch):
    monkeypatch.setattr(
        QualityModel, "from_examples", lambda examples, labels, cost: len(examples)
    )
    assert train(spark, max_training_rows=25) == 25


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    texts = pa.array([text for _, text in TEXTS])
    assert QualityModel.load(spark, f"{tmp_path}/model").score_batch(
        texts
    ) == model.score_batch(texts)


def test_quality_scores_query_predicts_held_out_labels_without_leakage(
    spark, medium, tmp_path
):
    rows = {row.doc_id: row for row in quality_scores(spark, medium).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    labels = read_table_rows(medium, "labels", "doc_id", "quality")
    held_out = {doc_id: label for doc_id, label in labels if rows[doc_id].held_out}
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    rows[doc_id].predicted == label
                    for doc_id, label in held_out.items()
                    if label == target_class
                ]
            )
            > 0.9
        )

    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    flipped_label = F.when(
        F.col("doc_id").isin(list(held_out)), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    read_table(spark, medium, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted_rows(quality_scores(spark, str(tmp_path))) == sorted_rows(
        rows.values()
    )
