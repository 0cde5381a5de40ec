"""Test positive-unlabeled (PU) learning: risk, class prior estimation and held-out accuracy."""

import random
from string import ascii_letters, ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, nullifzero, when

from tests.compare import assert_same_rows
from tests.llm.helpers import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from wellbook.llm import corpus, jobs, pu_learning
from wellbook.llm.quality import QualityClassifier
from wellbook.small_tables import create_local_df


def fit_classifier(spark, rows, positive_ids, **options) -> QualityClassifier:
    positives_df = create_local_df(
        spark, [(doc_id,) for doc_id in positive_ids], "doc_id long"
    )
    return QualityClassifier.fit(
        with_conflicting_columns(documents(spark, rows)), positives_df, **options
    )


def reference_fit(
    positives: np.ndarray, unlabeled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights by small-step gradient descent on the published non-negative PU risk."""
    weights = avg_weights = np.zeros(positives.shape[1])
    for step in range(40_000):
        positive_probs = 1 / (1 + np.exp(-positives @ weights))
        unlabeled_probs = 1 / (1 + np.exp(-unlabeled @ weights))
        gradient = prior * (positive_probs - 1) @ positives / len(positives)
        if (
            prior * np.log(1 - positive_probs).mean()
            > np.log(1 - unlabeled_probs).mean()
        ):
            gradient += unlabeled_probs @ unlabeled / len(unlabeled)
            gradient -= prior * positive_probs @ positives / len(positives)
        gradient += pu_learning.DECAY / len(positives) ** 0.5 * weights
        weights = weights - (0.05 if step < 30_000 else 0.002) * gradient
        avg_weights = avg_weights + (weights - avg_weights) / 500
    return avg_weights


@pytest.mark.parametrize(("prior", "is_clamped"), [(0.4, False), (0.9, True)])
def test_fit_minimizes_non_negative_risk_in_few_passes(prior, is_clamped):
    rng, loss_calls = np.random.default_rng(0), []
    positives = rng.normal(size=(100, 2))
    unlabeled = np.vstack([rng.normal(size=(150, 2)), rng.normal(3, size=(100, 2))])
    initial_model = pu_learning.Model.undecided(
        unlabeled.mean(axis=0), unlabeled.std(axis=0)
    )

    def loss(model):
        loss_calls.append(model)
        return model.summed_loss(unlabeled) / len(unlabeled)

    model = pu_learning.fit(initial_model, positives, loss, prior)
    expected = reference_fit(
        initial_model.inputs(positives), initial_model.inputs(unlabeled), prior
    )
    assert model.weights == pytest.approx(expected, abs=0.01) and len(loss_calls) <= 12
    negative_risk = loss(model)[0] - prior * model.summed_loss(positives)[0] / len(
        positives
    )
    assert (abs(negative_risk) < 1e-5) == is_clamped


@pytest.mark.parametrize("prior", [0.2, 0.6, 0.9])
def test_estimates_prior_from_overlapping_score_distributions(prior):
    rng = np.random.default_rng(1)
    unlabeled_scores = rng.normal(4 * (rng.random(50_000) < prior))
    histograms = [
        np.histogram(s, 200, (-5, 9))[0]
        for s in (rng.normal(4, size=20_000), unlabeled_scores)
    ]
    assert pu_learning.estimate_prior(*histograms) == pytest.approx(prior, abs=0.02)


def test_learns_to_filter_junk_from_bounded_sample_without_negative_labels(spark):
    rng = random.Random(0)
    clean_rows = [
        (doc_id, generate_text(rng, rng.randint(80, 400))) for doc_id in range(700)
    ]
    junk_rows = [
        (doc_id + 700, text.upper().replace(" ", "!! "))
        for doc_id, text in clean_rows[:300]
    ]
    classifier = fit_classifier(
        spark,
        clean_rows + junk_rows + make_edge_case_rows(),
        [*range(300), 0, None],
        max_examples=250,
    )
    assert classifier.prior == pytest.approx(0.7, abs=0.06)

    input_df = with_conflicting_columns(documents(spark, clean_rows + junk_rows))
    filtered_df = classifier.keep(input_df, corpus.QUALITY_THRESHOLD)
    assert filtered_df.columns == input_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)
    scores = (
        documents(spark, make_edge_case_rows())
        .select("text", classifier.score())
        .collect()
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for text, score in scores if not (text or "").strip()] == [0] * 3


def test_rejects_ciphertext_and_matches_reference_fit_on_full_corpus(spark):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, 150)) for doc_id in range(460)]
    for doc_id, text in rows[400:]:
        shuffled_letters = "".join(rng.sample(ascii_lowercase, 26))
        cipher = str.maketrans(
            ascii_letters, shuffled_letters + shuffled_letters.upper()
        )
        rows[doc_id] = doc_id, text.translate(cipher)
    classifier = fit_classifier(spark, rows, range(150))
    scores = np.array(sorted(classifier.corpus_scores().collect()))[:, 1]
    assert scores[400:].max() < corpus.QUALITY_THRESHOLD <= scores[:400].min()

    features = np.array(
        [row.features for row in sorted(classifier.described.collect())]
    )
    assert classifier.model.center == pytest.approx(features.mean(axis=0))
    assert classifier.model.spread == pytest.approx(features.std(axis=0) + 0.01)
    inputs = classifier.model.inputs(features)
    weights = reference_fit(inputs[:150], inputs, classifier.prior * (1 - 151**-0.5))
    assert scores == pytest.approx(1 / (1 + np.exp(-inputs @ weights)), abs=0.01)


@pytest.mark.parametrize("rows", [[], [(1, "not trusted"), (None, None)]])
def test_scores_are_neutral_without_positive_examples(spark, rows):
    classifier = fit_classifier(spark, rows, [5])
    scores_df = documents(spark, rows).select(classifier.score())
    assert classifier.prior is None
    assert_same_rows(scores_df, [(0.5,)] * len(rows))


def test_single_positive_document_passes_filter(spark):
    rows = [(1, "The only text.")]
    assert (
        fit_classifier(spark, rows, [1])
        .keep(documents(spark, rows), corpus.QUALITY_THRESHOLD)
        .count()
    )


def test_held_out_accuracy(spark, large_dir):
    labels = dict(read_rows(large_dir, "labels", "doc_id", "quality"))
    held_out_rows = jobs.quality_scores(spark, large_dir).filter("held_out").collect()
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        is_correct = [
            row.predicted == label
            for row in held_out_rows
            if labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_scores_depend_only_on_text_and_training_positives(spark, sample_dir, tmp_path):
    labels_df = corpus.table(spark, sample_dir, "labels")
    is_held_out = corpus.held_out(labels_df.doc_id, corpus.QUALITY_FOLDS)
    corrupted_label = when(is_held_out, 1 - col("quality")).otherwise(
        nullifzero("quality")
    )
    labels_df.withColumn("quality", corrupted_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = (
        corpus.table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        jobs.quality_scores(spark, str(tmp_path)),
        jobs.quality_scores(spark, sample_dir),
    )
