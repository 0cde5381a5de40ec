"""Test the GRU math and validate the language model against unigram counts and held-out text."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.helpers import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    tokenize_words,
)
from wellbook.llm import jobs
from wellbook.llm.class_softmax import END
from wellbook.llm.gru import Gru
from wellbook.llm.language_model import LanguageModel, TrainingConfig, index_words

CLASS_EDGES = [0, 1, 2, 4, 7]
TOKEN_STREAM = np.array([3, 6, 1, END, END, 2, 2, 5, 4, 1, 6, 3, END])


@pytest.fixture
def network():
    num_weights = len(Gru(CLASS_EDGES, 3).weights)
    return Gru(CLASS_EDGES, 3, np.random.default_rng(0).normal(size=num_weights))


def build_word_index(spark, rows):
    return index_words(with_conflicting_columns(documents(spark, rows)))


def unigram_scores(training_rows, rows) -> list[tuple]:
    counts = Counter(
        token for _, text in training_rows for token in [*tokenize_words(text), None]
    )
    total_mass = counts.total() + 0.1 * (len(counts) + 1)
    scores = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize_words(text), None]]
        log_prob = sum(math.log10((count + 0.1) / total_mass) for count in token_counts)
        scores.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), log_prob)
        )
    return scores


def test_gradient_matches_finite_differences(network):
    def loss(weights):
        return (
            -network.with_weights(weights).log_probabilities(TOKEN_STREAM, 20, 1).sum()
        )

    gradient, _ = network.gradient(
        np.roll(TOKEN_STREAM, 1)[:, None], TOKEN_STREAM[:, None], np.zeros((1, 3))
    )
    steps = 1e-6 * np.eye(len(gradient))
    numerical_gradient = [
        (loss(network.weights + step) - loss(network.weights - step)) / 2e-6
        for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize(("window", "lanes"), [(1, 1), (3, 2), (2, 50)])
def test_log_probabilities_are_independent_of_window_and_batch_size(
    network, window, lanes
):
    per_document = [
        network.log_probabilities(tokens, 20, 1)
        for tokens in np.split(TOKEN_STREAM, [4, 5])
    ]
    assert network.log_probabilities(TOKEN_STREAM, window, lanes) == pytest.approx(
        np.concatenate(per_document)
    )


@pytest.mark.parametrize("scale", [1, 100])
def test_next_token_probabilities_sum_to_one(network, scale):
    network = network.with_weights(scale * network.weights)
    log_probs = [
        network.log_probabilities(np.array([5, 2, token, END]), 2, 1)[2]
        for token in range(7)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_learns_word_order(spark):
    rows = [(doc_id, "one two three four five six " * 20) for doc_id in range(200)]
    model = LanguageModel.train(
        build_word_index(spark, rows), training=TrainingConfig(lanes=2, rate=0.03)
    )
    word_orders = map(" ".join, itertools.permutations(["two", "three", "four"]))
    texts = [f"one {order} five six" for order in word_orders]
    original, *permuted = sorted(
        model.score(build_word_index(spark, enumerate(texts))).collect()
    )
    assert all(original.score > row.score + 1 for row in permuted)
    assert all(original.base_score == pytest.approx(row.base_score) for row in permuted)


def test_learns_order_of_out_of_vocabulary_words(spark):
    rows = [(doc_id, "the the one two three four five " * 20) for doc_id in range(200)]
    config = TrainingConfig(vocabulary=1, lanes=2, rate=0.03)
    model = LanguageModel.train(build_word_index(spark, rows), training=config)
    word_orders = map(" ".join, itertools.permutations(["two", "three", "four"]))
    texts = [f"the the one {order} five" for order in word_orders]
    original, *permuted = sorted(
        model.score(build_word_index(spark, enumerate(texts))).collect()
    )
    assert all(original.score > row.score + 1 for row in permuted)
    assert model.vocabulary.masses.sum() == pytest.approx(model.total_mass, abs=1e-6)


def test_handles_edge_case_rows_and_unseen_words(spark):
    rows = [*make_edge_case_rows(), (9, "never seen ONE")]
    model = LanguageModel.train(
        build_word_index(spark, make_edge_case_rows()),
        training=TrainingConfig(vocabulary=5),
    )
    actual = model.score(build_word_index(spark, rows)).collect()
    assert_same_rows(
        [row[:4] for row in actual], unigram_scores(make_edge_case_rows(), rows)
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def reference_log_probability(network: Gru, tokens: list[int]) -> float:
    """Compute the sequence log probability token by token with the standard GRU equations."""

    def log_softmax(logits: np.ndarray, index: int) -> float:
        return logits[index] - np.log(np.exp(logits).sum())

    w, edges = network._w, network.class_edges
    state, total = np.zeros(network.hidden), 0.0
    for previous, token in zip([END, *tokens], tokens, strict=False):
        input_proj = w.embedding[previous] @ w.input + w.bias[:, 0]
        hidden_proj = state @ w.recurrent
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        word_logits, type_logits, class_logits = np.split(
            w.output @ state + w.output_bias[:, 0], [edges[-1], edges[-1] + 3]
        )
        total += log_softmax(type_logits, min(token, 2))
        if token >= 2:
            class_id = np.searchsorted(edges, token, "right") - 1
            total += log_softmax(class_logits, class_id - 2)
            total += log_softmax(
                word_logits[edges[class_id] : edges[class_id + 1]],
                token - edges[class_id],
            )
    return total


def test_scores_match_reference_gru_regardless_of_partitioning(spark, spark_conf):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, rng.randint(1, 300))) for doc_id in range(100)]
    config = TrainingConfig(
        vocabulary=40, groups=8, classes=5, rounds=2, shard_tokens=3000
    )

    def train_and_score(num_partitions: int):
        spark_conf("spark.sql.shuffle.partitions", num_partitions)
        word_index = index_words(documents(spark, rows).repartition(num_partitions))
        model = LanguageModel.train(word_index, training=config)
        return model, [row.score for row in sorted(model.score(word_index).collect())]

    model, scores = train_and_score(1)
    assert train_and_score(16)[1] == pytest.approx(scores, rel=1e-5)

    counts = Counter(
        word.encode() for _, text in rows for word in [*tokenize_words(text), ""]
    )
    for (_, text), score in zip(rows[:10], scores, strict=False):
        words = [word.encode() for word in [*tokenize_words(text), ""]]
        tokens = model.vocabulary.tokens(pa.array(words))
        emission_probs = [
            counts[word] + 0.1 for word in words
        ] / model.vocabulary.masses[tokens]
        expected = (
            reference_log_probability(model.network, list(tokens))
            + np.log(emission_probs).sum()
        )
        assert score == pytest.approx(expected / math.log(10), rel=1e-5)


def test_handles_empty_input(spark):
    model = LanguageModel.train(build_word_index(spark, []))
    assert model.score(build_word_index(spark, [])).collect() == []
    (actual,) = model.score(build_word_index(spark, [(1, "new")])).collect()
    assert actual == pytest.approx((1, 2, 0, 0.0, math.log10(0.25)))


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    scores_pdf = jobs.language_model_scores(spark, sample_dir).toPandas()
    unigram_rows = scores_pdf[
        ["doc_id", "n_tokens", "n_known", "base_score"]
    ].itertuples(index=False)
    assert_same_rows(unigram_rows, unigram_scores(training_rows, rows))
    assert set(scores_pdf.doc_id[~scores_pdf.held_out]) == {
        doc_id for doc_id, _ in training_rows
    }
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert held_out_pdf.score.sum() > 0.98 * held_out_pdf.base_score.sum()
