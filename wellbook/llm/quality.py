"""A document quality classifier trained on trusted documents and unlabelled web text.

Corpus features are extracted once and stay on the executors. Each training iteration is one pass
over them that returns only the summed loss, gradient and Hessian to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    floor,
    isnotnull,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from wellbook.llm import pu_learning
from wellbook.llm.pu_learning import Model
from wellbook.llm.task_sums import sum_over_batches
from wellbook.llm.text_features import FEATURE_COUNT, Lexicon
from wellbook.llm.vectors import to_arrow_array
from wellbook.session import concurrent_jobs
from wellbook.storage.workspace import materialize

_SCORE_BINS = 1000

# Any prior below the true one ranks documents similarly, and prior estimation only needs ranks.
_RANKING_PRIOR = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model, the estimated fraction of good documents, and the corpus features.

    ``described`` holds the features. ``prior`` is ``None`` if there were no positives to train on.
    """

    lexicon: Lexicon
    model: Model
    prior: float | None
    described: DataFrame

    @classmethod
    def fit(
        cls, documents: DataFrame, trusted_df: DataFrame, max_examples: int = 20_000
    ) -> QualityClassifier:
        """Train on positive and unlabelled documents, with no negative labels.

        The prior is estimated from out-of-fold scores: the corpus is split into two folds, each
        scored by a model fitted on the other. The final model is then fitted using that estimate.

        Null, empty and blank texts are excluded from training and score 0. Duplicate rows each
        count as an unlabelled example, whereas a trusted id yields one positive, its first text in
        code point order. Null ids are never trusted, and other columns are ignored. If there is no
        trusted text, ``prior`` is ``None`` and every score is 0.5.

        Args:
            documents: The corpus, with columns ``doc_id`` and ``text``.
            trusted_df: The ``doc_id`` of documents that are known to be good.
            max_examples: Maximum number of positives to train on. They are sampled by hash, so
                reruns are deterministic. Every iteration uses all unlabelled documents.
        """
        texts_df = documents.select("doc_id", "text")
        trusted_ids_df = (
            trusted_df.select("doc_id").distinct().join(texts_df, "doc_id", "semi")
        )
        sampled_ids_df = broadcast(
            trusted_ids_df.orderBy(xxhash64("doc_id")).limit(max_examples)
        )
        examples_df = (
            texts_df.join(sampled_ids_df, "doc_id")
            .groupBy("doc_id")
            .agg(F.min("text").alias("text"))
        )
        examples_df = materialize(examples_df)

        lexicon = Lexicon.of(examples_df)
        features = lexicon.features().alias("features")
        fold_col = pmod(F.hash("doc_id"), lit(2))
        features_df = materialize(texts_df.select("doc_id", features))
        positives = (
            examples_df.select(fold_col.alias("half"), features).toArrow().drop_null()
        )
        if not len(positives):
            return cls(
                lexicon,
                Model.undecided(*np.zeros((2, FEATURE_COUNT))),
                None,
                features_df,
            )
        positive_features = _to_feature_matrix(positives["features"])
        positive_folds = positives["half"].to_numpy()
        corpus_df = features_df.filter(isnotnull("features"))
        initial_model = _initial_model(corpus_df)

        def score_held_out_fold(fold: int) -> np.ndarray:
            model = _fit_model(
                initial_model,
                positive_features[positive_folds != fold],
                corpus_df.filter(fold_col != fold),
                _RANKING_PRIOR,
            )
            return _score_histograms(
                model,
                positive_features[positive_folds == fold],
                corpus_df.filter(fold_col == fold),
            )

        with concurrent_jobs(documents.sparkSession) as submit:
            jobs = [submit(score_held_out_fold, fold) for fold in (0, 1)]
            prior = pu_learning.estimate_prior(*sum(job.result() for job in jobs))
        # Overestimating the prior lets bad text through; underestimating only lowers good scores.
        conservative_prior = prior * max(1 - (len(positive_features) + 1) ** -0.5, 0.5)
        return cls(
            lexicon,
            _fit_model(initial_model, positive_features, corpus_df, conservative_prior),
            prior,
            features_df,
        )

    def corpus_scores(self) -> DataFrame:
        """Return ``doc_id`` and ``score`` for every corpus row, using the precomputed features."""
        return self.described.select(
            "doc_id", self._score(col("features")).alias("score")
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability, from 0 to 1, that the text as a whole is good quality."""
        return self._score(self.lexicon.features(text))

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, preserving all columns."""
        return documents.filter(self.score() >= threshold)

    def _score(self, features: Column) -> Column:
        return lit(0.5) if self.prior is None else _probability(self.model, features)


def _initial_model(corpus_df: DataFrame) -> Model:
    columns = [col("features")[index] for index in range(FEATURE_COUNT)]
    moments_df = corpus_df.agg(
        array(*map(avg, columns)), array(*map(stddev_pop, columns))
    )
    return Model.undecided(*np.array(moments_df.first()))


def _fit_model(
    initial_model: Model, positives: np.ndarray, corpus_df: DataFrame, prior: float
) -> Model:
    if not len(positives):
        return initial_model
    # Every file scan and stage creates a broadcast that holds megabytes of buffers on the driver,
    # and passes run faster than those are freed. Cache the features so all passes share one scan.
    features_df = corpus_df.select("features")
    num_partitions = features_df.rdd.getNumPartitions()

    def compute_unlabelled_loss(model: Model) -> np.ndarray:
        def compute_loss_and_count(batch: pa.RecordBatch) -> np.ndarray:
            return np.append(
                model.summed_loss(_to_feature_matrix(batch["features"])), len(batch)
            )

        totals = sum_over_batches(features_df, compute_loss_and_count, num_partitions)
        return totals[:-1] / totals[-1]

    features_df.persist()
    try:
        return pu_learning.fit(initial_model, positives, compute_unlabelled_loss, prior)
    finally:
        features_df.unpersist()


def _score_histograms(
    model: Model, positives: np.ndarray, corpus_df: DataFrame
) -> np.ndarray:
    """Return score histograms for the positives and for all documents in ``corpus_df``."""
    counts = np.zeros((2, _SCORE_BINS + 1))
    np.add.at(counts[0], (model.probabilities(positives) * _SCORE_BINS).astype(int), 1)
    bins = corpus_df.groupBy(floor(_probability(model, col("features")) * _SCORE_BINS))
    for bin_index, count in bins.count().collect():
        counts[1, bin_index] = count
    return counts


def _probability(model: Model, features: Column) -> Column:
    def predict_quality(batch: pa.Array) -> pa.Array:
        scores = np.zeros(len(batch))
        scores[batch.is_valid().to_numpy(False)] = model.probabilities(
            _to_feature_matrix(batch)
        )
        return pa.array(scores)

    return arrow_udf(predict_quality, "double")(features)


def _to_feature_matrix(features: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return to_arrow_array(features).flatten().to_numpy().reshape(-1, FEATURE_COUNT)
