"""Test aggregation of per-task sums and the caching and shuffling in classifier training."""

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col

from tests.llm.helpers import get_query_plan
from wellbook.llm import pu_learning, quality
from wellbook.llm.text_features import FEATURE_COUNT


@pytest.mark.parametrize(("tasks", "regrouped"), [(3, False), (12, True)])
def test_training_pass_reads_cached_features_and_shuffles_only_with_many_tasks(
    spark, monkeypatch, capsys, tasks, regrouped
):
    features = array_repeat(col("id").cast("float"), FEATURE_COUNT).alias("features")
    corpus_df = spark.range(60, numPartitions=tasks).select(features)
    matrix = np.repeat(np.arange(60.0)[:, None], FEATURE_COUNT, axis=1)
    initial_model = pu_learning.Model.undecided(matrix.mean(axis=0), matrix.std(axis=0))
    original_collect = type(corpus_df).collect
    collect_calls = []

    def spy_collect(df):
        collect_calls.append(
            (get_query_plan(df, capsys), len(result := original_collect(df)))
        )
        return result

    monkeypatch.setattr(type(corpus_df), "collect", spy_collect)
    monkeypatch.setattr(
        pu_learning, "fit", lambda model, _, one_pass, prior: one_pass(model)
    )
    loss = quality._fit_model(initial_model, matrix[:5], corpus_df, 0.5)

    assert loss == pytest.approx(initial_model.summed_loss(matrix) / len(matrix))
    ((plan, partial_sum_count),) = collect_calls
    assert "InMemoryTableScan" in plan
    assert ("Exchange" in plan) == regrouped
    assert partial_sum_count <= 8
    assert not corpus_df.select("features").storageLevel.useMemory
