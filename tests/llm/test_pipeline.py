"""Test the pipeline end to end on a synthetic corpus with injected junk and duplicates."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.helpers import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wellbook.llm import corpus
from wellbook.llm.bpe import ByteBpe
from wellbook.small_tables import create_local_df

CLEAN, JUNK = range(100, 400), range(400, 460)
COPIES = range(500, 520)
NEAR_COPIES = range(600, 620)
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def write_corpus(spark, corpus_dir, rows, positive_ids) -> list[str]:
    rows_with_source = [
        (i, text, ["web", "web", "books", None][(i or 0) % 4]) for i, text in rows
    ]
    docs_df = with_conflicting_columns(
        create_local_df(
            spark, rows_with_source, "doc_id long, text string, source string"
        )
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = create_local_df(
        spark, [(doc_id, 1) for doc_id in positive_ids], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return docs_df.columns


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the pipeline and return the corpus directory, input columns and each stage's output."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(200, 600)) for _ in CLEAN]
    rows = [
        *zip(CLEAN, texts, strict=True),
        *make_edge_case_rows(),
        (CLEAN[0], texts[0]),
    ]
    for ids, transform in (
        (JUNK, lambda text: text.replace(" ", "### ")),
        (COPIES, lambda text: text.replace(" ", "\t", 1)),
        (NEAR_COPIES, lambda text: text[0].lower() + text[1:]),
    ):
        rows += zip(ids, map(transform, texts), strict=False)
    columns = write_corpus(spark, corpus_dir, rows, CLEAN[::2])
    corpus_pipeline.run(spark, str(corpus_dir), str(corpus_dir / "out"))
    stage_dfs = [
        spark.read.parquet(str(path))
        for path in sorted(corpus_dir.glob("out/*/attempt-1"))
    ]
    return corpus_dir, columns, stage_dfs


def count_doc_ids(df) -> Counter:
    return Counter(
        row.doc_id for row in df.filter("doc_id BETWEEN 100 AND 999").collect()
    )


def test_each_filter_removes_exactly_its_injected_rows(finished):
    _, columns, (filtered_df, exact_dedup_df, near_dedup_df, mixed_df, _) = finished
    assert count_doc_ids(filtered_df) == Counter(
        [CLEAN[0], *CLEAN, *COPIES, *NEAR_COPIES]
    )
    assert count_doc_ids(exact_dedup_df) == Counter([*CLEAN, *NEAR_COPIES])
    assert count_doc_ids(near_dedup_df) == Counter(CLEAN)
    assert [
        df.columns for df in (filtered_df, exact_dedup_df, near_dedup_df, mixed_df)
    ] == [columns] * 4


def test_mix_matches_source_weights_and_is_fully_encoded(spark, finished):
    *_, mixed_df, encoded_df = finished[2]
    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += len((row.text or "").split())
    proportions = [
        word_counts[source] / word_counts.total() for source in ("books", "web", None)
    ]
    assert proportions == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.01)

    bpe = ByteBpe.from_rank_file(spark, corpus.tokenizer_path(corpus.RANK_FILE))
    decoded_df = encoded_df.select("doc_id", bpe.decode("ids").cast("string"))
    assert_same_rows(decoded_df, mixed_df.select("doc_id", "text").fillna(""))
    digests_df = mixed_df.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)")
    assert_same_rows(encoded_df.select("doc_id", "decoded_sha256"), digests_df)


def test_rerun_skips_completed_stages(spark, finished):
    corpus_dir, _, stage_dfs = finished
    (corpus_dir / "out" / "5_bpe_encode" / "attempt-1" / "_FINISHED").unlink()
    assert_same_rows(
        corpus_pipeline.run(spark, str(corpus_dir), str(corpus_dir / "out")),
        stage_dfs[-1],
    )
    assert [path.parent.name for path in corpus_dir.glob("out/*/attempt-2")] == [
        "5_bpe_encode"
    ]


@pytest.mark.parametrize(
    "name", ["quality_classifier", "simhash_near_dedup", "bpe_encode"]
)
def test_udfs_receive_texts_and_ids_in_small_arrow_batches(
    spark, tmp_path, monkeypatch, request, name
):
    request.addfinalizer(lambda: spark.conf.unset(BATCH_SETTING))
    bytes_received = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)
    arrow_udf = F.arrow_udf

    def instrumented_arrow_udf(function, result_type):
        def record_batch_size(column):
            bytes_received.add(column.nbytes)
            oversized_batches.add(int(column.nbytes > 3 << 20))
            return function(column)

        return arrow_udf(record_batch_size, result_type)

    monkeypatch.setattr(F, "arrow_udf", instrumented_arrow_udf)
    write_corpus(spark, tmp_path, [], range(20))
    text = concat(lit(generate_text(random.Random(0), 5_000)), col("id").cast("string"))
    docs_df = spark.range(200, numPartitions=1).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    result_df.write.parquet(str(tmp_path / "result"))
    assert bytes_received.value > 6 << 20
    assert oversized_batches.value == 0


@pytest.mark.parametrize("own_limit", [None, "1m"])
def test_run_restores_arrow_batch_limit(
    spark, spark_conf, tmp_path, monkeypatch, own_limit
):
    if own_limit:
        spark_conf(BATCH_SETTING, own_limit)
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    write_corpus(spark, tmp_path, [(1, "one text")], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 1
    assert spark.conf.get(BATCH_SETTING, None) == own_limit


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_handles_corpus_without_labels(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows, [])
    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(encoded_rows) == bool(rows)
    assert {row.doc_id for row in encoded_rows} <= {doc_id for doc_id, _ in rows}
