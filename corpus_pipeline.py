"""Convert raw documents to token ids: quality filtering, deduplication, source mixing, tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
Columns other than ``doc_id``, ``text`` and ``source`` pass through every stage except the last,
regardless of their names. Texts are never truncated or modified, and empty input gives empty output.

Stages that send text to Python workers set an Arrow batch size limit on the session, unless one is
already configured. They leave it set because their results are evaluated lazily; ``run`` restores
the original setting.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from wellbook.llm import corpus
from wellbook.llm.bpe import ByteBpe
from wellbook.llm.exact_dedup import drop_exact_duplicates
from wellbook.llm.quality import QualityClassifier
from wellbook.llm.simhash import drop_near_duplicates
from wellbook.session import build_session, session_options
from wellbook.storage.files import HadoopFileSystem, join, literal
from wellbook.storage.workspace import discarding_intermediates, new_scratch_path

_FINISHED = "_FINISHED"

# Half the encoder's default block size, since executors still hold memory from earlier stages.
_ENCODING_BLOCK_BYTES = 10 << 20

# Each Arrow batch is copied several times off-heap, and executors and their Python workers retain
# that memory for all later stages. Spark's default limit is 64 MB per batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def _get_arrow_batch_limit(spark: SparkSession) -> str:
    return spark.conf.get(_BATCH_SETTING, _BATCH_BYTES)


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    spark.conf.set(_BATCH_SETTING, _get_arrow_batch_limit(spark))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Null, empty and blank texts are dropped, and identical texts get the same decision. If no
    document has a positive label, the classifier cannot be trained and all documents are kept.
    """
    _set_arrow_batch_limit(spark)
    classifier = QualityClassifier.fit(docs, corpus.trusted_documents(spark, sf_dir))
    return classifier.keep(docs, corpus.QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id (nulls last).

    Null text is treated as empty, and fully identical rows count as duplicates.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster.

    Null, empty and blank texts form one cluster, and fully identical rows count as duplicates.
    """
    _set_arrow_batch_limit(spark)
    return drop_near_duplicates(docs, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting one row per draw under the original id.

    A null source is treated as a separate source, null text counts as zero words, and rows with
    the same id are sampled together.
    """
    return (
        corpus.build_default_mixture(corpus.compute_document_sizes(docs))
        .draw(docs)
        .select("document.*")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row into ``doc_id``, ``n_tokens`` and packed ``ids``.

    Duplicate rows and null ids are included, and null or empty text produces no tokens. The token
    ids are also decoded and hashed into ``decoded_sha256``, so consumers can verify the round trip
    against the digest of the original text.
    """
    _set_arrow_batch_limit(spark)
    bpe = ByteBpe.from_rank_file(spark, corpus.tokenizer_path(corpus.RANK_FILE))
    encoded_df = bpe.encode(docs, block_bytes=_ENCODING_BLOCK_BYTES)
    return encoded_df.withColumn("decoded_sha256", sha2(bpe.decode("ids"), 256))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written as Parquet under ``output_dir`` and read back for the next stage.
    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    base_dir = output_dir or new_scratch_path(spark)
    fs = HadoopFileSystem(spark)
    arrow_conf = {_BATCH_SETTING: _get_arrow_batch_limit(spark)}
    docs = corpus.table(spark, sf_dir, "documents")
    for stage_number, (stage_name, stage) in enumerate(STAGES, 1):
        stage_dir = join(base_dir, f"{stage_number}_{stage_name}")
        if completed_attempts := fs.marked_folders(stage_dir, _FINISHED):
            attempt_dir = join(stage_dir, completed_attempts[0])
        else:
            attempt_dir = join(stage_dir, f"attempt-{len(fs.names(stage_dir)) + 1}")
            with discarding_intermediates(), session_options(spark, arrow_conf):
                stage(spark, docs, sf_dir).write.parquet(
                    attempt_dir, compression="zstd"
                )
            fs.write_text(join(attempt_dir, _FINISHED), "")
        docs = spark.read.parquet(literal(attempt_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder for the result of every stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
