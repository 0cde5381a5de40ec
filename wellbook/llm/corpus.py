"""Helpers for reading a folder of corpus tables, and default settings for the built-in jobs.

The tables are ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, ...) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wellbook.llm.mixing import Mixture, source_names
from wellbook.llm.text import word_count
from wellbook.storage.files import join, literal
from wellbook.storage.workspace import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD, QUALITY_FOLDS = 0.3, 5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a corpus table."""
    return join(data_dir, f"{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(literal(table_path(data_dir, name)))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, by default the local ``TOKENIZER_DIR``."""
    return join(folder or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}", name)


def held_out(doc_id: Column, folds: int) -> Column:
    """Return whether an id hashes to the holdout fold, one of ``folds``. False for null ids."""
    return (crc32(doc_id.cast("string")) % folds).eqNullSafe(0)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of documents labelled high quality, excluding the holdout fold."""
    labels = table(spark, data_dir, "labels")
    train_labels = labels.filter(~held_out(labels.doc_id, QUALITY_FOLDS))
    return train_labels.filter(col("quality") == 1).select("doc_id")


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, materialized to avoid recounting."""
    return materialize(documents.select("doc_id", "source", word_count().alias("size")))


def build_default_mixture(sizes: DataFrame) -> Mixture:
    """Plan a mixture the size of the corpus, weighting the sources by ``SOURCE_WEIGHTS``."""
    weights = dict(zip(source_names(sizes), itertools.cycle(SOURCE_WEIGHTS)))
    return Mixture.plan(sizes, weights, share=1.0, max_epochs=MAX_EPOCHS)
