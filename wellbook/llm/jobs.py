"""Jobs that each run one operator on a full corpus table and return a row-level report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    crc32,
    every,
    isnotnull,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    struct,
    try_sum,
    when,
)

from wellbook.llm import corpus
from wellbook.llm.bpe import ByteBpe
from wellbook.llm.exact_dedup import StreamingDeduplicator
from wellbook.llm.graph_search import GraphIndex
from wellbook.llm.language_model import LanguageModel, index_words
from wellbook.llm.licenses import scan_licenses
from wellbook.llm.nn_descent import NeighbourGraph
from wellbook.llm.periodic_runs import find_periodic_runs, run_report
from wellbook.llm.product_codes import compress
from wellbook.llm.quality import QualityClassifier
from wellbook.llm.simhash import find_near_duplicates
from wellbook.llm.token_store import TokenStore
from wellbook.llm.top_k import top_k
from wellbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    LISTED_RULES_SCHEMA,
    classify_urls,
    mine_rules,
    url_path,
)
from wellbook.llm.vectors import quantize
from wellbook.operators.keys import null_safe_join
from wellbook.small_tables import create_local_df
from wellbook.storage.workspace import materialize, new_scratch_path

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
QUERY_STRIDE, NEIGHBOURS = 50, 5
GRAPH_QUERY_STRIDE, GRAPH_NEIGHBOURS = 20, 20
LANGUAGE_MODEL_FOLDS = 10


def token_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids, then report each offset and checksum from the files."""
    store = TokenStore.write(
        corpus.table(spark, data_dir, "documents"),
        output_dir or new_scratch_path(spark),
        corpus.tokenizer_path(corpus.TOKENIZER_FILE, tokenizer_dir),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its ids and of the decoded bytes."""
    bpe = ByteBpe.from_rank_file(
        spark, corpus.tokenizer_path(corpus.RANK_FILE, tokenizer_dir)
    )
    return bpe.encode(corpus.table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    documents = corpus.table(spark, data_dir, "documents")
    groups = find_near_duplicates(
        documents, corpus.SHINGLE_WORDS, corpus.MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, learning from the trusted documents."""
    documents = corpus.table(spark, data_dir, "documents")
    classifier = QualityClassifier.fit(
        documents, corpus.trusted_documents(spark, data_dir)
    )
    held_out = corpus.held_out(col("doc_id"), corpus.QUALITY_FOLDS).alias("held_out")
    scored = classifier.corpus_scores().select("doc_id", held_out, "score")
    return scored.withColumns(
        {
            "predicted": (col("score") >= corpus.QUALITY_THRESHOLD).cast("int"),
            "prior": lit(classifier.prior).cast("double"),
        }
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to rules mined from labelled pages.

    Pages are joined to labels on the document id at the end of the URL path. A page is labelled as
    blocked if that document is toxic or of low quality.
    """
    pages = corpus.table(spark, data_dir, "pages")
    url_doc_id = regexp_extract(url_path("url"), r"/(\d+)(?:/|\.\w+)?$", 1).try_cast(
        "long"
    )
    should_block = (col("quality") == 0) | (col("toxic") == 1)
    labels = corpus.table(spark, data_dir, "labels").select(
        "doc_id", should_block.alias("blocked")
    )
    labelled = pages.select("url", url_doc_id.alias("doc_id")).join(labels, "doc_id")
    return classify_urls(
        pages,
        create_local_df(spark, URL_RULES, LISTED_RULES_SCHEMA),
        mine_rules(labelled),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours of every 50th embedding by integer inner product."""
    embeddings = corpus.table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k(vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the sources by mixture weight and report the sampled word count per document."""
    sizes = corpus.compute_document_sizes(corpus.table(spark, data_dir, "documents"))
    mixture = corpus.build_default_mixture(sizes)
    epoch_counts = (
        mixture.draw(sizes)
        .groupBy("document")
        .agg(count_distinct("epoch").alias("times"))
    )
    with_epochs = sizes.select(struct("*").alias("document")).join(
        epoch_counts, "document", "left"
    )
    targets = mixture.targets(spark)
    report = null_safe_join(
        with_epochs.select("document.*", "times"), targets, ["source"], "left"
    )
    sampled_words = col("size") * coalesce("times", lit(0))
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate by text and report each document's retained copy. State is in ``output_dir``."""
    source_path = corpus.table_path(data_dir, "documents")
    deduplicator = StreamingDeduplicator(
        spark, source_path, output_dir or new_scratch_path(spark)
    ).catch_up()
    digest = lower(F.hex("digest")).alias("text_sha256")
    return deduplicator.decisions().select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(corpus.table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a model trained on the 90% training split."""
    word_index = index_words(corpus.table(spark, data_dir, "documents"))
    is_held_out = partial(corpus.held_out, folds=LANGUAGE_MODEL_FOLDS)
    model = LanguageModel.train(
        word_index, learn_from=lambda doc_id: ~is_held_out(doc_id)
    )
    return model.score(word_index).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to 16 bytes, and report the error per vector and per label."""
    embeddings = corpus.table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding").alias("vector"), "label"
    )
    codebooks, codes = compress(vectors)
    codes = materialize(codes.select("vec_id", "code", "error", "row.label"))
    total_error = when(every(isnotnull("error")), try_sum("error")).alias("label_error")
    label_errors = materialize(codes.groupBy("label").agg(total_error))
    return null_safe_join(codes, label_errors, ["label"], "left").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest).alias("codebooks_sha256"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours of every 20th embedding by graph search."""
    embeddings = corpus.table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", col("embedding").alias("vector"))
    index = GraphIndex.of(NeighbourGraph.build(vectors, GRAPH_NEIGHBOURS))
    return index.nearest(
        vectors.filter(col("vec_id") % GRAPH_QUERY_STRIDE == 0), GRAPH_NEIGHBOURS
    )


def repeated_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's periodic word runs and a digest of the text with them removed."""
    return run_report(find_periodic_runs(corpus.table(spark, data_dir, "documents")))
