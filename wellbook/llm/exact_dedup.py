"""Exact deduplication of a growing document folder, using stateful streaming and built-in functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. Three checkpointed streaming queries run in sequence:

1. *intake* maps each new document to its digest, its id and a locator (file and row index);
2. *state* stores per digest, in RocksDB and without expiry, the row with the smallest id, the
   number of copies, and the locator of the first-seen text;
3. *verify* fetches the text of every later digest match and compares its bytes with the first-seen
   text. A text that differs is recorded as a hash collision rather than a duplicate.

Only texts with matching digests are shuffled, and duplicates are pre-aggregated before they reach
the state store.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    isnull,
    min_by,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wellbook.errors import WellbookError
from wellbook.llm.text import ASCII_SPACE, text_or_empty
from wellbook.session import session_options
from wellbook.storage.files import HadoopFileSystem, join, literal
from wellbook.storage.keyed_table import KeyedTable
from wellbook.storage.workspace import (
    discarding_intermediates,
    materialize,
    new_scratch_path,
)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_OPTIONS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # All state partitions on an executor share one memory budget and do not preallocate disk space.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}

_LOCATOR_TYPE = "struct<file: string, row: long>"
_INPUT_SCHEMA = (
    f"digest binary, doc_id long, locator {_LOCATOR_TYPE}, arrived timestamp"
)
_STATE_SCHEMA = (
    f"digest binary, keeper struct<doc_id: long, locator: {_LOCATOR_TYPE}>, first_seen {_LOCATOR_TYPE}, "
    "copies long"
)
_COLLISION_SCHEMA = f"locator {_LOCATOR_TYPE}, digest binary, text string"

# Locators are looked up as 64-row bitmaps. These limits cap the bitmaps broadcast and the files
# listed in the scan filter; above them, the lookup falls back to a shuffle join or a full scan.
_MAX_BROADCAST_BITMAPS = 200_000
_NAMED_FILES = 1_000


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    whitespace_pattern = rf"[{ASCII_SPACE}]{{2,}}|[\x09-\x0D]"
    return regexp_replace(text_or_empty(text), whitespace_pattern, " ")


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


class StreamingDeduplicator:
    """Incrementally finds exact duplicates among all documents that have landed in ``source``.

    Null text is treated as empty, and long texts are compared in full. Exactly one row is kept per
    duplicate group: the smallest id (nulls last), with ties broken by file and row index, so fully
    identical rows are deduplicated too. Other columns are ignored, and an empty source produces no
    decisions.

    Args:
        spark: The session that runs the queries.
        source: A Parquet file, or a folder of Parquet files that are immutable once written.
        folder: Location of the state and checkpoints. Reusing it resumes the job.
        schema: Source schema, including ``doc_id`` and ``text``; inferred from the files by default.
        digest: Hashes normalised text to binary. Collisions affect performance, not correctness.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        schema: StructType | None = None,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._digest = digest
        fs = HadoopFileSystem(spark)
        source, folder = fs.qualified(source), fs.qualified(folder)
        if any(literal(path) != path for path in (source, folder)):
            raise WellbookError(
                "a file stream would read paths with glob characters repeatedly"
            )
        # A file stream can read a single file only if its path is given as a glob.
        parent, _, name = source.rpartition("/")
        self._source = (
            source if fs.entry(parent, name).is_folder else f"{parent}/{{{name}}}"
        )
        self._schema = schema or spark.read.parquet(self._source).schema
        self._arrivals = join(folder, "arrivals")
        self._state = KeyedTable(
            spark, join(folder, "digests"), ["digest"], _STATE_SCHEMA
        )
        self._collisions = KeyedTable(
            spark, join(folder, "collisions"), [], _COLLISION_SCHEMA
        )

    def catch_up(self) -> StreamingDeduplicator:
        """Process the files that have landed since the last call, or resume an interrupted run."""
        documents = self._stream(self._source, self._schema)
        digests = documents.select(
            self._digest(normalize_whitespace()).alias("digest"),
            col("doc_id").cast("long"),
            _row_locator(documents),
            current_timestamp().alias("arrived"),
        )
        self._run(
            "intake",
            digests.writeStream.format("parquet").option("path", self._arrivals),
        )

        ingested = self._stream(self._arrivals, _INPUT_SCHEMA)
        state = ingested.groupBy("digest").agg(
            _canonical_row(),
            min_by("locator", struct("arrived", "locator")).alias("first_seen"),
            count("*").alias("copies"),
        )
        self._run(
            "state", state.writeStream.outputMode("update").foreachBatch(self._publish)
        )
        self._run("verify", ingested.writeStream.foreachBatch(self._verify))
        return self

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for each source row.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``locator``.
        """
        ingested = (
            self._spark.read.schema(_INPUT_SCHEMA)
            .parquet(self._arrivals)
            .drop("arrived")
        )
        resolved = ingested.join(
            self._splittable(self._state.read().drop("first_seen")), "digest"
        )
        collisions = self._collisions.read()
        if not collisions.isEmpty():
            colliding = ingested.join(collisions, "digest", "semi")
            non_colliding = resolved.join(collisions, "digest", "anti")
            resolved = non_colliding.unionByName(
                _resolve_hash_collisions(colliding, collisions)
            )
        return resolved.select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("copies").alias("group_size"),
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all source columns."""
        return self._fetch(self.decisions().filter("kept")).select("document.*")

    def _splittable(self, state: DataFrame) -> DataFrame:
        """Materialize the state if needed so Spark can split a skewed digest when joining on it.

        Versions from multiple batches are merged by digest, and the join would otherwise be tied
        to that partitioning.
        """
        return materialize(state) if self._state.version > 0 else state

    def _stream(self, path: str, schema: StructType | str) -> DataFrame:
        # Moved files keep their modification time, so never skip a file because of its age.
        return (
            self._spark.readStream.schema(schema)
            .option("maxFileAge", "36500d")
            .parquet(path)
        )

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", join(self._folder, "progress", name)
        )
        with session_options(self._spark, _STATE_OPTIONS):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self._state.version:
            self._state.upsert(batch_df, batch_id)
        else:
            # This batch was already written before a failure, but the state store commits only
            # if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()

    def _verify(self, batch_df: DataFrame, batch_id: int) -> None:
        def fetch_texts(locators: DataFrame) -> DataFrame:
            # The explode stops Spark from pushing the hash below the lookup and hashing every text.
            text = explode(array(normalize_whitespace("document.text"))).alias("text")
            fetched = self._fetch(locators).select("locator", text)
            return fetched.select(
                "locator", self._digest(col("text")).alias("digest"), "text"
            )

        duplicate_digests = (
            self._state.read().filter(col("copies") > 1).select("digest", "first_seen")
        )
        with discarding_intermediates():
            matches = (
                self._splittable(duplicate_digests)
                .join(batch_df, "digest")
                .filter("locator != first_seen")
            )
            matches = materialize(matches.select("locator", "first_seen"))
            first_texts = fetch_texts(
                matches.select(col("first_seen").alias("locator"))
            )
            pairs = fetch_texts(matches).join(
                first_texts.select("digest", first_texts.text.alias("first")), "digest"
            )
            collisions = pairs.filter("text != first").select(
                "locator", "digest", "text"
            )
            self._collisions.upsert(collisions, batch_id)

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Return ``locator`` and ``document`` for each source row referenced by ``locators``."""
        file = col("locator.file")
        word_index = shiftright("locator.row", 6).alias("word")
        bit_mask = expr("shiftleft(1L, int(locator.row % 64))")
        bitmaps = materialize(
            locators.groupBy(file, word_index).agg(bit_or(bit_mask).alias("bits"))
        )
        source = self._spark.read.schema(self._schema).parquet(self._source)
        bitmaps_per_file = dict(bitmaps.groupBy("file").count().take(_NAMED_FILES + 1))
        if len(bitmaps_per_file) <= _NAMED_FILES:
            source = source.filter(
                source.metadataColumn("_metadata").file_path.isin(*bitmaps_per_file)
            )
            if sum(bitmaps_per_file.values()) <= _MAX_BROADCAST_BITMAPS:
                bitmaps = broadcast(bitmaps)
        rows = source.select(_row_locator(source), struct("*").alias("document"))
        joined = rows.select("*", file, word_index).join(bitmaps, ["file", "word"])
        return joined.filter(col("bits").bitwiseAND(bit_mask) != 0).select(
            "locator", "document"
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate a DataFrame, staging it first unless it is a plain scan of a Parquet folder."""
    spark = documents.sparkSession
    if not (source_path := _get_source_folder(documents)):
        source_path = new_scratch_path(spark)
        documents.write.parquet(source_path, compression="zstd")
    deduplicator = StreamingDeduplicator(
        spark, source_path, new_scratch_path(spark), documents.schema
    )
    return deduplicator.catch_up().survivors()


def _get_source_folder(documents: DataFrame) -> str | None:
    """Return the folder to stream from if ``documents`` is a plain scan of it, otherwise None."""
    first_file, *_ = documents.inputFiles() or [""]
    folder = unquote(first_file.rpartition("/")[0])
    if not folder or literal(folder) != folder:
        return None
    # Two scans compare equal only if their path strings match, so try each equivalent form.
    spark = documents.sparkSession
    fs = HadoopFileSystem(documents.sparkSession)
    path_variants = {folder, fs.qualified(folder), urlsplit(folder).path}
    paths = [
        path for path in path_variants if fs.qualified(path) == fs.qualified(folder)
    ]
    scans = map(spark.read.schema(documents.schema).parquet, paths)
    return folder if any(map(documents.sameSemantics, scans)) else None


def _row_locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    locator = struct(metadata.file_path.alias("file"), metadata.row_index.alias("row"))
    return locator.alias("locator")


def _canonical_row() -> Column:
    row = struct("doc_id", "locator")
    return min_by(row, struct(isnull("doc_id"), row)).alias("keeper")


def _resolve_hash_collisions(df: DataFrame, collisions: DataFrame) -> DataFrame:
    """Regroup rows with colliding digests by text, where null represents the first-seen text."""
    with_text = df.join(collisions.drop("digest"), "locator", "left")
    variants = with_text.select(*df.columns, struct("digest", "text").alias("variant"))
    groups = variants.groupBy("variant").agg(
        _canonical_row(), count("*").alias("copies")
    )
    return variants.join(materialize(groups), "variant").drop("variant")
