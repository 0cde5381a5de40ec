"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and covering LSH."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, isnull, min_by, struct

from wellbook.llm.covering import FINGERPRINT_BITS, find_spanning_edges
from wellbook.llm.text import document_key, text_bytes
from wellbook.operators.components import connected_components
from wellbook.operators.keys import keep_first_per_key
from wellbook.storage.workspace import materialize

_SEED = 42


def fingerprint(text: Column | str = "text", shingle_size: int = 3) -> Column:
    """Compute the text's SimHash as a signed 64-bit integer, or 0 if it is null or has no words.

    A-Z are lower-cased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words forms a single shingle. A bit is set if it is set in more than half of
    the shingles' XXH64 hashes, counting duplicates.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return arrow_udf(simhash, "long")(text_bytes(text))


def find_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 3,
    radius: int = 2,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are linked if their Hamming distance is at most ``radius``, and ``component_id`` is
    the smallest id in the connected component. Fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are not
    truncated, and duplicate rows are preserved. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output.
    """
    clusters_df = _cluster_documents(documents, shingle_size, radius, bucket_limit)
    return clusters_df.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 3,
    radius: int = 2,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Keep one full row, the one with the smallest id, per ``find_near_duplicates`` component."""
    clusters_df = _cluster_documents(documents, shingle_size, radius, bucket_limit)
    key_counts_df = clusters_df.groupBy(
        "key", expr("key = leader").alias("leads")
    ).count()
    duplicate_keys_df = materialize(key_counts_df.filter("count > 1 OR NOT leads"))
    keyed_df = documents.select(document_key().alias("key"), struct("*").alias("row"))
    deduplicated_df = keyed_df.join(duplicate_keys_df, "key", "anti")
    # Texts are shuffled only for leaders whose key occurs more than once, to pick a single row.
    if not (duplicate_leaders_df := duplicate_keys_df.filter("leads")).isEmpty():
        deduplicated_df = deduplicated_df.union(
            keep_first_per_key(
                keyed_df.join(duplicate_leaders_df, "key", "semi"), ["key"], ["key"]
            )
        )
    return deduplicated_df.select("row.*")


def _cluster_documents(
    documents: DataFrame, shingle_size: int, radius: int, bucket_limit: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (its component's representative key)."""
    fingerprints_df = materialize(
        documents.select(
            document_key().alias("key"),
            fingerprint("text", shingle_size).alias("fingerprint"),
        )
    )
    min_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(min_key.alias("key"))
    )
    components_df = connected_components(
        find_spanning_edges(distinct_df, radius, bucket_limit)
    )
    linked_df = materialize(
        distinct_df.join(components_df.toDF("fingerprint", "component"), "fingerprint")
    )
    leaders_df = materialize(
        linked_df.groupBy("component").agg(min_key.alias("leader"))
    )
    fingerprint_leaders_df = linked_df.join(leaders_df, "component").select(
        "fingerprint", "leader"
    )
    assignments_df = distinct_df.join(
        fingerprint_leaders_df, "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "key").alias("leader"))
    return fingerprints_df.join(materialize(assignments_df), "fingerprint")


def _fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    window_size = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(window_size)), strict=False)
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )
