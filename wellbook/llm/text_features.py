"""Quality classifier features: surface statistics and n-gram document frequencies."""

from __future__ import annotations

import math
import operator
import string
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from wellbook.llm.task_sums import sum_over_batches
from wellbook.llm.text import text_bytes

# Byte classes whose fractions are used as features. Letters of any script make up the remainder.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "\"'()-/",
    "#$%&*+<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES], float
)

# Byte trigrams, words and word bigrams each get a hash table with 2**_HASH_BITS buckets.
_GRAM_KINDS, _HASH_BITS = 3, 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Smoothing term that keeps the log of a zero document frequency finite.
_STRANGEST = 0.01

# Must match the seed of Spark's xxhash64.
_SEED = 42

FEATURE_COUNT = len(_BYTE_CLASSES) + 6 + _GRAM_KINDS


@dataclass(frozen=True)
class Lexicon:
    """N-gram document frequencies for a reference corpus of high-quality texts.

    Attributes:
        holders: Document counts, indexed by n-gram type and hash bucket.
        texts: Hashes of the reference texts.
    """

    holders: np.ndarray
    texts: frozenset[int]

    @classmethod
    def of(cls, reference_df: DataFrame) -> Lexicon:
        """Build a lexicon from the deduplicated ``text`` column of a bounded number of rows."""

        def count_doc_freqs(batch: pa.RecordBatch) -> np.ndarray:
            doc_freqs = np.zeros((_GRAM_KINDS, 1 << _HASH_BITS), np.int32)
            for text in batch["text"]:
                for table, buckets in zip(
                    doc_freqs, _hash_ngrams(text.as_py()), strict=True
                ):
                    table[buckets] += 1
            return doc_freqs

        distinct_df = reference_df.select(text_bytes().alias("text")).distinct()
        doc_freqs = np.zeros(_GRAM_KINDS << _HASH_BITS) + sum_over_batches(
            distinct_df, count_doc_freqs
        )
        hash_rows = reference_df.select(xxhash64(text_bytes())).collect()
        text_hashes = frozenset(signed_hash % 2**64 for (signed_hash,) in hash_rows)
        return cls(doc_freqs.astype(np.int32).reshape(_GRAM_KINDS, -1), text_hashes)

    def features(self, text: Column | str = "text") -> Column:
        """Return language-agnostic float features for the full text, or null if it has no words.

        The features are, in order: the fractions of seven byte classes; the fractions of words that
        repeat an earlier word, repeat the previous word, and equal the most frequent word; the
        fraction of duplicate lines; the word count and mean word length; and, for each n-gram type,
        the mean relative document frequency of the text's n-grams. Document frequencies are
        leave-one-out: a text that is in the lexicon does not count towards its own features.
        """

        def extract_features(texts: pa.Array) -> pa.Array:
            features = [self._features(text.as_py()) for text in texts]
            return pa.array(features, pa.list_(pa.float32()))

        return arrow_udf(extract_features, "array<float>")(text_bytes(text))

    def _features(self, text: bytes) -> list[float] | None:
        if not (words := text.split()):
            return None
        in_lexicon = xxhash.xxh64_intdigest(text, _SEED) in self.texts
        num_other_texts = max(len(self.texts) - in_lexicon, 1)
        mean_doc_freqs = (
            (table.take(buckets).sum() / len(buckets) - in_lexicon) / num_other_texts
            for table, buckets in zip(self.holders, _hash_ngrams(text), strict=True)
        )
        return [
            *_surface_features(text, words),
            *(math.log(freq + _STRANGEST) for freq in mean_doc_freqs),
        ]


def _hash_ngrams(text: bytes) -> list[np.ndarray]:
    """Return the hash buckets of the byte trigrams, words and word bigrams, with A-Z lowercased."""
    lowercased = text.lower()
    data = np.frombuffer(b" %b " % lowercased, np.uint8).astype(np.uint32)
    word_hashes = np.fromiter(map(zlib.crc32, [b"", *lowercased.split()]), np.uint32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    bigrams = word_hashes[:-1] * 31 + word_hashes[1:]
    return [
        ngrams * _HASH_MULTIPLIER >> 32 - _HASH_BITS
        for ngrams in (trigrams, word_hashes[1:], bigrams)
    ]


def _surface_features(text: bytes, words: list[bytes]) -> list[float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_counts = Counter(words)
    lines = [line for line in text.splitlines() if line.strip()]
    fractions = (
        *(_BYTE_CLASS_MASKS @ byte_counts / len(text)),
        1 - len(word_counts) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        max(word_counts.values()) / len(words),
        1 - len(set(lines)) / len(lines),
    )
    # The square root stabilizes the variance across small and large fractions.
    return [
        *map(math.sqrt, fractions),
        math.log1p(len(words)),
        math.log(len(text) / len(words)),
    ]
