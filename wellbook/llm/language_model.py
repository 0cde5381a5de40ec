"""Score documents with a recurrent language model trained on the corpus itself.

A text is tokenized into words, with A-Z lower-cased, followed by one end token. The most frequent
words each get a dedicated token. The rest are hashed into groups; each group is a token with its
own embedding and output unit, and its probability is split among its words by smoothed count. The
model is thus a normalized distribution over all training words plus one unknown word, which belongs
to the first group. The word counts grow with the corpus, so they stay in a table and are joined.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from wellbook.llm.adam import Adam
from wellbook.llm.buffers import pack_strings, unpack_strings
from wellbook.llm.class_softmax import END, FIRST_WORD, RARE
from wellbook.llm.gru import Gru
from wellbook.llm.task_sums import TERM_SCHEMA, sum_terms, term
from wellbook.llm.word_index import SelectedWords, JoinedBlock, WordIndex
from wellbook.small_tables import create_local_df
from wellbook.storage.workspace import (
    discarding_intermediates,
    materialize,
    materialize_bucketed,
)

# The end token is represented by the empty string, which never occurs as a word.
_END_OF_DOCUMENT = b""
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Maximum words per bucket for a hash join. Larger buckets use a sort-merge join, which can spill.
_MAX_HASHED_WORDS = 1_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        vocabulary: Number of frequent words that get a dedicated token.
        groups: Number of shared tokens that all other words are hashed into.
        classes: Approximate number of token classes.
        hidden: Size of the hidden state.
        window: Number of steps for truncated backpropagation through time.
        lanes: Batch size, i.e. the number of sequences that a task processes together.
        rounds: Number of training rounds, each over a separate part of the corpus. In a round,
            every shard trains its own copy of the network, and the copies are then averaged.
        shard_tokens: Approximate maximum number of tokens per shard.
        rate: Adam learning rate in the first round; round ``r`` uses ``rate / sqrt(r)``.
        smoothing: Additive smoothing constant for word counts.
        seed: Random seed for weight initialization.
    """

    vocabulary: int = 1024
    groups: int = 256
    classes: int = 30
    hidden: int = 16
    window: int = 16
    lanes: int = 512
    rounds: int = 6
    shard_tokens: int = 1_000_000
    rate: float = 0.01
    smoothing: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Maps frequent ``words`` and hash groups to tokens; ``masses`` are smoothed token counts."""

    words: list[bytes | None]
    token_of_group: np.ndarray
    masses: np.ndarray

    @classmethod
    def build(cls, counts: DataFrame, training: TrainingConfig) -> Vocabulary:
        """Build the vocabulary from word counts.

        The first hash group maps to ``RARE``. Other non-empty groups get ids after the word tokens.
        """
        ranked = counts.orderBy(length("word") > 0, desc("count"), "word")
        # Coalesce so that each bucket's top words are merged in a task rather than on the driver.
        top_words = ranked.limit(training.vocabulary + 1).coalesce(1).collect()
        top_counts = {_END_OF_DOCUMENT: 0} | {
            bytes(word): count for word, count in top_words
        }
        words = list(top_counts)
        words.insert(RARE, None)

        group_totals, group_sizes = np.zeros((2, training.groups), np.int64)
        by_group = counts.groupBy(crc32("word") % training.groups)
        for group, total, size in by_group.agg(F.sum("count"), F.count("*")).collect():
            group_totals[group], group_sizes[group] = total, size
        for word, count in top_words:
            group = zlib.crc32(word) % training.groups
            group_totals[group] -= count
            group_sizes[group] -= 1
        group_masses = group_totals + training.smoothing * group_sizes
        word_masses = np.array(list(top_counts.values())) + training.smoothing
        masses = np.insert(word_masses, RARE, group_masses[0] + training.smoothing)
        nonempty_groups = np.flatnonzero(group_sizes[1:]) + 1
        token_of_group = np.full(training.groups, RARE, np.int32)
        token_of_group[nonempty_groups] = len(words) + np.arange(len(nonempty_groups))
        return cls(
            words, token_of_group, np.append(masses, group_masses[nonempty_groups])
        )

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold a token id."""
        return np.min_scalar_type(len(self.masses))

    def tokens(self, words: pa.Array) -> np.ndarray:
        """Map words from the training text to token ids."""
        hashes = np.fromiter(
            map(zlib.crc32, words.to_numpy(False)), np.uint32, len(words)
        )
        word_tokens = (
            pc.index_in(words, pa.array(self.words)).fill_null(RARE).to_numpy()
        )
        return np.where(
            word_tokens == RARE,
            self.token_of_group[hashes % len(self.token_of_group)],
            word_tokens,
        )

    def with_tokens(self, word_counts: DataFrame) -> DataFrame:
        """Add a ``token`` column to rows of ``word`` and ``count`` (0 for unknown words)."""
        token_lookup = create_local_df(
            word_counts.sparkSession, enumerate(self.words), "token int, word binary"
        )
        group = (crc32("word") % len(self.token_of_group)).cast("int")
        group_token = when(col("count") > 0, lit(self.token_of_group.tolist())[group])
        joined = word_counts.join(broadcast(token_lookup), "word", "left")
        return joined.withColumn("token", coalesce("token", group_token, lit(RARE)))


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its vocabulary, and the ``counts`` of every training word."""

    network: Gru
    vocabulary: Vocabulary
    counts: DataFrame
    training: TrainingConfig
    train_tokens: int
    total_mass: float

    @classmethod
    def train(
        cls,
        corpus: WordIndex,
        learn_from: Callable[[Column], Column] = lambda _: lit(True),
        training: TrainingConfig = TrainingConfig(),
    ) -> LanguageModel:
        """Count the words in the training documents and train the network for one epoch.

        Null and empty texts yield only the end token, long texts are not truncated, and duplicate
        rows each count. With no training documents, the end token and the unknown word each get
        probability 0.5. Documents are assigned to rounds and shards, and sorted within them, by
        hash, so the weights do not depend on how the corpus is partitioned.

        Args:
            corpus: The result of ``index_words``.
            learn_from: Predicate on ``doc_id`` that selects the training documents.
            training: Model size and training hyperparameters.
        """
        block_counts = corpus.scan(learn_from, _count_words, "word binary, count long")
        # Words are already counted per block, so skip the partial aggregation before the shuffle.
        by_word = block_counts.repartition(corpus.buckets, "word").groupBy("word")
        aggregated = by_word.agg(F.sum("count").alias("count"))
        counts = materialize_bucketed([aggregated], "word", corpus.buckets)
        num_tokens, num_distinct = counts.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        vocabulary = Vocabulary.build(counts, training)

        network = Gru(
            _compute_class_edges(vocabulary.masses, training.classes), training.hidden
        )
        network.initialize(vocabulary.masses, training.seed)
        num_shards = num_tokens // (training.rounds * training.shard_tokens) + 1
        with discarding_intermediates():
            encode = partial(_encode_documents, vocabulary)
            encoded = corpus.scan(learn_from, encode, "doc_id long, tokens binary")
            hashed_docs = materialize(
                encoded.select("tokens", xxhash64("*").alias("lot"))
            )
            for round_index in range(training.rounds):
                network = _train_round(
                    hashed_docs,
                    num_shards,
                    network,
                    vocabulary.dtype,
                    training,
                    round_index,
                )
        if num_distinct <= _MAX_HASHED_WORDS * corpus.buckets:
            counts = counts.hint("shuffle_hash")
        total_mass = num_tokens + training.smoothing * (num_distinct + 1)
        return cls(network, vocabulary, counts, training, num_tokens, total_mass)

    def score(self, corpus: WordIndex) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

        ``score`` is the model's log10 probability of the full, untruncated text, and ``base_score``
        is the smoothed unigram baseline. ``n_known`` counts the tokens seen in training. A null or
        empty text yields only the end token. Rows with a null or duplicate id are each scored, and
        empty input gives an empty result.
        """

        def add_counts_and_tokens(entries: DataFrame) -> DataFrame:
            word_counts = entries.join(self.counts, "word", "left").fillna({"count": 0})
            return self.vocabulary.with_tokens(word_counts)

        masses = self.vocabulary.masses
        score_fn = partial(
            _score_block, self.network, self.training, self.total_mass, masses
        )
        return corpus.join(add_counts_and_tokens, score_fn, _SCORE_SCHEMA)


def index_words(documents: DataFrame) -> WordIndex:
    """Tokenize once for both training and scoring. Only ``doc_id`` and ``text`` are read."""
    return WordIndex.build(documents, _tokenize)


def _tokenize(texts: pa.BinaryArray) -> pa.ListArray:
    """Split each text into words, with A-Z lower-cased, and append the empty end token."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).view(pa.string()), "", " "
    )
    words = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_ltrim_whitespace(terminated))
    )
    return words.view(pa.list_(pa.binary()))


def _count_words(blocks: Iterable[SelectedWords]) -> Iterator[pa.RecordBatch]:
    for _, words in blocks:
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        yield pa.record_batch({"word": words.dictionary, "count": counts}).filter(
            counts > 0
        )


def _compute_class_edges(masses: np.ndarray, num_classes: int) -> list[int]:
    """Give ``END`` and ``RARE`` a class each, and bin other tokens by equal total sqrt(mass)."""
    sqrt_masses = np.sqrt(masses[FIRST_WORD:])
    bin_starts = np.searchsorted(
        np.cumsum(sqrt_masses),
        np.linspace(0, sqrt_masses.sum(), num_classes, endpoint=False),
    )
    return sorted({END, RARE, *(FIRST_WORD + bin_starts).tolist(), len(masses)})


def _encode_documents(
    vocabulary: Vocabulary, blocks: Iterable[SelectedWords]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, words in blocks:
        stream = vocabulary.tokens(words.dictionary).astype(vocabulary.dtype)[
            words.indices
        ]
        offsets = np.append(0, np.flatnonzero(stream == END) + 1) * stream.itemsize
        yield pa.record_batch(
            {"doc_id": doc_ids, "tokens": pack_strings(stream.view(np.uint8), offsets)}
        )


def _train_round(
    hashed_docs: DataFrame,
    num_shards: int,
    base_network: Gru,
    dtype: np.dtype,
    training: TrainingConfig,
    round_index: int,
) -> Gru:
    """Train a copy of the network on each shard and average the copies, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        stream = unpack_strings(shard.sort_by("lot")["tokens"].combine_chunks())[
            0
        ].view(dtype)
        network = base_network.with_weights(base_network.weights)
        optimizer = Adam(network.weights, training.rate / math.sqrt(round_index + 1))
        network.train(stream, optimizer, training.window, training.lanes)
        return pa.table(term(len(stream) * np.append(network.weights, 1.0)))

    # Each shard is one partition; shard ids start at 0 in every round.
    shard_id = pmod("lot", lit(training.rounds * num_shards)) - round_index * num_shards
    round_docs = hashed_docs.withColumn("shard", shard_id.cast("int")).filter(
        col("shard").between(0, num_shards - 1)
    )
    shard_weights = (
        round_docs.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, TERM_SCHEMA)
    )
    weighted_sum = sum_terms(shard_weights)
    return (
        base_network.with_weights(weighted_sum[:-1] / weighted_sum[-1])
        if np.ndim(weighted_sum)
        else base_network
    )


def _score_block(
    network: Gru,
    training: TrainingConfig,
    total_mass: float,
    masses: np.ndarray,
    block: JoinedBlock,
) -> pa.Table:
    def sum_by_document(
        token_values: np.ndarray, dtype: type = np.float64
    ) -> np.ndarray:
        return np.add.reduceat(token_values, block.offsets[:-1], dtype=dtype)

    counts, tokens = (block.values[name].to_numpy() for name in ("count", "token"))
    log_mass = np.log10(counts + training.smoothing)
    log_word_given_token = log_mass - np.log10(masses)[tokens]
    log_probs = network.log_probabilities(
        tokens[block.slots], training.window, training.lanes
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": np.diff(block.offsets).astype(np.int64),
            "n_known": sum_by_document((counts > 0)[block.slots], np.int64),
            "base_score": sum_by_document(
                (log_mass - math.log10(total_mass))[block.slots]
            ),
            "score": sum_by_document(log_probs) / math.log(10)
            + sum_by_document(log_word_given_token[block.slots]),
        }
    )
