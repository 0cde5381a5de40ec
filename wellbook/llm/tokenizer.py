"""A wrapper for Hugging Face ``tokenizers`` that caches encoded words within a task."""

from __future__ import annotations

import itertools
import json
from collections.abc import Container
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wellbook.llm.buffers import (
    TOKEN_ID,
    cut,
    lengths_to_offsets,
    pack_strings,
    gather_and_concat,
    unpack_strings,
)

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_SEPARATORS, _MARKS = " \n", ".,;:!?"
_WORDS_PER_CALL = 256


class CachingTokenizer:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    Byte-level BPE never merges the last whitespace before a word with the preceding text, or a
    letter with a punctuation mark. Texts are split at those boundaries, and only cache misses are
    passed to the library. Other tokenizer types fall back to encoding whole texts.

    Args:
        tokenizer_json: The serialized tokenizer. Its truncation and padding settings are ignored.
        cache_words: The cache is cleared when it exceeds this many words.
        spell_special: Whether to encode special token strings in a text as ordinary text.
    """

    def __init__(
        self,
        tokenizer_json: str,
        cache_words: int = 2_000_000,
        spell_special: bool = False,
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = spell_special
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_words = cache_words
        self._words = self._word_ids = pa.array([], pa.binary())

        config = json.loads(tokenizer_json)
        self._splits_at_spaces = _is_plain_byte_level(config)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._word_leads = set(range(256)) - set(_WHITESPACE_LEAD_BYTES)
        for token in config["added_tokens"]:
            content_bytes = token["content"].encode()
            self._token_bytes[token["id"]] = len(content_bytes)
            self._word_leads.discard(content_bytes[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._splits_at_spaces:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), lengths_to_offsets(
                [len(ids) for ids in encoded]
            )
        data, offsets = unpack_strings(texts)
        is_word_start = self._word_starts(data, offsets)
        after_letter = _byte_isin(data[:-1], ascii_letters.encode())
        is_word_start[1:] |= after_letter & _byte_isin(data[1:], _MARKS.encode())
        words = cut(data, offsets, is_word_start)
        dict_encoded = words.values.dictionary_encode()
        ids = gather_and_concat(
            self._look_up(dict_encoded.dictionary),
            dict_encoded.indices,
            words.offsets.to_numpy(),
        )
        data, offsets = unpack_strings(ids)
        return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the separators that are followed by a word in the same text."""
        is_word_lead = np.append(_byte_isin(data, self._word_leads), False)
        is_word_lead[offsets] = False
        return _byte_isin(data, _SEPARATORS.encode()) & is_word_lead[1:]

    def _look_up(self, words: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of distinct ``words``, encoding and caching any misses."""
        if len(self._words) > self._cache_words:
            self._words = self._word_ids = pa.array([], pa.binary())
        # Hashing the few requested words and probing with the cache is cheaper than the reverse.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        if len(misses := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, misses])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, self._encode_words(misses)]
            )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode each run of words as one text, then split the ids per word by token byte length."""
        data, offsets = unpack_strings(words)
        continues_run = self._word_starts(data, offsets)[offsets[:-1]]
        continues_run[::_WORDS_PER_CALL] = False
        run_bounds = itertools.pairwise([*offsets[:-1][~continues_run], len(data)])
        ids = np.concatenate(
            [self._ids(data[start:end].tobytes()) for start, end in run_bounds]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pack_strings(ids, token_offsets * TOKEN_ID.itemsize)


def _byte_isin(data: np.ndarray, byte_values: Container[int]) -> np.ndarray:
    lookup_table = bytes(byte in byte_values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether a word's tokens are context-independent and decode to exactly its bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            set(token["content"]) & set(_SEPARATORS + _MARKS) for token in added_tokens
        )
    )
