"""Tests for byte-level BPE: parity with tiktoken on full texts, hand-computed merges and round trips."""

import base64
import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.helpers import (
    documents,
    make_edge_case_rows,
    get_query_plan,
    read_rows,
    with_conflicting_columns,
)
from wellbook.llm import jobs, pretokens
from wellbook.llm.bpe import ByteBpe, _to_document_batches
from wellbook.llm.buffers import lengths_to_offsets
from wellbook.llm.word_index import JoinedBlock
from wellbook.small_tables import create_local_df

RANK_FILE = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"
RANK_LINES = map(bytes.split, RANK_FILE.read_bytes().splitlines())
RANKS = {base64.b64decode(token): int(rank) for token, rank in RANK_LINES}
REFERENCE_ENCODING = tiktoken.Encoding(
    "t", pat_str=pretokens.PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
CLASSES = pretokens.character_classes()
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def split(texts: list[str]) -> list[list[str]]:
    pieces = pretokens.split(
        pa.array([text.encode() for text in texts], pa.binary()), CLASSES
    )
    return pieces.cast(pa.list_(pa.string())).to_pylist()


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe.from_rank_file(spark, str(RANK_FILE))


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.text("  ''strevmldS\n\t1.é½\u00a0\u2003\x1c😀𐐀")))
def test_pretokenization_matches_regex(texts):
    assert split(texts) == [regex.findall(pretokens.PATTERN, text) for text in texts]


@settings(deadline=None)
@given(st.text())
def test_encoding_pretokens_matches_encoding_full_text(text):
    (words,) = split([text])
    assert [
        i for word in words for i in REFERENCE_ENCODING.encode_ordinary(word)
    ] == REFERENCE_ENCODING.encode_ordinary(text)


def test_edge_case_rows_round_trip_without_truncation(spark, bpe, capsys):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    encoded_df = bpe.encode(docs, waves=2, block_bytes=40)
    expected = [
        (
            doc_id,
            len(ids := REFERENCE_ENCODING.encode_ordinary(text or "")),
            pack_token_ids(ids),
            (text or "").encode(),
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(encoded_df.select("*", bpe.decode("ids")), expected)
    assert "Exchange" not in get_query_plan(encoded_df, capsys)


def test_merges_lowest_rank_first_within_word_boundaries(spark):
    merges = {b"bc": 256, b"ab": 257, b"c ": 258, b"abcd": 259, b"abc": 260}
    encoded_df = ByteBpe(spark, SINGLE_BYTE_RANKS | merges).encode(
        documents(spark, [(1, "abc abab")]), 1
    )
    assert encoded_df.first().ids == pack_token_ids([260, ord(" "), 257, 257])


def test_splits_large_block_into_small_batches_at_document_boundaries():
    lengths = [0, 300_000, 0, *[1_000] * 2_000, 0]
    doc_ids = pa.array([None, *range(1, len(lengths))])
    offsets = lengths_to_offsets(lengths)
    slots = np.arange(offsets[-1], dtype=np.uint32) % 7
    values = pa.record_batch(
        {"ids": [pack_token_ids([100 + slot]) for slot in range(7)]}
    )
    table = _to_document_batches(JoinedBlock(doc_ids, offsets, slots, values))
    assert table.to_pydict() == {
        "doc_id": doc_ids.to_pylist(),
        "n_tokens": lengths,
        "ids": [pack_token_ids(ids) for ids in np.split(100 + slots, offsets[1:-1])],
    }
    assert max(batch.nbytes for batch in table.to_batches()) < 2 << 20


def test_decode_handles_unknown_and_null_ids(spark, bpe):
    ids_df = create_local_df(
        spark, [(pack_token_ids([64, 2**32 - 1]),), (None,)], "ids binary"
    )
    assert_same_rows(ids_df.select(bpe.decode("ids")), [("a\ufffd".encode(),), (None,)])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_input_and_null_text(spark, bpe, rows):
    assert_same_rows(bpe.encode(documents(spark, rows), 1), [(1, 0, b"")] * len(rows))


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="byte 0"):
        ByteBpe(spark, {b"a": 0})


def test_job_matches_tiktoken_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        ids = REFERENCE_ENCODING.encode_ordinary(text)
        digests = [
            sha256(content).hexdigest()
            for content in (pack_token_ids(ids), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(jobs.bpe_round_trip(spark, sample_dir), expected)
