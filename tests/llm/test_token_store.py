"""Test the token store against the reference tokenizer and check its on-disk format directly."""

import json
import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)
from wellbook.errors import WellbookError
from wellbook.llm import jobs
from wellbook.llm.planes import compress_planes, decompress_planes
from wellbook.llm.token_store import StoreFormat, TokenStore
from wellbook.llm.tokenizer import CachingTokenizer

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_BPE_PATH = TOKENIZER_DIR / "byte_bpe_50k.json"
REFERENCE_TOKENIZER = Tokenizer.from_file(str(BYTE_BPE_PATH))
CACHING_TOKENIZER = CachingTokenizer(BYTE_BPE_PATH.read_text("utf-8"), cache_words=50)
REFERENCE_SPECIAL_AS_TEXT = Tokenizer.from_file(str(BYTE_BPE_PATH))
REFERENCE_SPECIAL_AS_TEXT.encode_special_tokens = True
CACHING_SPECIAL_AS_TEXT = CachingTokenizer(
    BYTE_BPE_PATH.read_text("utf-8"), 50, spell_special=True
)
FRAGMENTS = [*" \n\n.,!aé1<\u00a0\u2003", "  ", "the", "'s", "<|endoftext|>"]


def expected_documents(rows) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], (row[1] or "").encode())
    )
    encoded = [
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in sorted_rows
    ]
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(sorted_rows, starts, encoded, strict=False)
    ]


def encode_all(tokenizer: CachingTokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@given(st.lists(st.integers(0, 2**32 - 1)), st.sampled_from(["byte", "bit"]))
def test_planes_round_trip(values, unit):
    frames = compress_planes(np.array(values, np.uint32), unit)
    assert decompress_planes(frames, len(values), unit).tolist() == values


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_caching_tokenizer_matches_reference(texts):
    for reference, caching in (
        (REFERENCE_TOKENIZER, CACHING_TOKENIZER),
        (REFERENCE_SPECIAL_AS_TEXT, CACHING_SPECIAL_AS_TEXT),
    ):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_all(caching, texts) == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = (TOKENIZER_DIR / "word_bpe_49k.json").read_text("utf-8")
    texts = EDGE_CASE_TEXTS[1:-1]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_all(CachingTokenizer(tokenizer_json), texts) == [
        encoding.ids for encoding in encodings
    ]


@pytest.mark.parametrize("unit", ["byte", "bit"])
def test_edge_case_rows_round_trip_across_chunks_and_files(spark, tmp_path, unit):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    store_dir = str(tmp_path / "a b%")
    TokenStore.write(
        df, store_dir, str(BYTE_BPE_PATH), StoreFormat(0, 1001, unit), 100_000
    )
    store = TokenStore(spark, store_dir)
    expected = expected_documents(make_edge_case_rows())
    assert_same_rows(store.documents(), expected)
    assert store.index.select("file").distinct().count() > 1

    stream = b"".join(ids for *_, ids in expected)
    segments = store.span(1_000, 3_500).orderBy("start").collect()
    assert b"".join(segment.ids for segment in segments) == stream[4_000:14_000]


def test_data_files_contain_indexed_byte_planes(spark, tmp_path):
    rows = [(1, "the quick brown fox")]
    store = TokenStore.write(documents(spark, rows), str(tmp_path), str(BYTE_BPE_PATH))
    (chunk,) = store.index.collect()
    content = (tmp_path / "data" / chunk.file).read_bytes()
    low_frame_size = chunk.frame_sizes[0]
    ((*_, ids),) = expected_documents(rows)
    assert zstandard.decompress(content[:low_frame_size]) == ids[0::4]
    assert zstandard.decompress(content[low_frame_size:]) == ids[1::4]
    assert (
        json.loads((tmp_path / "manifest.json").read_text())["format"]["unit"] == "byte"
    )

    (tmp_path / "data" / "part-000000-lost.bin").write_bytes(b"left by a lost task")
    assert_same_rows(store.documents(), expected_documents(rows))
    (tmp_path / "data" / chunk.file).write_bytes(content[:-6] + b"\xff" + content[-5:])
    with pytest.raises(Exception, match="checksum"):
        store.documents().collect()
    with pytest.raises(WellbookError, match="already"):
        TokenStore.write(documents(spark, rows), str(tmp_path), str(BYTE_BPE_PATH))


def test_write_interrupted_before_manifest_can_be_retried(spark, tmp_path):
    for rows in ([(1, "first attempt")], [(2, "second attempt")]):
        (tmp_path / "manifest.json").unlink(missing_ok=True)
        store = TokenStore.write(
            documents(spark, rows), str(tmp_path), str(BYTE_BPE_PATH)
        )
    assert_same_rows(store.documents(), expected_documents(rows))


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_same_doc_id_are_split_across_files(spark, tmp_path, doc_id):
    rows = [
        (doc_id, f"Text {n % 150} has an opening that others share. {n}")
        for n in range(600)
    ]
    store = TokenStore.write(
        documents(spark, rows),
        str(tmp_path),
        str(BYTE_BPE_PATH),
        text_bytes_per_file=8_000,
    )
    assert_same_rows(store.documents(), expected_documents(rows))
    assert max(len(chunk.documents) for chunk in store.index.collect()) < len(rows) / 2


def test_special_token_encoded_as_text_does_not_end_document(spark, tmp_path):
    eos_id = REFERENCE_TOKENIZER.token_to_id("<|endoftext|>")
    df = documents(spark, [(1, "a<|endoftext|>b")])
    store = TokenStore.write(
        df, str(tmp_path), str(BYTE_BPE_PATH), StoreFormat(eos_id), spell_special=True
    )
    *ids, last_id = np.frombuffer(store.documents().first().ids, "<u4").tolist()
    assert (last_id, eos_id in ids, REFERENCE_TOKENIZER.decode(ids)) == (
        eos_id,
        False,
        "a<|endoftext|>b",
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = TokenStore.write(documents(spark, []), str(tmp_path), str(BYTE_BPE_PATH))
    assert store.documents().collect() == []


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    stored_docs = expected_documents(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in stored_docs]
    assert_same_rows(jobs.token_store(spark, sample_dir), expected)
