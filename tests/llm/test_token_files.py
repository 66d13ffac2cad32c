"""Tests for token files: agreement with the reference tokenizer and on-disk layout."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.compare import assert_rows, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, frame, prose, stored
from windrow.llm.memo import WordTokenCache
from windrow.llm.queries import token_file_index
from windrow.llm.token_encoder import TokenEncoder
from windrow.llm.token_files import (
    TokenLayout,
    TokenShard,
    read_manifest,
    read_token_files,
    write_token_files,
)

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return TokenEncoder(
        (tokenizer_dir / WORD_TOKENIZER_FILE).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / WORD_TOKENIZER_FILE))


@given(
    st.lists(
        st.text() | st.text(st.characters(max_codepoint=0x30F)) | st.text("sÉß'.&| "),
        min_size=1,
    )
)
def test_encoder_fast_paths_match_reference_tokenizer(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


def _build_token_stream(tokenizer_path, rows, end_id):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0], (r[1] or "").encode())
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER_FILE, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_round_trip_matches_reference_tokenizer(
    spark, odd_docs, tokenizer_dir, tmp_path, name, end_id
):
    encoder = TokenEncoder((tokenizer_dir / name).read_text(encoding="utf-8"))
    output_dir = str(tmp_path / "a folder")
    write_token_files(
        odd_docs, output_dir, encoder, TokenLayout(end_id, sequence_length=100)
    )
    assert_rows(
        read_token_files(spark, output_dir),
        _build_token_stream(tokenizer_dir / name, EDGE_CASE_ROWS, end_id),
    )


def test_shards_and_batches_form_contiguous_token_stream(
    spark, encoder, tokenizer_dir, tmp_path
):
    rows = [(n * 7919 % 301, f"## {prose(n % 40, n)}") for n in range(300)] + [
        (150, "7" * 600_000)
    ]
    layout = TokenLayout(end_id=2, pad_id=9, sequence_length=64, shard_tokens=500)
    write_token_files(frame(spark, rows), str(tmp_path), encoder, layout)
    expected = list(_build_token_stream(tokenizer_dir / WORD_TOKENIZER_FILE, rows, 2))
    assert sorted(collect_rows(read_token_files(spark, str(tmp_path)))) == expected

    paths = collect_rows(
        read_manifest(spark, str(tmp_path)).orderBy("start").select("path")
    )
    sequences = [sequence for (path,) in paths for sequence in TokenShard(path)]
    ids, attention_mask, doc_start_mask, doc_ids = (
        np.concatenate([s[name] for s in sequences]) for name in sequences[0]
    )
    assert len(paths) > 4 and {
        len(sequence["input_ids"]) for sequence in sequences
    } == {64}
    assert ids.dtype == np.uint16 and set(ids[~attention_mask]) == {9}
    assert ids[attention_mask].tolist() == [
        token for *_, tokens in expected for token in tokens
    ]
    assert list(zip(doc_ids, np.flatnonzero(doc_start_mask[attention_mask]))) == [
        row[:2] for row in expected
    ]


def test_shard_supports_zero_copy_random_access(spark, encoder, tmp_path):
    write_token_files(
        frame(spark, [(1, prose(20_000, 0))]), str(tmp_path), encoder, TokenLayout(2)
    )
    (path,) = tmp_path.glob("*.arrow")
    shard = TokenShard(str(path))
    views = [
        shard[index]["input_ids"].to_numpy(zero_copy_only=True) for index in (5, 0, -1)
    ]
    assert np.shares_memory(views[0], shard[5]["input_ids"].to_numpy())
    # After its eight magic bytes, the file is also a valid Arrow IPC stream.
    streamed_ids = pa.ipc.open_stream(path.read_bytes()[8:]).read_all()["input_ids"]
    assert [view.tolist() for view in views] == [
        streamed_ids[index].as_py() for index in (5, 0, -1)
    ]


def test_ignores_orphaned_shards_and_rejects_overwrite(spark, encoder, tmp_path):
    docs_df = frame(spark, [(1, "text")])
    write_token_files(docs_df, str(tmp_path), encoder, TokenLayout(2))
    shutil.copy(*tmp_path.glob("*.arrow"), tmp_path / "tokens-000000-0000-lost.arrow")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs_df, str(tmp_path), encoder, TokenLayout(2))
    assert read_token_files(spark, str(tmp_path)).count() == 1


def test_empty_input_round_trip(spark, no_docs, encoder, tmp_path):
    write_token_files(no_docs, str(tmp_path), encoder, TokenLayout(2))
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []


def test_cache_eviction_does_not_change_token_ids():
    cache = WordTokenCache(capacity=150)
    miss_counts = []

    def encode_words(words):
        miss_counts.append(len(words))
        return pa.array(map(list, words.to_pylist()), pa.list_(pa.int32()))

    for text in ("a b a c", "c a d", "e f g h i j a", "j a b"):
        ids, _ = cache.encode(pa.array(text.split()), encode_words)
        assert bytes(ids.tolist()).decode() == text.replace(" ", "")
    assert miss_counts == [3, 1, 6, 1]


def test_token_file_index_matches_reference_on_sample_data(
    spark, data_dir, tokenizer_dir
):
    rows = stored(data_dir / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (*index_fields, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for *index_fields, ids in _build_token_stream(
            tokenizer_dir / WORD_TOKENIZER_FILE, rows, 2
        )
    ]
    assert_rows(token_file_index(spark, data_dir / "sf0.001"), expected)
