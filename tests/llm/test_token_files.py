import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows
from tillroll.llm import tokenizing
from tillroll.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tillroll.llm.token_files import read_token_files, write_token_files


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("count", [0, 1, 511, 513, 70_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 49_408, 2**19])
def test_block_encoding_round_trips(count, vocabulary):
    rng = np.random.default_rng(count)
    ids = (vocabulary - rng.zipf(1.3, count)) % vocabulary
    assert decode_block(encode_block(ids, vocabulary)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_block(ids, 50_000)) / len(ids)

    rng = np.random.default_rng(1)
    assert 6 < bits_per_id(rng.integers(64, size=200_000)) < 6.5
    # The period does not divide the lane length, so lanes benefit from each other's statistics.
    assert bits_per_id(np.tile(rng.permutation(61), 3000)) < 0.5
    # Each ID has several successors, so predicting the next one requires an order-2 context.
    assert bits_per_id(np.tile(rng.integers(64, size=500), 400)) < 1.5


def test_rejects_corrupt_blocks_and_out_of_vocabulary_ids():
    block = encode_block(np.arange(900), 1000)
    for corrupt_block in (
        b"",
        block[:-1],
        block[:99] + bytes([block[99] ^ 1]) + block[100:],
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(np.array([5]), 5)


def test_cached_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = tokenizing.TextEncoder(Path(get_tokenizer_path()).read_text("utf-8"))
    edge_cases = st.sampled_from(
        [" ", "\n", "\x0b", " ", "́", "'s", "Σ", "~", "<|endoftext|>"]
    )

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(st.lists(edge_cases | st.text(max_size=4)).map("".join), max_size=5)
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_matches_tokenizer()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, name):
    rows = [
        *((n * 7 % 61, generate_text(n, 3 * n)) for n in range(61)),
        *EDGE_CASE_ROWS,
    ]
    path = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    write_token_files(
        documents(spark, rows), path, get_tokenizer_path(name), 1, block_bytes=2000
    )
    start, expected = 0, []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc_id, start, len(ids), checksum, ids))
        start += len(ids)
    assert_rows(read_token_files(spark, path), expected)


@pytest.mark.parametrize("doc_id", [7, None])
def test_skewed_doc_id_is_split_across_files_in_text_order(spark, tmp_path, doc_id):
    texts = sorted(generate_text(n, 20) for n in range(60))
    path = str(tmp_path / "tokens")
    docs_df = documents(spark, [(doc_id, text) for text in reversed(texts)])
    write_token_files(docs_df, path, get_tokenizer_path(), 1, part_bytes=2000)
    assert spark.read.parquet(f"{path}/parts").count() >= 4
    encodings = Tokenizer.from_file(get_tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    actual = read_token_files(spark, path).orderBy("start").collect()
    assert [row.ids for row in actual] == [[*encoding.ids, 1] for encoding in encodings]


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), get_tokenizer_path(), 1
    )
    assert_rows(read_token_files(spark, str(tmp_path / "tokens")), [])
