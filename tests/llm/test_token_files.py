"""Tests for Huffman coding, and for token files against the tokenizers library."""

import itertools
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.arrays import offsets_from_sizes
from forecourt.llm.huffman import HuffmanCode, code_lengths
from forecourt.llm.queries import token_file_index
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.sources.tables import read_table_with_file_schema
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    collect_by_id,
    documents,
    with_conflicting_columns,
)


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=8), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = code_lengths(np.array([0, *counts]), max_bits).astype(int)
    min_cost = min(
        np.dot(candidate, sorted(counts, reverse=True))
        for candidate in itertools.combinations_with_replacement(
            range(1, max_bits + 1), len(counts)
        )
        if sum(0.5**bits for bits in candidate) <= 1
    )
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() <= 1
    )
    assert lengths[1:] @ counts == min_cost


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode([3, 3, 3, 3, 3, 2, 4, 4], block_symbols=2)
    assert code.codes.tolist() == [
        0b010,
        0b011,
        0b100,
        0b101,
        0b110,
        0b00,
        0b1110,
        0b1111,
    ]
    encoded = code.encode(np.array([5, 7, 0, 6, 1]), np.array([0, 5]))
    assert encoded.data.tolist() == [0b00111101, 0b01110011]
    assert encoded.checkpoints.tolist() == [0, 6, 13]
    assert code.decode_blocks(encoded.data, np.array([6]), np.array([2])).tolist() == [
        0,
        6,
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 39))), st.integers(6, 20), st.integers(1, 9))
def test_encode_decode_round_trip(sequences, max_bits, block_size):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_bits), block_size)
    symbols = np.array([symbol for sequence in sequences for symbol in sequence], int)
    sizes = np.array([len(sequence) for sequence in sequences], int)
    assert np.array_equal(
        code.decode(code.encode(symbols, offsets_from_sizes(sizes)), sizes), symbols
    )


def test_rejects_infeasible_length_limit_and_unencodable_symbol():
    with pytest.raises(ValueError, match="at most 2 bits"):
        code_lengths(np.ones(5), 2)
    with pytest.raises(ValueError, match="no code"):
        HuffmanCode([1, 0]).encode(np.array([1]), np.array([0, 1]))


@pytest.mark.parametrize(
    "tokenizer_file", [WORD_TOKENIZER, BYTE_TOKENIZER], ids=["word", "byte"]
)
def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path, tokenizer_file):
    ids = [50, None, -3, 10**15, 7, 8, 9, 11, 12, 20, 20, 1]
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, ids), "ids", "bits", "shard", "start"
    )
    write_token_files(docs_df, str(tmp_path), 70_000, tokenizer_file)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    expected = []
    for doc_id, text in sorted(
        zip(ids, EDGE_CASE_TEXTS, strict=True), key=lambda row: row[0] or -9
    ):
        tokens = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        expected.append((doc_id, start, len(tokens), tokens))
        start += len(tokens)
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("count", [0, 3])
def test_empty_or_null_corpus_round_trips_and_cannot_be_overwritten(
    spark, tmp_path, count
):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, [None] * count), str(tmp_path), 2)
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), [(i, i, 1, [2]) for i in range(count)]
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), 2)


def test_documents_are_written_in_order_and_compressed_near_entropy_bound(
    spark, data_dir, tmp_path
):
    texts = sorted(
        collect_by_id(
            read_table_with_file_schema(spark, data_dir, "documents"), "text"
        ).items()
    )
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    corpus_tokens = []
    expected = []
    for doc_id, text in texts:
        tokens = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc_id,
                len(corpus_tokens),
                len(tokens),
                zlib.crc32(np.array(tokens, "<u4")),
            )
        )
        corpus_tokens += tokens
    assert_rows_equal(token_file_index(spark, data_dir, str(tmp_path)), expected)

    files = sorted(tmp_path.glob("shards/*.parquet"))
    rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    assert len(files) > 1 and [row["doc_id"] for row in rows] == [
        doc_id for doc_id, _ in texts
    ]
    counts = np.unique(corpus_tokens, return_counts=True)[1]
    entropy = -(counts * np.log2(counts / len(corpus_tokens))).sum()
    assert entropy <= 8 * sum(len(row["bits"]) for row in rows) < 1.02 * entropy
