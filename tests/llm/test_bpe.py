"""Tests for streaming BPE encoding and decoding, with the tokenizers library as the reference."""

import hashlib
import itertools
import json
import random
import weakref
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.bpe import StreamCodec, decode_ids, encode_texts, round_trip
from forecourt.llm.bpe_stream import (
    BpeRules,
    StreamDecoder,
    StreamEncoder,
    byte_alphabet,
)
from forecourt.llm.queries import bpe_round_trip
from forecourt.llm.tokenizing import TextEncoder, WordTokenCache, encode_each
from forecourt.session import create_local_dataframe
from forecourt.sources.tables import read_table_with_file_schema
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    collect_by_id,
    documents,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_CHARS = [
    *"'lrestd !\n1Σİ가<|",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{HANGUL JONGSEONG KIYEOK}",
]
EDGE_CASE_CHARS += ["<|endoftext|>", " " * 9, "'" * 9]
TEXTS_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.text(), max_size=40)
LONG_UNBROKEN_TEXTS = [
    generate_text(1, 4000).replace(" ", ""),
    "a" * 9001,
    "!'" * 4000,
    "é" * 5000,
]


@pytest.fixture(
    scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER], ids=["word", "byte"]
)
def codec(request):
    rules = BpeRules(Path(request.param).read_text())
    return rules, StreamDecoder(rules), Tokenizer.from_file(request.param)


def encode_in_chunks(rules, text, chunk_size):
    encoder = StreamEncoder(rules)
    ids = [
        i
        for start in range(0, len(text), chunk_size)
        for i in encoder.feed(text[start : start + chunk_size])
    ]
    return ids + encoder.feed("", final=True)


def build_tokenizer_json(merges):
    tokens = dict.fromkeys([*byte_alphabet(), *map("".join, merges)])
    model = {
        "type": "BPE",
        "vocab": {t: n for n, t in enumerate(tokens)},
        "merges": merges,
    }
    byte_level = dict(
        type="ByteLevel", add_prefix_space=False, trim_offsets=True, use_regex=True
    )
    stages = {"normalizer": None, "decoder": None, "pre_tokenizer": byte_level}
    return json.dumps({"model": model, "added_tokens": [], **stages})


@settings(deadline=None, max_examples=400)
@given(parts=TEXTS_STRATEGY, portion=st.integers(1, 20))
def test_round_trip_matches_reference_for_any_text_and_chunk_size(
    codec, parts, portion
):
    rules, decoder, reference = codec
    ids = reference.encode("".join(parts), add_special_tokens=False).ids
    assert encode_in_chunks(rules, "".join(parts), portion) == ids
    decoded = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
        [], final=True
    )
    assert decoded == reference.decode(ids, skip_special_tokens=False)


def test_encoding_matches_reference_across_unicode(codec):
    rules, _, reference = codec
    code_points = [*range(0x600), *range(0x600, 0xD800, 7), *range(0xE000, 0x33500, 13)]
    texts = [f"a{chr(cp)}b {chr(cp)}!" for cp in code_points]
    encoder = StreamEncoder(rules)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [encoder.feed(text, final=True) for text in texts] == expected


@pytest.mark.parametrize(
    "run", LONG_UNBROKEN_TEXTS, ids=["word", "letter", "signs", "accents"]
)
def test_buffer_stays_bounded_for_text_without_whitespace(codec, run):
    rules, _, reference = codec
    encoder, ids = StreamEncoder(rules), []
    for start in range(0, len(run), 50):
        ids += encoder.feed(run[start : start + 50])
        assert encoder.held <= rules.window + 32
    assert (
        ids + encoder.feed("", True)
        == reference.encode(run, add_special_tokens=False).ids
    )


def test_lookahead_covers_merge_chain_where_last_char_changes_first_token():
    letters = "abcdefghij"
    rules = BpeRules(build_tokenizer_json(list(itertools.pairwise(letters))[::-1]))
    assert rules.lookahead == 9
    assert (
        encode_in_chunks(rules, letters, 1)[0]
        != encode_in_chunks(rules, letters[:-1], 1)[0]
    )


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 12:
        if "".join(pair := rng.choices(tokens[:7], k=2)) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    spec = build_tokenizer_json(merges)
    text = "".join(rng.choices("abc", k=5000))
    assert (
        encode_in_chunks(BpeRules(spec), text, 7)
        == Tokenizer.from_str(spec).encode(text).ids
    )


def test_rejects_merge_list_with_unbounded_lookahead():
    with pytest.raises(ValueError, match="earlier"):
        BpeRules(build_tokenizer_json([("ab", "a"), ("a", "b")]))


def test_decoder_buffers_partial_utf8_and_replaces_invalid_bytes():
    rules = BpeRules(build_tokenizer_json([]))
    decoder = StreamDecoder(rules, readable=True)
    assert [decoder.feed([byte]) for byte in "😀".encode()] == ["", "", "", "😀"]
    assert decoder.feed([0xFF, 0x61, 0xE2, 0x82], True) == b"\xffa\xe2\x82".decode(
        errors="replace"
    )


def test_cache_collisions_and_overflow_do_not_change_token_ids():
    encoder = TextEncoder(Path(WORD_TOKENIZER).read_text())
    encode_cached = partial(
        WordTokenCache(bits=3, max_ids=500), encode=encoder.encode_words
    )
    edge_cases = [
        "",
        "a a\x00 a\x00\x00",
        "y" * 24,
        "y" * 25,
        "y" * 26,
        *EDGE_CASE_TEXTS[5:8],
    ]
    for seed in range(12):
        texts = pa.array([generate_text(seed % 4, 30), *edge_cases])
        assert all(
            map(
                np.array_equal,
                encode_cached(texts),
                encode_each(encoder.encode_all, texts),
            )
        )


@pytest.mark.parametrize("kind", [TextEncoder, StreamCodec])
def test_encoder_and_cache_are_freed_without_cyclic_gc(kind):
    encoder = kind(Path(WORD_TOKENIZER).read_text())
    encoder.encode(pa.array(["some words"]))
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None


def test_batched_word_encoding_matches_per_word_encoding():
    encoder = TextEncoder(Path(WORD_TOKENIZER).read_text())
    words = [
        template.format(chr(cp))
        for cp in range(0x600)
        for template in ("{}", "A{0}{0}'s")
    ]
    for batch in map(
        partial(pa.array, type=pa.string()), (words, [], ["İ"], ["a<|endoftext|>"])
    ):
        expected = encode_each(encoder.encode_all, batch)
        assert all(map(np.array_equal, encoder.encode_words(batch), expected))


@pytest.mark.parametrize("path", [WORD_TOKENIZER, BYTE_TOKENIZER], ids=["word", "byte"])
def test_handles_edge_case_rows_and_conflicting_columns(spark, path):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "token_ids", "N_TOKENS", "decoded"
    )
    reference = Tokenizer.from_file(path)
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    actual = collect_by_id(
        decode_ids(encode_texts(docs, path), path), "token_ids", "n_tokens", "decoded"
    )
    assert actual == {
        n: (i, len(i), reference.decode(i, False)) for n, i in enumerate(ids)
    }
    assert round_trip(documents(spark, []), path).collect() == []


def test_decoding_supports_readable_mode_and_skips_invalid_ids(spark):
    readable_df = round_trip(documents(spark, ["Héllo,  wörld"]), readable=True)
    assert collect_by_id(readable_df, "decoded") == {0: "héllo , wörld "}
    id_lists = [None, [], [None, 0, -4, 10**6, 1]]
    ids_df = create_local_dataframe(spark, enumerate(id_lists), "n int, ids array<int>")
    assert collect_by_id(decode_ids(ids_df, token_ids="ids"), "decoded") == {
        0: "",
        1: "",
        2: '! "',
    }


def test_stored_documents_match_reference_in_single_pass(spark, data_dir):
    reference = Tokenizer.from_file(WORD_TOKENIZER)

    def compute_digests(text):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids, False).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    texts = collect_by_id(
        read_table_with_file_schema(spark, data_dir, "documents"), "text"
    )
    result = bpe_round_trip(spark, data_dir)
    assert collect_by_id(result, *result.columns[1:]) == {
        n: compute_digests(text) for n, text in texts.items()
    }
    assert physical_plan(result).count("by_chunk") == 1
