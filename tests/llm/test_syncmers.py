"""Tests for closed syncmers and their guarantees against a pure-Python reference."""

import re
from collections import Counter
from functools import reduce
from itertools import pairwise

import pytest
from xxhash import xxh64_intdigest

from forecourt.llm.syncmers import (
    align_fingerprints,
    fingerprint_to_hex,
    fingerprint_documents,
    likeness,
)
from forecourt.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)


def spark_hash(values):
    seed = 42
    for value in values:
        seed = xxh64_intdigest((value % 2**64).to_bytes(8, "little"), seed)
    return seed


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_anchors(text, k, s):
    normalized = re.sub("[漢字かな]", r" \g<0> ", (text or "").lower())
    word_hashes = [xxh64_intdigest(word, 42) for word in normalized.encode().split()]
    padded = [0] * (k - 1) + word_hashes + [0] * (k - 1) if word_hashes else []
    anchors = []
    for start in range(len(padded) - k + 1):
        smers = (
            padded[start + offset : start + offset + s] for offset in range(k - s + 1)
        )
        smer_hashes = [
            to_signed_int64(reduce(lambda *pair: spark_hash(pair), smer))
            for smer in smers
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append(
                (
                    start - (k - 1),
                    to_signed_int64(spark_hash(smer_hashes[:-1:s] + smer_hashes[-1:])),
                )
            )
    return anchors


def align_and_score_pairs(spark, pairs):
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    df = create_local_dataframe(spark, rows, "id long, one string, other string")
    df = fingerprint_documents(
        fingerprint_documents(df, "one", "one"), "other", "other"
    )
    metrics = {
        "likeness": likeness("one", "other"),
        "same": fingerprint_to_hex("one") == fingerprint_to_hex("other"),
    }
    return align_fingerprints(df, "one", "other").withColumns(metrics)


@pytest.mark.parametrize(("k", "s"), [(5, 2), (3, 1), (4, 3)])
def test_anchors_match_reference_and_have_bounded_gaps(spark, k, s):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "a " * 30]), "anchors", "position", "x"
    )
    actual = collect_by_id(fingerprint_documents(docs_df, k=k, s=s), "anchors")
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "a " * 30]):
        assert list(zip(*actual[doc_id], strict=True)) == reference_anchors(text, k, s)
        assert all(b - a <= k - s for a, b in pairwise(actual[doc_id].positions))
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_similarity_reflects_text_overlap(spark):
    body = generate_text("body", 400)
    tail = generate_text("tail", 200)
    other = generate_text("other", 200)
    pairs = [
        (body, body.upper().replace(" ", "\n ")),
        (None, " "),
        (body, other),
        (body, ""),
    ]
    pairs.append((f"{body} {tail}", f"{body} {other}"))
    actual = collect_by_id(align_and_score_pairs(spark, pairs), "likeness", "same")
    assert [actual[i] for i in range(4)] == [
        (1, True),
        (1, True),
        (0, False),
        (0, False),
    ]
    assert actual[4] == (pytest.approx(0.5, abs=0.06), False)


def test_alignment_finds_offset_of_moved_passage(spark):
    passage = generate_text("passage", 100)
    snippet = generate_text("small", 20)
    reordered = f"{snippet} {generate_text('between', 17)} {passage}"
    pairs = [
        (f"{passage} {snippet}", reordered),
        (reordered, passage),
        (f"{snippet} {snippet}", snippet),
    ]
    actual = collect_by_id(
        align_and_score_pairs(spark, [*pairs, (passage, snippet), (None, None)]),
        "alignment",
    )
    for pair_id, (pair, shift) in enumerate(zip(pairs, (37, -37, 0), strict=True)):
        left, right = (
            {h: pos for pos, h in reversed(reference_anchors(text, 5, 2))}
            for text in pair
        )
        votes = Counter(right[h] - left[h] for h in left.keys() & right.keys())
        assert (
            tuple(actual[pair_id]) == (shift, votes[shift]) == votes.most_common(1)[0]
        )
    assert tuple(actual[3]) == tuple(actual[4]) == (None, 0)


def test_plan_has_no_python_udfs_or_shuffles(spark):
    plan = physical_plan(
        fingerprint_documents(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert plan.count("split(") == 1
