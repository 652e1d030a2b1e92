"""Tests for decontamination against a brute-force scan. The benchmark items are synthetic."""

import random
import re

import pytest

from forecourt.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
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

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven"


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination_scan(text, items, ngram_size):
    doc_words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        size = min(ngram_size, len(item))
        ngrams = {
            item[start : start + size] for start in range(len(item) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(doc_words))
            if doc_words[start : start + size] in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return len(doc_words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_indexed_bytes", [1 << 20, 300])
def test_single_and_multi_pass_results_match_reference_scan(spark, max_indexed_bytes):
    rng = random.Random(5)

    def generate_random_text(num_words):
        return "".join(
            rng.choice("abCéÉ") + rng.choice([" ", ", ", "_"]) for _ in range(num_words)
        )

    items = [(n, generate_random_text(rng.randint(2, 9))) for n in range(5, 17)]
    items += [(1, None), (2, "?"), (None, "WORD"), (5, "two words"), items[0]]
    items += [(3, EDGE_CASE_TEXTS[-1][-80:])]
    texts = EDGE_CASE_TEXTS + [
        generate_random_text(rng.randint(0, 40)) for _ in range(200)
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "n_words", "SPANS", "_findings", "item_ids"
    )
    result = find_contamination(docs, benchmark(spark, items), 4, max_indexed_bytes)
    expected = {
        n: reference_contamination_scan(text, items, 4) for n, text in enumerate(texts)
    }
    assert collect_by_id(result, "n_words", "n_hit", "item_ids") == expected


def test_ignores_hash_collisions_and_cross_document_matches(spark):
    # The long words have the same length, prefix and suffix, so their hashes collide.
    items = benchmark(spark, [(1, "abcdefghXstuvwxyz"), (2, "red fox")])
    docs = documents(
        spark, ["abcdefghYstuvwxyz", "red", "fox", "abcdefghxstuvwxyz"]
    ).coalesce(1)
    assert collect_by_id(find_contamination(docs, items), "n_hit") == {
        0: 0,
        1: 0,
        2: 0,
        3: 1,
    }


def test_removes_documents_or_spans_without_shuffle(spark):
    nine_word_prefix = BENCHMARK_ITEM.rsplit(" ", 2)[0]
    texts = [
        f"Né 😀: {BENCHMARK_ITEM.upper()}! Mid ({BENCHMARK_ITEM[4:]}) end",
        BENCHMARK_ITEM,
        nine_word_prefix,
        None,
        generate_text(1),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "spans")
    items = benchmark(spark, [(1, BENCHMARK_ITEM)])
    clean_texts = {2: nine_word_prefix, 3: None, 4: generate_text(1)}
    filtered_df = drop_contaminated(docs, items)
    redacted_df = remove_contaminated_spans(docs, items)
    assert collect_by_id(filtered_df, "text") == clean_texts
    assert (
        collect_by_id(redacted_df, "text")
        == {0: "Né 😀: ! Mid () end", 1: ""} | clean_texts
    )
    assert filtered_df.dtypes == redacted_df.dtypes == docs.dtypes
    for plan in map(
        physical_plan, (filtered_df, redacted_df, find_contamination(docs, items))
    ):
        assert "Exchange" not in plan and plan.count("by_chunk") == 1


def test_handles_empty_tables(spark):
    result = find_contamination(
        documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
    )
    assert collect_by_id(result, "n_words", "n_hit", "item_ids") == {0: (11, 0, [])}
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
