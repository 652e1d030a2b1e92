"""Tests for SimHash fingerprints and pivot search against a brute-force reference."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from forecourt.llm.pivot_search import find_close_pairs, link_fingerprints
from forecourt.llm.queries import simhash_components
from forecourt.llm.simhash import drop_near_duplicates, cluster_near_duplicates, simhash
from forecourt.session import create_local_dataframe, session_settings
from forecourt.sources.tables import read_table_with_file_schema
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_hamming_pairs(fingerprints, max_distance=3):
    values = np.array(fingerprints, np.uint64)
    return {
        (i, j)
        for j, value in enumerate(values)
        for i in np.flatnonzero(
            np.bitwise_count(values[:j] ^ value) <= max_distance
        ).tolist()
    }


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.fixture(scope="module")
def crowd():
    """Return random fingerprints, a dense cluster, and chains with steps of three and four bits."""
    rng = random.Random(1)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(600))]
    values += [flip_bits(values[2], rng.randint(1, 4)) for _ in range(600)]
    for step in range(300):
        values.append(flip_bits(values[-1], 3 if step % 10 else 4))
    return list(dict.fromkeys(values))


def test_simhash_matches_reference():
    for text in EDGE_CASE_TEXTS[1:] + ["a b c d", "a a a a a b"]:
        assert simhash(text.encode()) % (1 << 64) == reference_simhash(text)


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_pivot_search_finds_all_close_pairs(crowd, distance):
    batches = find_close_pairs(
        np.array(crowd, np.uint64), np.zeros(len(crowd)), distance
    )
    actual = [
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch, strict=True)
    ]
    assert sorted(actual) == sorted(reference_hamming_pairs(crowd, distance))


def test_splitting_oversized_cells_preserves_components(spark, crowd):
    signed = np.array(crowd, np.uint64).view(np.int64).tolist()
    nodes_df = create_local_dataframe(
        spark, enumerate(signed), "node long, fingerprint long"
    )
    edges = link_fingerprints(nodes_df, 3, cell_rows=100).collect()
    expected = reference_connected_components(
        len(crowd), reference_hamming_pairs(crowd)
    )
    assert reference_connected_components(len(crowd), edges) == expected


def test_document_clusters_match_brute_force(spark, large_data_dir):
    texts = sorted(
        collect_by_id(
            read_table_with_file_schema(spark, large_data_dir, "documents"), "text"
        ).items()
    )
    fingerprints = [reference_simhash(text) for _, text in texts]
    labels = reference_connected_components(
        len(texts), reference_hamming_pairs(fingerprints)
    )
    assert len(set(labels)) < len(set(fingerprints)) < len(texts)
    assert_rows_equal(
        simhash_components(spark, large_data_dir),
        [
            (texts[i][0], f"{fingerprints[i]:016x}", texts[label][0])
            for i, label in enumerate(labels)
        ],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text("long", 120_000)
    rows = [
        (5, None, 3),
        (3, " ", 3),
        (7, long_text, 7),
        (8, long_text + " end", 7),
        (None, long_text, 7),
    ]
    rows += [(9, "twice", 9), (9, "twice", 9), (9, "same id", 9), (None, "no id", None)]
    ids, texts, _ = zip(*rows, strict=True)
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "fingerprint", "component", "_row", "node"
    )
    clusters_df = cluster_near_duplicates(docs_df).select("doc_id", "component_id")
    assert_rows_equal(
        clusters_df, [(doc_id, component) for doc_id, _, component in rows]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [rows[i][:2] for i in (1, 2, 5, 7, 8)]
    )


def test_texts_are_shuffled_once_with_broadcast_disabled(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(documents(spark, ["a b", "A B", "c"]))
        # Expect one shuffle for the texts and one for the IDs of the retained rows.
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\(\S*_row", physical_plan(deduped_df)
                )
            )
            == 2
        )
        assert_rows_equal(deduped_df, [(0, "a b"), (2, "c")])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
