"""Tests for licence detection and inheritance. All repositories and owners are synthetic."""

import math
import random
import textwrap

import pytest

from forecourt.llm.licence_templates import RESERVED, TEMPLATES
from forecourt.llm.licences import MIN_SIMILARITY, UNKNOWN, TemplateIndex, scan_licences
from forecourt.session import create_local_dataframe, session_settings
from tests.comparing import assert_rows_equal
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns

INDEX = TemplateIndex(TEMPLATES)
SCHEMA = "doc_id long, repository string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def header(licence):
    licence_text = max((text for name, text in TEMPLATES if name == licence), key=len)
    lines = [
        "Copyright 2020 Acme Ltd.",
        "All rights reserved.",
        "",
        *textwrap.wrap(licence_text, 60),
    ]
    return "/*\n" + "".join(f" * {line}\n" for line in lines) + " */\nint main() {}"


def detect_licence(text):
    match = INDEX.identify(text, MIN_SIMILARITY)
    return match and match.licence


def test_cosine_similarities_match_hand_computed_values():
    index = TemplateIndex([("one", "red fox"), ("two", "red")])
    rare_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    query_norm = math.hypot(1, rare_idf, rare_idf, unseen_idf, unseen_idf)
    expected = [math.hypot(1, rare_idf, rare_idf) / query_norm, 1 / query_norm]
    assert index.cosines("The RED fox runs") == pytest.approx(expected)


@pytest.mark.parametrize("licence", sorted({name for name, _ in TEMPLATES}))
def test_distinguishes_similar_licences_in_wrapped_comment_headers(licence):
    assert detect_licence(header(licence)) == licence


@pytest.mark.parametrize(
    ("line", "licence"),
    [
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Creative Commons Attribution-ShareAlike 4.0 International", "CC-BY-SA-4.0"),
        ("# SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("This code is released under the MIT licence", "MIT"),
        (f"{generate_text(1)}. {APACHE} {generate_text(2)}", "Apache-2.0"),
        ("Copyright 2020 Acme Widget Makers. All rights reserved.", RESERVED),
        ("Sam lost their driving license while studying at MIT.", None),
    ],
)
def test_detects_licence_notice_anywhere_in_text(line, licence):
    assert (
        detect_licence(
            f"{generate_text('before', 5000)}\n{line}\n{generate_text('after')}"
        )
        == licence
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_files_inherit_licence_from_nearest_directory(spark, broadcast_limit):
    cases = [
        ("a", "LICENSE", MIT, "MIT", "LICENSE", False),
        ("a", "main.c", None, "MIT", "LICENSE", True),
        ("a", "./x//y/z.c", "", "MIT", "LICENSE", True),
        ("a", "lib/COPYING.txt", APACHE, "Apache-2.0", "lib/COPYING.txt", False),
        (
            "a",
            "lib/deep/f.c",
            generate_text("long", 100_000),
            "Apache-2.0",
            "lib/COPYING.txt",
            True,
        ),
        ("a", "lib/own.c", header("ISC"), "ISC", "lib/own.c", False),
        ("a", "library/license.py", "pass", "MIT", "LICENSE", True),
        ("a", "odd/LICENCE.md", "Ask first.", UNKNOWN, "odd/LICENCE.md", False),
        ("a", "odd/f.c", "", UNKNOWN, "odd/LICENCE.md", True),
        ("b", "main.c", "", None, None, None),
        ("c", "LICENSE-APACHE", "?", UNKNOWN, "LICENSE-APACHE", False),
        ("c", "LICENSE-MIT", MIT, "MIT", "LICENSE-MIT", False),
        ("c", "f.c", "", "MIT", "LICENSE-MIT", True),
        (None, "f.c", "", None, None, None),
        ("a", None, "", None, None, None),
        (None, None, MIT, "MIT", None, False),
    ] * 2
    files = create_local_dataframe(spark, [(None, *case[:3]) for case in cases], SCHEMA)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        result = scan_licences(
            with_conflicting_columns(files, "licence", "folder", "own", "above")
        )
        assert_rows_equal(
            result.drop("doc_id", "similarity"), [c[:2] + c[3:] for c in cases]
        )


def test_custom_template_matches_without_english_licence_keywords(spark):
    # Synthetic licence text.
    licence_text = "Jeder darf dieses Werk ÄNDERN und unentgeltlich weitergeben"
    texts = [
        f"{generate_text(1)}\n{licence_text}\n{generate_text(2)}",
        licence_text.replace(" Werk ", "\n\nWerk "),
        generate_text(3),
    ]
    files = create_local_dataframe(
        spark, [(n, "a", f"{n}.c", text) for n, text in enumerate(texts)], SCHEMA
    )
    actual = collect_by_id(
        scan_licences(files, [("Frei", licence_text)]), "licence", "similarity"
    )
    assert actual == {
        0: ("Frei", pytest.approx(1)),
        1: ("Frei", pytest.approx(1)),
        2: (None, None),
    }


@pytest.mark.parametrize("min_similarity", [0.3, MIN_SIMILARITY, 0.95])
def test_never_skips_lines_meeting_similarity_threshold(min_similarity):
    rng = random.Random(0)
    for _, text in TEMPLATES * 3:
        line = " ".join(word for word in text.split() if rng.random() < 0.7)
        meets_threshold = INDEX.cosines(line).max() >= min_similarity
        assert (
            INDEX.identify(line, min_similarity) is not None
        ) == meets_threshold, line


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_local_dataframe(spark, [], SCHEMA)).collect() == []
