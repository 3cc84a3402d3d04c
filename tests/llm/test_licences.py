import re
import textwrap
from itertools import combinations, pairwise
from random import Random

import pytest

from quaywatch.llm.licences import Template, load_templates, scan_licences
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def scan(spark, texts, *args):
    return scan_licences(documents(spark, texts), *args).orderBy("doc_id").collect()


def test_detects_every_template_embedded_as_rewrapped_comment(spark):
    rng, templates = Random(8), load_templates()
    comments = (
        textwrap.indent(textwrap.fill(template.text.upper(), 60), "// ")
        for template in templates
    )
    rows = scan(
        spark,
        [
            f"{generate_text(rng, 3)}\n{comment}\n{generate_text(rng, 3)}"
            for comment in comments
        ],
    )
    assert [(row.licence, row.dice, len(row.matches)) for row in rows] == [
        (template.licence, 1.0, 1) for template in templates
    ]


def test_locates_notices_at_start_and_end_of_long_text(spark):
    notices = [
        "All rights reserved.",
        "This file is licenced under the GNU General Public Licence, version 3.",
    ]
    (row,) = scan(
        spark, [f"{notices[1]} {generate_text(Random(9), 20_000)} {notices[0]}"]
    )
    assert [match.licence for match in row.matches] == [
        "LicenseRef-All-Rights-Reserved",
        "GPL-3.0",
    ]
    assert [
        row.text.encode()[match.start : match.end].decode() for match in row.matches
    ] == notices
    assert row.matches[1].dice == pytest.approx(16 / 19)


def extract_matches(row):
    return [
        (match.licence, match.dice, row.text.encode()[match.start : match.end].decode())
        for match in row.matches
    ]


def test_detects_notices_inside_longer_sentences(spark):
    # The notices and company name are synthetic test data.
    reserved_match = ("LicenseRef-All-Rights-Reserved", 1.0, "all rights reserved")
    gpl_notice = "Licensed under the GNU General Public License, version 3"
    expected = {
        "This project is licensed under the MIT License.": [
            ("MIT", 1.0, "licensed under the MIT License")
        ],
        "This work is licensed under CC BY 4.0.": [
            ("CC-BY-4.0", 1.0, "licensed under CC BY 4.0")
        ],
        "Copyright 2024 Acme Ltd, all rights reserved.": [reserved_match],
        "Our café is licensed under\nthe ISC LİCENSE as of now": [
            ("ISC", 1.0, "licensed under\nthe ISC LİCENSE")
        ],
        f"{gpl_notice}, all rights reserved.": [
            ("GPL-3.0", 1.0, gpl_notice),
            reserved_match,
        ],
    }
    assert {row.text: extract_matches(row) for row in scan(spark, expected)} == expected


def test_locates_every_template_without_sentence_boundaries(spark):
    templates = load_templates()
    filler = generate_text(Random(11), 40).replace(".", "")
    notices = [" ".join(re.findall(r"\w+", template.text)) for template in templates]
    rows = scan(spark, [f"{filler} {notice} {filler}" for notice in notices])
    assert [extract_matches(row) for row in rows] == [
        [(template.licence, 1.0, text)] for template, text in zip(templates, notices)
    ]


def test_notice_prefix_alone_does_not_match(spark):
    # Synthetic notices for licences that have no template.
    texts = [
        "SPDX-License-Identifier: Zlib",
        "This tool is licensed under the Apache License, Version 1.1.",
    ]
    assert [row.matches for row in scan(spark, texts)] == [[], []]


def test_pruning_preserves_best_dice_score(spark):
    rng = Random(10)

    def generate_line(max_words):
        return " ".join(rng.choices("abcde", k=rng.randint(2, max_words)))

    def compute_dice(left, right):
        a, b = (set(pairwise(re.findall(r"\w+", text))) for text in (left, right))
        return 2 * len(a & b) / (len(a) + len(b))

    def find_windows(text, template_text):
        words = text.split()
        bigrams = set(pairwise(template_text.split()))
        spans = (
            words[start:end] for start, end in combinations(range(len(words) + 1), 2)
        )
        return [
            " ".join(span)
            for span in spans
            if len(bigrams.intersection(pairwise(span))) / len(bigrams) >= 0.6
        ]

    templates = [Template(str(i), "made up", generate_line(16)) for i in range(12)]
    for row in scan(
        spark,
        ["\n".join(generate_line(5) for _ in range(6)) for _ in range(80)],
        templates,
        0.6,
    ):
        lines = row.text.split("\n")
        passages = [
            " ".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        ]
        best_score = max(
            compute_dice(passage, template.text)
            for passage in passages
            for template in templates
        )
        if best_score < 0.6:
            scores = (
                compute_dice(window, template.text)
                for template in templates
                for window in find_windows(row.text, template.text)
            )
            best_score = max(scores, default=0)
        assert row.dice == (best_score if best_score >= 0.6 else None)


def test_preserves_edge_case_and_duplicate_rows_with_null_licence(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, "The licence of the inn"], (None, "x"), (3, "one")
    )
    rows = scan_licences(
        add_conflicting_columns(docs_df, "licence matches other")
    ).collect()
    assert [(row.licence, row.dice, row.matches, row.other) for row in rows] == [
        (None, None, [], "clash")
    ] * 11
    assert scan(spark, []) == []


def test_breaks_ties_by_template_order(spark):
    templates = [
        Template(name, "made up", "free to use") for name in ("first", "second")
    ]
    assert scan(spark, ["Free to use."], templates)[0].licence == "first"
