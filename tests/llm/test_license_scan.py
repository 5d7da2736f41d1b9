import random
import re
from re import _parser as regex_syntax

from chargelake.llm.license_scan import scan_licenses
from chargelake.llm.license_signatures import SIGNATURES, Signature
from chargelake.llm.queries import document_licenses
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents_df,
    documents,
    split_ascii_words,
    get_physical_plan,
    generate_prose,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2"
    " of the License, or (at your option) any later version.": "gpl,gpl-2.0-or-later",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "GNU Affero General Public License": "agpl",
    "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0-or-later",
    "Dual: GPLv2 / MPL 2.0": "gpl-2.0,mpl-2.0",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "https://creativecommons.org/licenses/by-nc-sa/2.5/": "cc-by-nc-sa-2.5",
    "Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "to distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
    "to distribute this software for any purpose with or without fee is hereby granted.": "0bsd",
    "The 3-Clause BSD License. All rights reserved.": "all-rights-reserved,bsd-3-clause",
    "This is not licensed under the Mozilla Public License 2.0.": "",
    "It is no longer released under the MIT License but the ISC license.": "isc,mit",
    "Tous droits réservés": "all-rights-reserved",
    "Sie kommt mit dem Apache und einer license": "",
}


def scan_by_brute_force(text: str | None) -> tuple:
    words = split_ascii_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def example(parsed_pattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex."""
    generators = {
        "LITERAL": chr,
        "CATEGORY": lambda _: "7",
        "ASSERT_NOT": lambda _: "",
        "IN": lambda members: example([rng.choice(members)], rng),
        "BRANCH": lambda branch: example(rng.choice(branch[1]), rng),
        "MAX_REPEAT": lambda repeat: example(
            list(repeat[2]) * rng.randint(repeat[0], repeat[0] or 1), rng
        ),
    }
    return "".join(
        generators[str(opcode).replace("MIN_", "MAX_")](argument)
        for opcode, argument in parsed_pattern
    )


def test_base_phrases_match_brute_force(spark, sample_dir):
    edge_cases = [
        None,
        "",
        "CC_BY cc\nby cc-byé écc by",
        "MİT license, mit  LICENSE; mit licenses",
        *NOTICES,
    ]
    texts = edge_cases + [
        text for (text,) in read_sample_rows(sample_dir, "documents", "text")
    ]
    scanned_df = scan_licenses(documents(spark, texts))
    assert_rows(
        scanned_df.select(scanned_df.columns[:6]),
        [(n, *scan_by_brute_force(text)) for n, text in enumerate(texts)],
    )


def test_notices_resolve_to_most_specific_license(spark):
    scanned_df = scan_licenses(
        documents(
            spark,
            [
                f"{generate_prose(1, 9)} {notice} {generate_prose(2, 9)}"
                for notice in NOTICES
            ],
        )
    )
    assert_rows(scanned_df.select("doc_id", "labels"), enumerate(NOTICES.values()))


def test_overlapping_matches_resolve_by_containment_then_priority(spark):
    patterns = {
        "inner": "b",
        "outer": "a b c",
        "first": "y z",
        "crossing": "x y",
        "same": "y z",
        "apart": "w",
    }
    signatures = [
        Signature(label, (pattern[0],), pattern, 0.5)
        for label, pattern in patterns.items()
    ]
    (row,) = scan_licenses(documents(spark, ["a b c b w x y z"]), signatures).collect()
    expected = [(0, 2, "outer"), (3, 3, "inner"), (4, 4, "apart"), (6, 7, "first")]
    assert [
        detection[:3] for detection in row.detections
    ] == expected and row.score == 0.5


def test_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    for signature in SIGNATURES:
        for text in {
            example(regex_syntax.parse(signature.pattern), rng) for _ in range(60)
        }:
            assert re.fullmatch(signature.pattern, text)
            assert set(signature.keywords) & set(
                text.split()
            ), f"{signature.label} is never tried on {text!r}"


def test_every_signature_detects_its_license(spark):
    rng = random.Random(1)
    labeled_signatures = [signature for signature in SIGNATURES if signature.label]
    texts = [
        example(regex_syntax.parse(signature.pattern), rng)
        for signature in labeled_signatures
    ]
    assert len(labeled_signatures) > 300
    for row in scan_licenses(documents(spark, texts)).collect():
        assert labeled_signatures[row.doc_id].label in row.labels.split(","), texts[
            row.doc_id
        ]


def test_long_text_with_many_notices_is_scanned_without_truncation(spark):
    scanned_df = scan_licenses(
        documents(spark, ["cc by nc " * 30_000 + "Zlib License"])
    )
    assert_rows(
        scanned_df.select("n_base", "last_word", "labels"),
        [(30_000, 89_997, "cc-by,cc-by-nc,zlib")],
    )


def test_scan_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "MIT License"), (3, "CC0"), (3, "CC0")]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "labels", "score", "n_words"
    )
    expected = [
        (1, "", 0.0),
        (2, "", 0.0),
        (None, "mit", 0.8),
        (3, "cc0-1.0", 0.8),
        (3, "cc0-1.0", 0.8),
    ]
    assert_rows(scan_licenses(docs_df).select("doc_id", "labels", "score"), expected)
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_plan_has_no_python_udfs_or_shuffle(spark, sample_dir):
    scanned_df = document_licenses(spark, sample_dir)
    assert_no_python_udfs(scanned_df)
    assert "Exchange" not in get_physical_plan(scanned_df)
