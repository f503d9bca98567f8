"""Tests for license signatures on known notices, and for the rule engine against a reference with no prefilter."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cordon.llm.license_signatures import PHRASES, SIGNATURES, Signature
from cordon.llm.licenses import scan_licenses
from tests.llm.corpora import (
    to_multiset,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: MIT": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "SPDX-License-Identifier: BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999": ["lgpl-2.1"],
    "GNU Affero General Public License v3": ["agpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version": ["gpl-2.0-or-later"],
    "dual: GPLv3 / MPL 2.0": ["gpl-3.0", "mpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Redistribution and use in source and binary forms, with or without modification": [
        "bsd"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Eclipse Public License - v 2.0": ["epl-2.0"],
    "Tous droits réservés. ALL RIGHTS RESERVED": ["all-rights-reserved"] * 2,
    "This file is not licensed under the Apache License.": [],
    "It is compatible with the GPL.": [],
    "Submit licenses at the summit; a fishing license will do.": [],
}


def normalize_text(text):
    return " ".join(
        [
            "",
            *re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            ),
            "",
        ]
    )


def reference_matches(normalized, rules):
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized):
            yield normalized.count(" ", 0, match.start()), normalized.count(
                " ", 0, match.end()
            ), rule_index, rule


def reference_scan(doc_id, text, rules=SIGNATURES):
    normalized = normalize_text(text)
    matches = sorted(
        reference_matches(normalized, rules),
        key=lambda match: (match[0], -match[1], match[2]),
    )
    detections = [
        (start, end, rule.label, rule.confidence)
        for i, (start, end, _, rule) in enumerate(matches)
        if rule.label
        and not any(
            low < end and start < high and other.priority > rule.priority
            for low, high, _, other in matches
        )
        and not any(
            high >= end and other.priority == rule.priority
            for _, high, _, other in matches[:i]
        )
    ]
    phrases = reference_matches(
        normalized,
        [Signature(label, (), phrase, 0, 0.5) for phrase, label in PHRASES.items()],
    )
    return (
        doc_id,
        normalized.count(" ") - 1,
        sorted((*match[:2], match[3].label, 0.5) for match in phrases),
        detections,
    )


def test_labels_known_license_notices(spark):
    results = (
        scan_licenses(make_docs_df(spark, list(enumerate(LICENSE_NOTICE_CASES))))
        .orderBy("doc_id")
        .collect()
    )
    assert {
        text: [detection.label for detection in row.detections]
        for text, row in zip(LICENSE_NOTICE_CASES, results)
    } == LICENSE_NOTICE_CASES


def test_scan_matches_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        *LICENSE_NOTICE_CASES,
        *" ".join(LICENSE_NOTICE_CASES).split(),
        "MİT license",
        "émit license",
        "mit\u00a0license",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=25))) for doc_id in range(60)
    ] + make_edge_case_rows()
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "words", "matches", "n_words"
    )
    assert to_multiset(scan_licenses(docs).collect()) == to_multiset(
        reference_scan(*row) for row in rows
    )


def test_resolves_overlaps_by_priority_containment_and_rule_order(spark):
    patterns = [
        ("inner", "b c", 1),
        ("outer", "a b c", 1),
        ("twin", "a b c", 1),
        ("next", "c d", 1),
        ("top", "d e", 2),
    ]
    rules = [
        Signature(label, (pattern[0],), pattern, priority, 1.0)
        for label, pattern, priority in patterns
    ]
    results = (
        scan_licenses(make_docs_df(spark, [(1, "a b c d"), (2, "b c d e")]), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert [[detection.label for detection in row.detections] for row in results] == [
        ["outer", "next"],
        ["inner", "top"],
    ]


def test_handles_long_text_of_repeated_notices(spark):
    (row,) = scan_licenses(
        make_docs_df(spark, [(1, "GNU Lesser General Public License. " * 20_000)])
    ).collect()
    assert (row.n_words, len(row.phrases), row.phrases[-1].start) == (
        100_000,
        20_000,
        99_997,
    )
    assert [detection.label for detection in row.detections] == ["lgpl"] * 20_000


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    plan = (
        scan_licenses(make_docs_df(spark, [(1, "x")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert scan_licenses(make_docs_df(spark, [])).collect() == []


def test_has_over_300_signatures_with_unique_patterns():
    assert len({rule.pattern for rule in SIGNATURES}) == len(SIGNATURES) > 300


def test_keyword_prefilter_has_no_false_negatives():
    for rule in SIGNATURES:
        without_lookahead = re.sub(r"\(\?![^)]*\)", "", rule.pattern)

        @settings(
            max_examples=8,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(without_lookahead.replace("[^ ]+", "x"), fullmatch=True))
        def assert_contains_keywords(keywords, match):
            assert all(keyword in f" {match} " for keyword in keywords)

        assert_contains_keywords(rule.keywords)
