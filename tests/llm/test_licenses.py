from __future__ import annotations

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedvitals.llm import queries
from feedvitals.llm.alignment import longest_increasing_subsequence, patience_alignment
from feedvitals.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from feedvitals.llm.licenses import scan_licenses
from tests.llm.corpora import (
    preserves_colliding_columns,
    edge_case_documents,
    generate_text,
    read_parquet_rows,
    table,
    with_colliding_columns,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


def get_license_matches(spark, texts: list[str], **options) -> list[list]:
    return [
        row.licenses
        for row in scan_licenses(table(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    ]


@given(st.lists(st.integers(0, 20), unique=True, max_size=9))
def test_longest_increasing_subsequence_is_optimal(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert (
        subsequence
        == sorted(subsequence)
        == [value for value in values if value in subsequence]
    )
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@given(st.text("abcdef", max_size=12), st.text("abcdef", max_size=12))
def test_alignment_pairs_equal_tokens_in_order(left, right):
    pairs = patience_alignment(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(patience_alignment(left, left)) == len(left)


def test_aligns_repeated_token_when_unique_within_gap():
    assert patience_alignment("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]
    assert patience_alignment("1a2a3", "4a5a6") == []
    assert patience_alignment("XYZW", "WXYZ") == [(0, 1), (1, 2), (2, 3)]


def test_embedded_template_matches_only_its_own_license(spark):
    result = get_license_matches(
        spark,
        [
            f"{generate_text(1, 300)}\n{template.text}\n{generate_text(2, 300)}"
            for template in LICENSE_TEMPLATES
        ],
    )
    assert [
        [(match.license, match.coverage, match.start) for match in matches]
        for matches in result
    ] == [[(template.license, 1.0, 300)] for template in LICENSE_TEMPLATES]


def test_coverage_counts_unchanged_template_words(spark):
    words = generate_text("terms", 50).split()
    edited = [
        *words[:10],
        "an",
        "insertion",
        *words[10:20],
        *words[25:40],
        "changed",
        *words[41:],
    ]
    scattered = f" {generate_text(3, 40)} ".join(words)
    texts = [
        " ".join(edited),
        " ".join(words[:39]),
        " ".join(reversed(words)),
        scattered,
    ]
    result = get_license_matches(
        spark, texts, templates=[LicenseTemplate("Own", "custom", " ".join(words))]
    )
    assert result == [[("Own", "custom", 44 / 50, 0, 47)], [], [], []]


def test_detects_repeated_quoted_and_trailing_notices(spark):
    texts = [
        "“ALL RIGHTS RESERVED”. " * 3,
        f"{generate_text(4, 150_000)} Released under the MIT License.",
        "Released under the X License",
    ]
    assert [
        [match.start for match in matches]
        for matches in get_license_matches(spark, texts)
    ] == [[0, 3, 6], [150_000], []]


def test_license_report_detects_notices_in_sample_documents(spark, sample_dir):
    report = {
        row.doc_id: row
        for row in queries.document_licenses(spark, sample_dir).collect()
    }
    for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text"):
        expected_licenses = {name for notice, name in NOTICES.items() if notice in text}
        assert expected_licenses <= set(report[doc_id].all_licenses.split(","))
        assert (
            report[doc_id].license is None
            or "icens" in text.lower()
            or "reserved" in text.lower()
        )
    assert {row.license for row in report.values()} == {None, *NOTICES.values()}


def test_edge_case_and_duplicate_rows_have_no_matches(spark):
    docs = [*edge_case_documents(), (None, "x"), (None, "x")]
    scanned = scan_licenses(
        with_colliding_columns(table(spark, docs), "licenses")
    ).collect()
    assert [row.licenses for row in scanned] == [[]] * len(docs)
    assert preserves_colliding_columns(scanned)
    assert scan_licenses(table(spark, [])).collect() == []


def test_rejects_template_missing_required_words(spark):
    with pytest.raises(ValueError, match="Own"):
        scan_licenses(
            table(spark, []), [LicenseTemplate("Own", "custom", "some words", "other")]
        )
