"""Test license detection on synthetic documents that contain license template text."""

import pytest

from tests.comparison import assert_rows_equal, physical_plan
from tests.llm.corpus import (
    replace_words,
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    text,
    tokenize_words,
)
from watchmill.errors import ConfigurationError
from watchmill.llm import queries
from watchmill.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from watchmill.llm.licenses import scan_licenses


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = [
        f"😀 Préface. {template.text.upper()} Fin." for template in COMMON_LICENSES
    ]
    matches_df = scan_licenses(create_documents_df(spark, enumerate(texts)))
    assert "Exchange" not in physical_plan(
        scan_licenses(spark.sql("SELECT 1 doc_id, '' text"))
    )
    assert_rows_equal(
        matches_df.select("doc_id", "license", "coverage", "start", "end"),
        [
            (doc_id, template.license, 1.0, 11, 11 + len(template.text.rstrip("./")))
            for doc_id, template in enumerate(COMMON_LICENSES)
        ],
    )


def test_coverage_and_spans_exclude_edits(spark):
    terms = generate_words("terms", 100)
    edited_text = text(
        generate_words("before", 30),
        terms[:20],
        generate_words("added", 5),
        terms[20:50],
        terms[58:],
    )
    rows = [
        (1, edited_text),
        (2, text(replace_words(terms, range(5, 100, 10)))),
        (3, text(terms[:60])),
    ]
    matches_df = scan_licenses(
        create_documents_df(spark, rows), [LicenseTemplate("Own", text(terms))]
    )
    first, second, third = matches_df.orderBy("doc_id").collect()
    assert (first.matched_words, first.template_words, first.coverage) == (
        92,
        100,
        0.92,
    )
    span_texts = [edited_text[span.start : span.end] for span in first.spans]
    assert span_texts == [text(terms[:20]), text(terms[20:50], terms[58:])]
    assert (second.coverage, len(second.spans)) == (0.9, 11)
    assert (third.license, third.matched_words, third.coverage) == ("Own", 60, 0.6)


def test_templates_include_disclaimers_and_excerpts_get_partial_coverage(spark):
    license_texts = {
        template.license: template.text for template in reversed(COMMON_LICENSES)
    }
    assert all(
        '"AS IS"' in license_texts[name]
        for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")
    )
    grant_clause = license_texts["MIT"].partition(" The above")[0]
    rows = enumerate(
        [
            license_texts["MIT"],
            grant_clause,
            "Ask for a copy of the map, free of charge.",
        ]
    )
    full, partial, unrelated = (
        scan_licenses(create_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert (full.license, full.matched_words, full.end) == (
        "MIT",
        163,
        len(license_texts["MIT"]) - 1,
    )
    assert (partial.license, partial.coverage) == (
        "MIT",
        len(tokenize_words(grant_clause)) / 163,
    )
    assert unrelated.license is None


def test_finds_all_notices_in_long_text(spark):
    filler = text(generate_words("filler", 50_000))
    doc_text = f"All rights reserved. {filler} All rights reserved. Released under the MIT License"
    matches = (
        scan_licenses(create_documents_df(spark, [(1, doc_text)]))
        .orderBy("start")
        .collect()
    )
    assert [row.license for row in matches] == ["All-Rights-Reserved"] * 2 + ["MIT"]
    assert matches[-1].end == len(doc_text)


def test_edge_case_documents_each_yield_one_row_with_null_license(spark):
    matches_df = scan_licenses(
        create_documents_df(spark, make_edge_case_rows())
    ).select("doc_id", "license")
    assert_rows_equal(
        matches_df, [(doc_id, None) for doc_id, _ in make_edge_case_rows()]
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ConfigurationError):
        scan_licenses(
            create_documents_df(spark, []), [LicenseTemplate("Short", "two words")]
        )


def test_query_matches_substring_search(spark, medium_data):
    rows = queries.read_table(spark, medium_data, "documents").collect()
    expected = {
        (r.doc_id, t.license) for r in rows for t in COMMON_LICENSES if t.text in r.text
    }
    matches_df = (
        queries.license_matches(spark, medium_data).dropna().select("doc_id", "license")
    )
    assert expected and expected == set(map(tuple, matches_df.collect()))
