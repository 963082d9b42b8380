"""Test language identification on synthetic languages and its accuracy on held-out documents."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.comparison import assert_rows_equal, create_df
from tests.llm.corpus import create_documents_df
from watchmill.errors import ConfigurationError
from watchmill.llm import queries
from watchmill.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_profiles,
)

SYLLABLES = {
    "aa": "ka ki ku ta to",
    "bb": "mer len dor fin bel",
    "cc": "жа ми ро ту ле",
}


def generate_language_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (language, generate_language_text(language, 200, seed))
        for language in SYLLABLES
        for seed in (1, 2)
    ]
    rows += [(None, generate_language_text("aa", 50)), ("dd", None), ("ee", "12 34")]
    return train_language_profiles(create_df(spark, "lang string, text string", rows))


def test_training_ignores_rows_without_label_or_letters(profiles):
    assert profiles.languages == ("aa", "bb", "cc")


def test_spans_split_at_language_boundaries(spark, profiles):
    segments = [
        ("aa", generate_language_text("aa", 30)),
        ("bb", generate_language_text("bb", 900)),
        ("cc", generate_language_text("cc", 1)),
    ]
    mixed_text = "😀 " + ". ".join(segment for _, segment in segments)
    (row,) = identify_languages(
        create_documents_df(spark, [(1, mixed_text)]), profiles
    ).collect()
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in row.spans
    ] == segments
    assert row.lang_pred == "bb" and row.score == pytest.approx(8100 / (180 + 8100 + 6))


def test_single_foreign_word_starts_span_only_with_low_switch_penalty(spark, profiles):
    docs_df = create_documents_df(
        spark,
        [
            (
                1,
                f"{generate_language_text('aa', 9)} {generate_language_text('bb', 1)} {generate_language_text('aa', 9)}",
            )
        ],
    )
    assert len(identify_languages(docs_df, profiles).first().spans) == 1
    assert (
        len(identify_languages(docs_df, profiles, switch_penalty=1).first().spans) == 3
    )


def test_handles_edge_case_texts(spark, profiles):
    long_mixed_text = (
        f"{generate_language_text('aa', 40_000)} {generate_language_text('bb', 40_000)}"
    )
    cases = [
        (None, None, "und", 0.0),
        (1, "", "und", 0.0),
        (2, "12 + 34 😀", "und", 0.0),
        (3, "ελληνικά", "aa", 0.0),
        (4, long_mixed_text, "bb", 0.6),
        (
            5,
            f"{generate_language_text('cc', 20)} {generate_language_text('aa', 20)}",
            "aa",
            0.5,
        ),
        *[(6, f"42 {generate_language_text('cc', 20).upper()} 7", "cc", 1.0)] * 2,
    ]
    docs_df = create_documents_df(spark, [case[:2] for case in cases])
    predictions_df = identify_languages(docs_df, profiles)
    assert_rows_equal(
        predictions_df.select("doc_id", "text", "lang_pred", "score"), cases
    )
    assert_rows_equal(
        filter_by_language(docs_df, profiles, 0.55), docs_df.filter("doc_id IN (4, 6)")
    )
    assert_rows_equal(
        filter_by_language(docs_df, profiles, languages=["cc"]),
        docs_df.filter("doc_id = 6"),
    )
    assert identify_languages(create_documents_df(spark, []), profiles).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = train_language_profiles(
        create_df(spark, "lang string, text string", [])
    )
    docs_df = create_documents_df(spark, [(1, "some words")])
    assert identify_languages(docs_df, empty_profiles).first().lang_pred == "und"
    assert filter_by_language(docs_df, empty_profiles).collect() == []


def test_rejects_too_many_languages(spark):
    training_df = create_df(
        spark, "lang string, text string", [(language, "word") for language in "abc"]
    )
    with pytest.raises(ConfigurationError):
        train_language_profiles(training_df, max_languages=2)


def test_held_out_accuracy(spark, medium_data):
    labels_df = queries.read_table(spark, medium_data, "documents")
    held_out_df = queries.document_languages(spark, medium_data).filter("held_out")
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    accuracy, count = (
        held_out_df.join(labels_df, "doc_id").agg(avg(is_correct), F.count("*")).first()
    )
    assert accuracy > 0.97 and 200 < count < 300
