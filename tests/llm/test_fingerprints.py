"""Test fingerprint similarity estimates against the exact Jaccard similarity."""

import statistics

import pytest

from tests.comparison import create_df
from tests.llm.corpus import (
    create_documents_df,
    build_ngrams,
    make_edge_case_rows,
    generate_words,
    text,
)
from watchmill.errors import ConfigurationError
from watchmill.llm.fingerprints import Fingerprinter, fingerprint_to_hex


def estimate_similarities(spark, fingerprinter, pairs):
    pairs_df = create_df(
        spark, "number int, a string, b string", [(n, *p) for n, p in enumerate(pairs)]
    )
    fingerprints_df = pairs_df.select(
        "number", *(fingerprinter.fingerprint(name).alias(name) for name in "ab")
    )
    rows = fingerprints_df.select("number", fingerprinter.likeness("a", "b")).collect()
    return [similarity for _, similarity in sorted(rows)]


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("words", [20, 1000])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits, words):
    pairs, exact_similarities = [], []
    for seed in range(200):
        words_a = generate_words(seed, words)
        words_b = words_a[: words * (5 + seed % 5) // 10] + generate_words(
            -1 - seed, words // 5
        )
        shingles = [set(build_ngrams(doc_words, 5)) for doc_words in (words_a, words_b)]
        exact_similarities.append(
            len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1])
        )
        pairs.append((text(words_a), text(words_b)))
    errors = [
        a - b
        for a, b in zip(
            estimate_similarities(spark, Fingerprinter(bits=bits), pairs),
            exact_similarities,
        )
    ]
    assert abs(statistics.mean(errors)) < 0.012
    assert statistics.stdev(errors) < (0.07 if bits == 1 else 0.045)


def test_similarity_of_equivalent_unrelated_and_overlapping_texts(spark):
    long_doc = generate_words("long", 60_000)
    equivalent_pairs = [(None, ""), ("Two words", "two, WORDS!"), ("?!", "?!")]
    unrelated_pairs = [("?!", "..."), ("one", "other"), ("", text(long_doc))]
    shared_prefix_pair = (
        text(long_doc),
        text(long_doc[:30_000], generate_words("other", 30_000)),
    )
    similarities = estimate_similarities(
        spark,
        Fingerprinter(),
        [*equivalent_pairs, *unrelated_pairs, shared_prefix_pair],
    )
    assert similarities[:3] == [1, 1, 1] and all(
        0 <= value < 0.07 for value in similarities[3:6]
    )
    assert similarities[6] == pytest.approx(1 / 3, abs=0.1)


def test_every_row_gets_fixed_size_fingerprint(spark):
    hex_col = fingerprint_to_hex(Fingerprinter().fingerprint("text"))
    fingerprints = [
        value
        for (value,) in create_documents_df(spark, make_edge_case_rows())
        .select(hex_col)
        .collect()
    ]
    assert [len(bytes.fromhex(value)) for value in fingerprints] == [128] * 10 and len(
        set(fingerprints)
    ) == 8
    assert create_documents_df(spark, []).select(hex_col).collect() == []


def test_rejects_bins_not_aligned_to_word_size():
    with pytest.raises(ConfigurationError):
        Fingerprinter(bins=100, bits=1)
