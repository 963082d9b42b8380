"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tests.comparison import assert_rows_equal, create_df
from tests.llm.corpus import (
    replace_words,
    create_documents_df,
    build_ngrams,
    make_edge_case_rows,
    generate_words,
    text,
    tokenize_words,
)
from watchmill.llm import components, queries
from watchmill.llm.components import find_connected_components
from watchmill.llm.near_duplicates import (
    WeightedMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)


def brute_force_duplicate_classes(rows, smoothing=0.1):
    term_freqs = [
        Counter(
            build_ngrams(tokenize_words(doc_text), 5)
            or [tuple(tokenize_words(doc_text)) or doc_text or ""]
        )
        for _, doc_text in rows
    ]
    doc_freq = Counter(shingle for tf in term_freqs for shingle in tf)
    pseudocount = 1 + smoothing * len(rows)
    idf = {
        key: 1 + math.log((pseudocount + len(rows)) / (pseudocount + n))
        for key, n in doc_freq.items()
    }
    total_weights = [sum(n * idf[key] for key, n in tf.items()) for tf in term_freqs]
    shared_shingles = [{key for key in tf if doc_freq[key] > 1} for tf in term_freqs]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        intersection = sum(
            min(term_freqs[a][k], term_freqs[b][k]) * idf[k]
            for k in shared_shingles[a] & shared_shingles[b]
        )
        if (
            intersection >= 0.8 * (total_weights[a] + total_weights[b] - intersection)
            and b not in clusters[a]
        ):
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if i in merged else cluster for i, cluster in enumerate(clusters)
            ]
    return [
        (row[0], min(rows[n][0] for n in cluster), len(cluster))
        for row, cluster in zip(rows, clusters)
    ]


def generate_near_duplicates():
    """Generate texts by small successive edits so many pairs are near the similarity threshold."""
    rng, texts = random.Random(1), []
    for group_id in range(6):
        variants = [generate_words(group_id, 90 + 10 * group_id)]
        for i in range(40):
            positions = rng.sample(range(90), rng.randrange(4))
            variants.append(
                replace_words(rng.choice(variants), positions, (group_id, i))
            )
        texts += map(text, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("smoothing", [0, 0.1])
def test_clusters_match_brute_force(spark, as_if_large, smoothing):
    line = generate_words("line", 12)
    rows = [
        *generate_near_duplicates(),
        *make_edge_case_rows(),
        *((2000 + n, text(line * n)) for n in (2, 9, 10)),
    ]
    minhash = WeightedMinHash(chunk_bytes=50_000, smoothing=smoothing)
    clusters_df = near_duplicate_classes(create_documents_df(spark, rows), minhash)
    expected = brute_force_duplicate_classes(rows, smoothing)
    assert 20 < len({row[1] for row in expected}) < 200
    assert_rows_equal(clusters_df, expected)


def test_query_matches_brute_force(spark, medium_data):
    rows = (
        queries.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        queries.duplicate_classes(spark, medium_data),
        brute_force_duplicate_classes(rows),
    )


def test_deduplication_keeps_one_row_per_large_cluster(spark):
    base = generate_words("base", 600)
    variant = base[:480] + generate_words("cousin", 120)
    texts = [
        replace_words(words, [n], n) for words in (base, variant) for n in range(600)
    ] + [base] * 500
    docs_df = create_documents_df(
        spark, [*enumerate(map(text, texts)), *make_edge_case_rows(5000)]
    )
    expected_df = docs_df.filter(
        "doc_id IN (0, 600) OR doc_id IS NULL OR doc_id >= 5000"
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df), expected_df.filter("NOT text <=> ''").distinct()
    )


def test_near_duplicates_covering_a_third_of_corpus_form_one_cluster(spark):
    rng = random.Random(2)
    base = generate_words("base", 150)
    duplicates = [
        base,
        *(replace_words(base, rng.sample(range(150), 2), n) for n in range(499)),
    ]
    unique_docs = [generate_words(("other", n), 30) for n in range(1000)]
    clusters_df = near_duplicate_classes(
        create_documents_df(spark, list(enumerate(map(text, duplicates + unique_docs))))
    )
    assert_rows_equal(
        clusters_df, [(n, 0, 500) if n < 500 else (n, n, 1) for n in range(1500)]
    )


def test_shared_boilerplate_does_not_cluster_documents(spark):
    # Any two texts share 86 of 104 shingles, so they would match without IDF weighting.
    rows = [
        (n, text(generate_words(n, 9), generate_words("boilerplate", 90)))
        for n in range(300)
    ]
    assert_rows_equal(
        near_duplicate_classes(create_documents_df(spark, rows)),
        [(n, n, 1) for n in range(300)],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("links_per_task", [1000, 100])
def test_connected_components_are_independent_of_partitioning(spark, links_per_task):
    path = random.Random(1).sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *((900, leaf) for leaf in range(500, 600))]
    components_df = find_connected_components(
        create_df(spark, "a bigint, b bigint", edges), links_per_task
    )
    expected = [(node, -100) for node in range(-99, 100)]
    assert_rows_equal(
        components_df, expected + [(node, 500) for node in (*range(501, 600), 900)]
    )


def test_small_graph_is_contracted_in_multiple_tasks(spark, monkeypatch):
    original_fn = components.connected_components
    input_files = []

    def record_input_files(star_edges_df):
        input_files.extend(star_edges_df.inputFiles())
        return original_fn(star_edges_df)

    monkeypatch.setattr(components, "connected_components", record_input_files)
    components_df = find_connected_components(
        create_df(spark, "a bigint, b bigint", [(99, n) for n in range(99)])
    )
    assert len(input_files) > 1
    assert_rows_equal(components_df, [(node, 0) for node in range(1, 100)])
