"""Test spaced-seed decontamination against a brute-force sliding-window search."""

import random
from collections import defaultdict

import pytest

from tests.comparison import assert_rows_equal, create_df
from tests.llm.corpus import (
    replace_words,
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    text,
    with_conflicting_columns,
    tokenize_words,
)
from watchmill.errors import ConfigurationError
from watchmill.llm import queries
from watchmill.llm.decontamination import (
    SpacedSeeds,
    find_contamination,
    remove_contaminated,
)


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", rows)
    )


def brute_force_overlaps(doc_rows, item_rows):
    for item_id, item_text in set(item_rows):
        item_words = tokenize_words(item_text)
        min_matches = SpacedSeeds().equal_words_needed(len(item_words))
        positions_by_word = defaultdict(list)
        for item_pos, word in enumerate(item_words):
            positions_by_word[word].append(item_pos)
        for doc_id, doc_text in set(doc_rows):
            diagonals = defaultdict(list)
            for doc_pos, word in enumerate(tokenize_words(doc_text)):
                for item_pos in positions_by_word.get(word, ()):
                    diagonals[doc_pos - item_pos].append(item_pos)
            matches = {
                (item_pos + offset, item_pos)
                for offset, positions in diagonals.items()
                for window_start in positions
                if len(
                    window := [
                        pos
                        for pos in positions
                        if window_start <= pos < window_start + 16
                    ]
                )
                >= min_matches
                for item_pos in window
            }
            if matches:
                num_matched = len({item_pos for _, item_pos in matches})
                item_length = len(item_words)
                start, end = min(matches)[0], max(matches)[0] + 1
                yield doc_id, item_id, item_length, num_matched, num_matched / item_length, start, end


@pytest.mark.parametrize("block_words", [1_000_000, 150])
def test_overlaps_match_brute_force(spark, as_if_large, block_words):
    rng = random.Random(1)
    items = [
        generate_words(("item", size), size)
        for size in (3, 6, 7, 8, 11, 12, 13, 15, 16, 17, 40, 200)
    ]

    def make_contaminated_text(doc_id):
        item = rng.choice(items)
        noisy_copy = replace_words(
            item, [i for i in range(200) if rng.random() < doc_id % 4 / 10], doc_id
        )
        prefix, suffix = (
            generate_words((doc_id, side), rng.randrange(3) * 9) for side in "ab"
        )
        return text(prefix, noisy_copy[rng.choice([0, 0, 2]) :], suffix)

    doc_rows = [
        *((doc_id, make_contaminated_text(doc_id)) for doc_id in range(400)),
        *make_edge_case_rows(),
    ]
    doc_rows += [
        (
            None,
            text(generate_words("long", 30_000), items[-2]).upper().replace(" ", ", "),
        )
    ] * 2
    item_rows = [
        *enumerate(map(text, items)),
        (20, None),
        (21, ""),
        *[(None, text(items[-2]))] * 2,
    ]
    expected = list(brute_force_overlaps(doc_rows, item_rows))
    assert 150 < len(expected) < 350
    overlaps_df = find_contamination(
        create_documents_df(spark, doc_rows),
        benchmark(spark, item_rows),
        block_words=block_words,
    )
    assert_rows_equal(overlaps_df, expected)


def test_removes_contaminated_documents_and_keeps_short_quotes(spark):
    item = generate_words("item", 40)
    clean_rows = [
        (1, text(item[5:17])),
        (2, text(replace_words(item, range(0, 40, 3)))),
        *make_edge_case_rows(),
    ]
    contaminated_rows = [
        (1, text(item[5:18])),
        (None, text(replace_words(item, range(0, 40, 6)))),
    ]
    result_df = remove_contaminated(
        create_documents_df(spark, clean_rows + contaminated_rows),
        benchmark(spark, [(1, text(item))]),
    )
    assert_rows_equal(result_df, create_documents_df(spark, clean_rows))


def test_items_shorter_than_masks_require_exact_match(spark):
    items = {size: generate_words(("item", size), size) for size in range(1, 7)}
    rows = [(size, text(generate_words(size, 3), item)) for size, item in items.items()]
    rows += [
        (-size, text(replace_words(item, [size - 1]))) for size, item in items.items()
    ]
    benchmark_df = benchmark(
        spark, [(size, text(item)) for size, item in items.items()]
    )
    expected = [(size, size, size, size, 1.0, 3, 3 + size) for size in items]
    assert_rows_equal(
        find_contamination(create_documents_df(spark, rows), benchmark_df), expected
    )


def test_handles_empty_inputs(spark):
    rows = [(1, text(generate_words("item", 40)))]
    assert (
        find_contamination(
            create_documents_df(spark, []), benchmark(spark, rows)
        ).collect()
        == []
    )
    assert (
        remove_contaminated(
            create_documents_df(spark, rows), benchmark(spark, [])
        ).count()
        == 1
    )


def test_short_items_have_stricter_match_threshold():
    assert [SpacedSeeds().equal_words_needed(size) for size in (7, 15, 16, 99)] == [
        7,
        13,
        13,
        13,
    ]


@pytest.mark.parametrize("masks", [("111111",), ("1110111",), ("0111",), ()])
def test_rejects_masks_that_could_miss_overlaps(masks):
    with pytest.raises(ConfigurationError):
        SpacedSeeds(masks)


def test_query_matches_brute_force(spark, small_data):
    doc_rows = (
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    item_rows = queries.read_table(spark, small_data, "benchmark").collect()
    expected = list(brute_force_overlaps(doc_rows, item_rows))
    assert expected
    assert_rows_equal(queries.benchmark_overlaps(spark, small_data), expected)
