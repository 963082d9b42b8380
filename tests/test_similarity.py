"""Test the similarity joins against brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from tests.comparison import assert_rows_equal, create_df
from watchmill.operators.audiences import find_similar_keywords
from watchmill.queries import sql_fragments as sql


def within_one_edit(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) <= 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def assert_high_pair_recall(actual_pairs, forms):
    trigrams = {form: {form[i : i + 3] for i in range(len(form) - 2)} for form in forms}
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(forms), 2)
    )
    true_pairs = {pair for pair in scored_pairs if pair[2] >= 0.7}
    assert (
        len(set(actual_pairs)) == len(actual_pairs) and set(actual_pairs) <= true_pairs
    )
    assert len(actual_pairs) >= 0.95 * len(true_pairs) > 0


def brute_force_top_neighbours(searches, top_k, min_shared):
    users_by_keyword = defaultdict(set)
    for user, keyword in searches:
        users_by_keyword[keyword].add(user)
    for keyword, users in users_by_keyword.items():
        neighbours = sorted(
            (
                -len(users & other_users) / len(users | other_users),
                other,
                len(users & other_users),
            )
            for other, other_users in users_by_keyword.items()
            if other != keyword and len(users & other_users) >= min_shared
        )
        for rank, (neg_jaccard, other, shared_count) in enumerate(
            neighbours[:top_k], start=1
        ):
            yield keyword, len(users), rank, other, shared_count, -neg_jaccard


@pytest.mark.parametrize(
    "busy_above", [0, 20, 10_000], ids=["all busy", "crawlers", "none busy"]
)
def test_heavy_user_threshold_does_not_change_neighbours(spark, busy_above):
    rng = random.Random(6)
    keywords = [f"k{n:03d}" for n in range(150)]
    searches = {
        (f"crawler{n}", keyword)
        for n in range(6)
        for keyword in rng.sample(keywords, 100)
    }
    searches |= {
        (f"u{rng.randrange(90)}", rng.choice(keywords[:60])) for _ in range(450)
    }
    searches_df = create_df(spark, "user_id string, keyword string", searches)
    assert_rows_equal(
        find_similar_keywords(searches_df, 3, 3, busy_above),
        brute_force_top_neighbours(searches, 3, 3),
    )


@pytest.mark.parametrize("crawlers", [40, 100])
def test_neighbours_are_exact_for_any_number_of_heavy_users(
    spark, as_if_large, crawlers
):
    rng = random.Random(crawlers)
    keywords = [f"{rng.choice('kéＫ😀')}{n}" for n in range(200)]
    searches = {
        (f"c{n}", keyword)
        for n in range(crawlers)
        for keyword in rng.sample(keywords, 60)
    }
    searches |= {
        (f"u{rng.randrange(200)}", rng.choice(keywords[:60])) for _ in range(1500)
    }
    searches_df = create_df(spark, "user_id string, keyword string", searches)
    result_df = find_similar_keywords(
        searches_df, 5, 3, busy_above=20, tile_keywords=25
    )
    assert_rows_equal(result_df, brute_force_top_neighbours(searches, 5, 3))
