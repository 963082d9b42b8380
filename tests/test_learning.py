"""Test ML models against simple baselines on held-out rows and against reference implementations."""

import hashlib
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import col, substring

from tests.comparison import assert_rows_equal, create_df, fetch_sql_rows
from tests.shuffles import measured_shuffles
from watchmill.domain import APRIL, DEFAULT_RULES, GENRES, JULY, JUNE, MAY
from watchmill.learning.accents import restore_accents
from watchmill.learning.keyword_genres import (
    label_all_keywords,
    load_genre_model,
    predict_genres,
)
from watchmill.learning.lapse import predict_churn_risk
from watchmill.learning.next_genre import predict_next_genre
from watchmill.learning.recommendations import recommend_keywords
from watchmill.learning.segments import segment_users
from watchmill.learning.spreading import propagate_genres
from watchmill.learning.training import holdout_split
from watchmill.operators.labels import resolve_keyword_genres
from watchmill.operators.lookup import Lookup
from watchmill.queries import predictions as queries
from watchmill.queries import sql_fragments as sql
from watchmill.sources.data_folder import DataFolder
from watchmill.workspace import materialize

# Accuracy measured on fewer held-out rows than this is too noisy to assert on.
MIN_ROWS = 100


def reference_split(key):
    return "test" if hashlib.md5(key.encode()).hexdigest()[0] in "0123" else "train"


def fetch_keywords_by_user(data_dir, condition="true"):
    statement = f"""
        WITH {sql.SEARCHES} SELECT user_id, list(keyword) FROM searches
        WHERE user_id IS NOT NULL AND {condition} GROUP BY user_id
    """
    return {
        user: set(keywords) for user, keywords in fetch_sql_rows(statement, data_dir)
    }


def fetch_labelled_genres(data_dir):
    return dict(fetch_sql_rows(f"WITH {sql.GENRES} SELECT * FROM genres", data_dir))


def test_clusters_have_lower_inertia_than_largest_share_baseline(spark, data_dir):
    share_exprs = ", ".join(
        f"coalesce(sum(TotalDuration) FILTER (Type = '{name}'), 0) / sum(TotalDuration)"
        for name in DEFAULT_RULES.types
    )
    statement = f"""
        WITH {sql.VIEWS} SELECT Contract, {share_exprs} FROM views WHERE TotalDuration > 0 GROUP BY ALL
    """
    result_df = queries.taste_clusters(spark, data_dir)
    assert_rows_equal(result_df.drop("cluster"), fetch_sql_rows(statement, data_dir))
    rows = result_df.collect()
    assert {row["cluster"] for row in rows} <= set(range(8))
    if len(rows) >= MIN_ROWS:
        points = np.array([row[1:6] for row in rows])

        def inertia(labels):
            return sum(
                points[labels == k].var(0).sum() * (labels == k).sum()
                for k in set(labels)
            )

        assert inertia(np.array([row["cluster"] for row in rows])) <= 0.75 * inertia(
            points.argmax(1)
        )


def roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_churn_risk_auc_is_comparable_to_idle_days_baseline(spark, data_dir):
    statement = f"""
        WITH {sql.VIEWS}
        SELECT Contract, NOT bool_or(month = '202205'),
            DATE '2022-04-30' - max(Date) FILTER (month = '202204') AS idle
        FROM views GROUP BY Contract HAVING idle IS NOT NULL
    """
    ground_truth = fetch_sql_rows(statement, data_dir)
    result_df = queries.contract_lapse_model(spark, data_dir)
    assert_rows_equal(
        result_df.drop("risk"),
        [(key, reference_split(key), churned) for key, churned, _ in ground_truth],
    )
    risks = dict(result_df.select("Contract", "risk").collect())
    assert all(0 <= risk <= 1 for risk in risks.values())
    held_out = [
        (risks[key], *rest)
        for key, *rest in ground_truth
        if reference_split(key) == "test"
    ]
    if len(held_out) >= MIN_ROWS:
        risk, churned, idle_days = zip(*held_out)
        assert roc_auc(risk, churned) >= roc_auc(idle_days, churned) - 0.03


def test_churn_risk_does_not_leak_held_out_labels(spark, small_data):
    data = DataFolder(spark, small_data)
    april_df = data.views(APRIL)
    may_df = data.views(MAY)
    train_df = may_df.filter(holdout_split(col("Contract")) == "train")
    train_result, full_result = (
        predict_churn_risk(april_df, APRIL, next_month_df)
        for next_month_df in (train_df, may_df)
    )
    assert_rows_equal(
        train_result.select("Contract", "risk"), full_result.select("Contract", "risk")
    )


@pytest.mark.parametrize(("returns", "risk"), [("true", 0.0), ("false", 1.0)])
def test_churn_risk_with_single_class_labels(spark, odd_data, returns, risk):
    april_df = DataFolder(spark, odd_data).views(APRIL)
    risks_df = (
        predict_churn_risk(april_df, APRIL, april_df.filter(returns))
        .select("risk")
        .distinct()
    )
    assert_rows_equal(risks_df, [(risk,)])


def test_genre_model_beats_majority_class_baseline(spark, data_dir):
    genres = fetch_labelled_genres(data_dir)
    keyword_rows = fetch_sql_rows(
        f"WITH {sql.SEARCHES} SELECT DISTINCT keyword FROM searches", data_dir
    )
    expected = [
        (keyword, reference_split(keyword), genre) for keyword, genre in genres.items()
    ]
    expected += [
        (keyword, "unlabelled", None)
        for (keyword,) in keyword_rows
        if keyword not in genres
    ]
    rows = queries.keyword_genre_model(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert {row["predicted_genre"] for row in rows} <= set(GENRES)
    held_out = [row for row in rows if row["split"] == "test"]
    if len(held_out) >= MIN_ROWS:
        correct_count = sum(row["predicted_genre"] == row["genre"] for row in held_out)
        majority_count = max(Counter(row["genre"] for row in held_out).values())
        assert (correct_count - majority_count) / len(held_out) >= 0.25


def test_saved_genre_model_does_not_leak_held_out_labels(spark, small_data, tmp_path):
    data = DataFolder(spark, small_data)
    genres = resolve_keyword_genres(data.entries())
    full_result = label_all_keywords(data.searches(), genres, str(tmp_path / "full"))
    train_df = genres.filter(holdout_split(col("keyword")) == "train")
    label_all_keywords(data.searches(), train_df, str(tmp_path / "blind"))
    train_result = predict_genres(
        full_result.select("keyword"), load_genre_model(str(tmp_path / "blind"))
    )
    assert_rows_equal(train_result, full_result.select("keyword", "predicted_genre"))


def test_next_genre_does_not_leak_held_out_labels(spark, small_data):
    data = DataFolder(spark, small_data)
    june_df = data.searches(JUNE)
    july_df = data.searches(JULY)
    genres = data.genres()
    train_df = july_df.filter(holdout_split(col("user_id")) == "train")
    train_result, full_result = (
        predict_next_genre(june_df, next_month_df, genres)
        for next_month_df in (train_df, july_df)
    )
    assert_rows_equal(train_result.drop("July_Genre"), full_result.drop("July_Genre"))


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, data_dir
):
    june, july = (
        fetch_keywords_by_user(data_dir, f"month = '{p.prefix}'") for p in (JUNE, JULY)
    )
    user_counts = Counter(keyword for keywords in june.values() for keyword in keywords)
    popular = sorted(
        user_counts, key=lambda keyword: (-user_counts[keyword], keyword.encode())
    )
    recommendations = defaultdict(list)
    for row in sorted(queries.keyword_recommendations(spark, data_dir).collect()):
        recommendations[row["user_id"]].append(row)
    assert set(recommendations) <= set(june)

    hits = baseline_hits = 0
    for user, seen in june.items():
        rows, baseline = (
            recommendations[user],
            [k for k in popular[: len(seen) + 10] if k not in seen][:10],
        )
        keywords, scores = {row["keyword"] for row in rows}, [
            row["score"] for row in rows
        ]
        assert [row["place"] for row in rows] == list(range(1, len(baseline) + 1))
        assert (
            len(keywords) == len(rows)
            and keywords <= user_counts.keys()
            and not keywords & seen
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits += len(keywords & july.get(user, set()))
        baseline_hits += len(set(baseline) & july.get(user, set()))
    if baseline_hits >= MIN_ROWS:
        assert hits >= 1.05 * baseline_hits


def test_recommendations_rank_keywords_of_similar_users_first(spark):
    searches = [(f"fan{n}", keyword) for n in range(4) for keyword in ("league", "cup")]
    searches += [(f"other{n}", "soap") for n in range(9)] + [("new fan", "league")]
    recommendations_df = recommend_keywords(
        create_df(spark, "user_id string, keyword string", searches)
    )
    new_fan_df = recommendations_df.filter("user_id = 'new fan'").select(
        "place", "keyword"
    )
    assert_rows_equal(new_fan_df, [(1, "cup"), (2, "soap")])


def test_users_without_popular_keyword_are_segmented_by_shared_keywords(spark):
    keywords_by_topic = {
        "sport": ("league", "cup", "derby"),
        "drama": ("soap", "saga", "epic"),
    }
    searches = [
        (f"{topic} {n}", keyword)
        for topic, (popular, *others) in keywords_by_topic.items()
        for n, keywords in enumerate(
            [[popular]] * 3 + [[popular, *others]] * 4 + [[*others, topic]]
        )
        for keyword in keywords
    ]
    searches_df = materialize(
        create_df(spark, "user_id string, keyword string", searches)
    )
    counts_df = (
        segment_users(searches_df, 2)
        .groupBy(substring("user_id", 1, 5), "segment")
        .count()
    )
    assert_rows_equal(counts_df, [("sport", 0, 8), ("drama", 1, 8)])


def reference_genre_propagation(keywords_by_user, genres):
    def most_common(votes):
        return min(Counter(votes).items(), key=lambda item: (-item[1], item[0]))[0]

    keywords = set().union(*keywords_by_user.values())
    labels = {
        keyword: (genres[keyword], 0) for keyword in keywords if keyword in genres
    }
    for iteration in count(1):
        votes = defaultdict(list)
        for user_keywords in keywords_by_user.values():
            if known_genres := [
                labels[keyword][0] for keyword in user_keywords if keyword in labels
            ]:
                user_genre = most_common(known_genres)
                for keyword in user_keywords - labels.keys():
                    votes[keyword].append(user_genre)
        if not votes:
            return [
                (keyword, *labels.get(keyword, (None, None))) for keyword in keywords
            ]
        labels |= {
            keyword: (most_common(genre_votes), iteration)
            for keyword, genre_votes in votes.items()
        }


def test_label_propagation_matches_reference_implementation(spark, data_dir):
    expected = reference_genre_propagation(
        fetch_keywords_by_user(data_dir), fetch_labelled_genres(data_dir)
    )
    assert_rows_equal(queries.genre_label_spreading(spark, data_dir), expected)


def test_label_propagation_runs_until_convergence(spark):
    searches = [(f"u{n}", f"k{n + step}") for n in range(4) for step in (0, 1)] + [
        ("v", "island")
    ]
    genres = Lookup(
        create_df(spark, "keyword string, genre string", [("k0", "News")]), "keyword"
    )
    result_df = propagate_genres(
        create_df(spark, "user_id string, keyword string", searches), genres
    )
    assert_rows_equal(
        result_df, [(f"k{n}", "News", n) for n in range(5)] + [("island", None, None)]
    )


def reference_keyword_form(keyword):
    return re.sub(
        "[^a-z0-9]", "", unicodedata.normalize("NFD", keyword.lower().replace("đ", "d"))
    )


def test_accent_restoration_preserves_normalized_form_and_recovers_held_out_words(
    spark, data_dir
):
    spellings = defaultdict(Counter)
    for (keyword,) in fetch_sql_rows(
        "SELECT keyword FROM search_log WHERE keyword NOT NULL", data_dir
    ):
        spelling = unicodedata.normalize("NFC", keyword.strip(" ").lower())
        accents = re.findall(
            r"[đ\u0300-\u036f]", unicodedata.normalize("NFD", spelling)
        )
        spellings[reference_keyword_form(keyword)].update([spelling] * bool(accents))
    spellings.pop("", None)

    rows = queries.keyword_accent_restoration(spark, data_dir).collect()
    recalls = []
    assert sorted(row["form"] for row in rows) == sorted(spellings)
    for form, split, known, restored in rows:
        counts = spellings[form]
        assert known == min(
            counts, key=lambda candidate: (-counts[candidate], candidate), default=None
        )
        assert (
            split == (reference_split(form) if known else "unknown")
            and reference_keyword_form(restored) == form
        )
        assert restored == unicodedata.normalize("NFC", restored.strip(" ").lower())
        if split == "test":
            words = set(known.split(" ")) - {""}
            recalls.append(len(words & set(restored.split(" "))) / len(words))
    assert len(recalls) < MIN_ROWS or np.mean(recalls) >= 0.45


def test_accent_restoration_does_not_leak_held_out_spellings(spark):
    train_keyword = next(
        f"bóng đá {n}" for n in count() if reference_split(f"bongda{n}") == "train"
    )
    test_keyword = next(
        f"bông đa hài {n}"
        for n in count()
        if reference_split(f"bongdahai{n}") == "test"
    )
    searches_df = create_df(
        spark,
        "keyword string",
        zip([train_keyword, test_keyword, test_keyword, "HAIBONGDA"]),
    )
    unknown_df = restore_accents(searches_df).filter("split = 'unknown'")
    assert_rows_equal(unknown_df, [("haibongda", "unknown", None, "hai bóng đá")])


def test_accent_restoration_does_not_shuffle_unmatched_substrings(spark, as_if_large):
    train_keyword = next(
        f"bóng đá {n}" for n in count() if reference_split(f"bongda{n}") == "train"
    )
    unaccented = [f"{hashlib.md5(bytes([n])).hexdigest()}xbongda" for n in range(200)]
    with measured_shuffles(spark) as shuffle_metrics:
        rows = restore_accents(
            create_df(spark, "keyword string", zip([train_keyword, *unaccented]))
        ).collect()
    assert {
        row["form"] for row in rows if row["restored"].endswith("x bóng đá")
    } == set(unaccented)
    assert 0 < shuffle_metrics.rows < 30 * len(unaccented)


def test_recommendations_do_not_rank_full_vocabulary_per_segment(spark, as_if_large):
    searches = [(f"u{n % 100}", f"k{n}") for n in range(2000)]
    searches_df = create_df(spark, "user_id string, keyword string", searches)
    with measured_shuffles(spark) as shuffle_metrics:
        rows = recommend_keywords(searches_df).collect()
    assert Counter(row["user_id"] for row in rows) == {user: 10 for user, _ in searches}
    assert 0 < shuffle_metrics.rows < 40 * len(searches)
