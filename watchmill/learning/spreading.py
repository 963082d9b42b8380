"""Label propagation over the user-keyword graph to infer genres for unlabelled keywords."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, lit

from watchmill.operators.lookup import Lookup
from watchmill.operators.ranking import first_per_group
from watchmill.operators.search import distinct_user_keywords
from watchmill.workspace import materialize_with_metrics


def _get_majority_genre(edges: DataFrame, key: str) -> Lookup:
    votes = edges.groupBy(key, "genre").count()
    return Lookup(
        first_per_group(votes, [key], [desc("count"), "genre"]).drop("count"), key
    )


def propagate_genres(searches: DataFrame, genres: Lookup) -> DataFrame:
    """Propagate genres from keywords to users and on to their other keywords by majority vote.

    Returns every ``keyword`` searched by a signed-in user, with its ``genre`` and
    ``found_in_round``, which is 0 for keywords that were already labelled. Both are null for
    unreachable keywords.

    Once a user has a genre, all their keywords get one too. Only the most recently labelled
    keywords can therefore affect the next iteration, which processes just the unlabelled edges.
    """
    unlabelled_edges = distinct_user_keywords(searches)
    frontier = genres
    has_genre = col("genre").isNotNull()
    labelled_dfs = []
    for iteration in count():
        edges = frontier.attach(unlabelled_edges, stored=iteration > 0)
        edges, metrics = materialize_with_metrics(edges, open=count_if(~has_genre))
        labelled_edges = edges.filter(has_genre)
        unlabelled_edges = edges.filter(~has_genre).drop("genre")
        labelled_dfs.append(
            labelled_edges.select(
                "keyword", "genre", lit(iteration).alias("found_in_round")
            )
        )
        if not metrics["open"]:
            break
        user_genres = _get_majority_genre(labelled_edges, "user_id")
        frontier = _get_majority_genre(
            user_genres.attach(unlabelled_edges, how="inner", stored=True), "keyword"
        )
        if not frontier.row_count:
            break
    labelled_keywords = reduce(DataFrame.unionByName, labelled_dfs)
    return labelled_keywords.unionByName(
        unlabelled_edges.select("keyword"), allowMissingColumns=True
    ).distinct()
