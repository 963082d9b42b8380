"""Keyword recommendations based on the searches of similar users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from watchmill.functions.expressions import null_to_zero
from watchmill.learning.segments import segment_users
from watchmill.operators.lookup import Lookup
from watchmill.operators.ranking import with_running_totals, top_n_per_group
from watchmill.operators.search import distinct_user_keywords
from watchmill.workspace import materialize

_RANKS_PER_ROW = 1_000


def recommend_keywords(
    searches: DataFrame, top_n: int = 10, num_segments: int = 16, prior_users: int = 10
) -> DataFrame:
    """Recommend the ``top_n`` keywords that each signed-in user has not yet searched.

    Users are clustered into ``num_segments`` segments by all their keywords. A keyword's ``score``
    is the fraction of the user's segment that searched it, smoothed towards global popularity with
    a pseudo-count of ``prior_users``. No keyword pairs are generated, and no searches are sampled out.

    The ranking is exact over the whole vocabulary: for a user with n keywords, only the segment's
    top n + ``top_n`` can qualify. Ties are broken by keyword in byte order.
    """
    user_keywords = materialize(distinct_user_keywords(searches))
    segment = col("segment")
    segment_counts = array(*(count_if(segment == i) for i in range(num_segments)))
    required_ranks = (
        when(segment == i, col("known") + top_n) for i in range(num_segments)
    )
    max_ranks = array(*(null_to_zero(F.max(rank)) for rank in required_ranks))
    users = Lookup(
        segment_users(user_keywords, num_segments),
        "user_id",
        sizes=segment_counts,
        depths=max_ranks,
    )
    segmented_keywords = materialize(
        users.attach(user_keywords, names=["segment"], stored=True)
    )

    segment_sizes = users.measures["sizes"]
    popularity = col("audience") / max(sum(segment_sizes), 1)
    segment_size = get(lit(segment_sizes), segment)
    score = (col("fans") + col("prior")) / (segment_size + prior_users)
    max_rank = get(lit(users.measures["depths"]), segment)
    keyword_stats = (
        segmented_keywords.groupBy("keyword")
        .agg(count("*").alias("audience"), segment_counts.alias("by_segment"))
        .withColumn("prior", prior_users * popularity)
    )
    # A keyword with no users in a segment cannot rank higher there than it does globally.
    scores = (
        with_running_totals(
            keyword_stats, [desc("prior"), "keyword"], {"general_rank": lit(1)}
        )
        .select("*", posexplode("by_segment").alias("segment", "fans"))
        .filter((col("fans") > 0) | (col("general_rank") <= max_rank))
        .select("segment", "keyword", score.alias("score"))
    )
    ranked = with_running_totals(
        scores, [desc("score"), "keyword"], {"rank": lit(1)}, ["segment"]
    )
    top_keywords = ranked.filter(col("rank") <= max_rank)
    keyword_key = struct("segment", "keyword")
    rank_key = col("rank") * num_segments + segment
    rankings = Lookup(
        top_keywords.withColumns({"entry": keyword_key, "slot": rank_key}), "entry"
    )

    seen_ranks = rankings.attach(
        segmented_keywords, keyword_key, names=["rank"], stored=True
    )
    unseen_ranks = _generate_candidate_ranks(users.rows, top_n).join(
        seen_ranks, ["user_id", "rank"], "left_anti"
    )
    top_ranks = top_n_per_group(unseen_ranks, ["user_id"], ["rank"], top_n)
    # The inner join drops ranks that exceed the vocabulary size.
    recommendations = rankings.keyed_by("slot").attach(
        top_ranks, rank_key, "inner", ["keyword", "score"]
    )
    return recommendations.select("user_id", "place", "keyword", "score")


def _generate_candidate_ranks(users: DataFrame, top_n: int) -> DataFrame:
    """Generate ranks 1 to n + ``top_n`` per user, splitting heavy users across tasks to avoid skew."""
    max_rank = col("known") + top_n
    chunk_starts = explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    ranks = sequence("start", least(col("start") + (_RANKS_PER_ROW - 1), max_rank))
    chunks = users.withColumn("start", chunk_starts).repartition("user_id", "start")
    return chunks.select("user_id", "segment", explode(ranks).alias("rank"))
