"""Keywords with the most similar audiences: an exact top-k Jaccard similarity join.

A regular user generates a handful of keyword pairs, which are counted directly. A shared account
or a crawler would generate pairs across most of the vocabulary, so heavy users, however many
there are, are excluded from pair generation. Each keyword carries an array of its heavy users
instead.

Keywords that share only heavy users are compared in tiles, each of which emits only the top
matches per keyword. Three lossless filters limit the number of tiles:

* prefix filtering: a pair is found under its least active shared heavy user, so a keyword's most
  active users need no tile;
* threshold pruning: a keyword stops probing once its remaining heavy users cannot improve on its
  current top k;
* candidate pruning: among keywords with the same heavy users, only those with the smallest
  audiences are candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from watchmill.functions.expressions import null_to_zero
from watchmill.operators.audience_tiles import SIMILAR_PAIRS_SCHEMA, top_matches_in_tile
from watchmill.operators.lookup import Lookup
from watchmill.operators.ranking import top_n_per_group
from watchmill.workspace import materialize

HEAVY_USER_KEYWORD_THRESHOLD = 200
KEYWORDS_PER_TILE = 1024


def find_similar_keywords(
    user_keywords: DataFrame,
    top_k: int,
    min_shared: int,
    busy_above: int = HEAVY_USER_KEYWORD_THRESHOLD,
    tile_keywords: int = KEYWORDS_PER_TILE,
) -> DataFrame:
    """Return each keyword's ``top_k`` matches among those sharing at least ``min_shared`` users.

    ``user_keywords`` holds distinct pairs of ``user_id`` and ``keyword``. The result has
    ``keyword``, its ``audience``, ``place``, ``related_keyword``, ``shared_users`` and
    ``similarity``. Ties are broken by ``related_keyword`` in byte order. ``busy_above`` and
    ``tile_keywords`` affect performance but not the result.
    """
    user_keywords = materialize(user_keywords)
    user_sizes = user_keywords.groupBy("user_id").agg(count("*").alias("size"))
    account = struct("size", monotonically_increasing_id().alias("number")).alias(
        "account"
    )
    heavy_users = Lookup(
        user_sizes.filter(col("size") > busy_above).select("user_id", account),
        "user_id",
    )
    user_keywords = heavy_users.attach(user_keywords, stored=True)
    accounts_by_activity = sort_array(collect_list("account"))["number"]
    keywords = Lookup(
        user_keywords.groupBy("keyword")
        .agg(count("*").alias("audience"), accounts_by_activity.alias("accounts"))
        .filter(col("audience") >= min_shared)
        .withColumns({"id": monotonically_increasing_id(), "busy": size("accounts")}),
        "keyword",
    )

    top_pairs = _top_similar_pairs(
        _pairs_from_regular_users(user_keywords, keywords, min_shared), top_k
    )
    if heavy_users.row_count >= min_shared:
        top_pairs = materialize(top_pairs)
        thresholds = top_pairs.filter(col("place") == top_k).select(
            "keyword", "similarity"
        )
        heavy_pairs = _pairs_from_heavy_users(
            keywords.rows, thresholds, top_k, min_shared, tile_keywords
        )
        # If both paths find a pair, only the regular-user path has its full count, so take the max.
        merged_pairs = (
            heavy_pairs.unionByName(top_pairs.select(*heavy_pairs.columns))
            .groupBy("keyword", "audience", "related_keyword", "related_audience")
            .agg(F.max("shared_users").alias("shared_users"))
        )
        top_pairs = _top_similar_pairs(merged_pairs, top_k)
    return top_pairs.select(
        "keyword", "audience", "place", "related_keyword", "shared_users", "similarity"
    )


def _top_similar_pairs(pairs: DataFrame, top_k: int) -> DataFrame:
    union_size = col("audience") + col("related_audience") - col("shared_users")
    scored = pairs.withColumn("similarity", col("shared_users") / union_size)
    return top_n_per_group(
        scored, ["keyword"], [desc("similarity"), "related_keyword"], top_k
    )


def _pairs_from_regular_users(
    user_keywords: DataFrame, keywords: Lookup, min_shared: int
) -> DataFrame:
    """Return the qualifying pairs, in both directions, that share at least one regular user."""
    regular_user_keywords = user_keywords.filter(col("account").isNull()).drop(
        "account"
    )
    histories = (
        keywords.attach(regular_user_keywords, how="inner", names=["id", "busy"])
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct("id", "busy"))).alias("own"))
    )
    # Carry only integers until the pairs are filtered down to the few that can qualify.
    pairs = (
        histories.select("own", posexplode("own").alias("before", "a"))
        .select("a", explode(F.slice("own", 1, col("before"))).alias("b"))
        .select("a.id", "b.id", least("a.busy", "b.busy"))
        .toDF("a", "b", "most_busy")
        .groupBy("a", "b", "most_busy")
        .count()
        .filter(col("count") + col("most_busy") >= min_shared)
    )
    for join_key, prefix in (("a", ""), ("b", "related_")):
        aliases = {name: prefix + name for name in ("keyword", "audience", "accounts")}
        pairs = keywords.keyed_by("id").attach(pairs, join_key, "inner", aliases)

    overlap = col("count") + size(array_intersect("accounts", "related_accounts"))
    columns = ["keyword", "audience", "related_keyword", "related_audience"]
    swapped = [
        col(old).alias(new) for old, new in zip(columns[2:] + columns[:2], columns)
    ]
    both_directions = inline(array(struct(*columns), struct(*swapped)))
    qualifying = pairs.withColumn("shared_users", overlap).filter(
        col("shared_users") >= min_shared
    )
    return qualifying.select(both_directions, "shared_users")


def _pairs_from_heavy_users(
    keywords: DataFrame,
    thresholds: DataFrame,
    top_k: int,
    min_shared: int,
    tile_keywords: int,
) -> DataFrame:
    """Return the pairs that could reach a keyword's top k through shared heavy users alone."""
    eligible = keywords.filter(col("busy") >= min_shared)

    def explode_prefix(df: DataFrame, min_overlap: Column, is_probe: bool) -> DataFrame:
        prefix = F.slice("accounts", 1, greatest(col("busy") - min_overlap + 1, lit(0)))
        account = explode(prefix).alias("account")
        probe_flag = lit(is_probe).alias("seeks")
        return df.select("id", "keyword", "audience", "accounts", account, probe_flag)

    overlap_to_tie = floor(null_to_zero("similarity") * col("audience")).cast("int")
    probes = eligible.join(thresholds, "keyword", "left")
    # Keep one extra candidate to allow for a keyword matching itself.
    candidates = top_n_per_group(
        eligible, ["accounts"], ["audience", "keyword"], top_k + 1
    )
    prefix_index = materialize(
        explode_prefix(
            probes, greatest(overlap_to_tie, lit(min_shared)), is_probe=True
        ).unionByName(explode_prefix(candidates, lit(min_shared), is_probe=False))
    )

    is_probe = col("seeks")
    grid_sizes = prefix_index.groupBy("account").agg(
        ceil(count_if(is_probe) / tile_keywords).alias("rows"),
        ceil(count_if(~is_probe) / tile_keywords).alias("columns"),
    )
    grid_sizes = Lookup(grid_sizes.filter("rows > 0 AND columns > 0"), "account")

    def explode_tile_indices(size_col: str, is_hashed: Column) -> Column:
        bucket = array(pmod(xxhash64("id"), size_col))
        return explode(
            when(is_hashed, bucket).otherwise(sequence(lit(0), col(size_col) - 1))
        )

    return (
        grid_sizes.attach(prefix_index, how="inner", stored=True)
        .withColumn("row", explode_tile_indices("rows", is_probe))
        .withColumn("column", explode_tile_indices("columns", ~is_probe))
        .groupBy("account", "row", "column")
        .applyInArrow(
            lambda tile: top_matches_in_tile(tile, top_k, min_shared),
            SIMILAR_PAIRS_SCHEMA,
        )
    )
