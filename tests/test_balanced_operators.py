"""Tests for the operators that prevent task skew from hot keys and long graph chains."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.comparison import assert_rows_equal, create_df, physical_plan
from watchmill.operators.graph import connected_components, resolve_terminal_nodes
from watchmill.operators.lookup import Lookup
from watchmill.operators.ranking import with_running_totals
from watchmill.operators.sieve import KeyBloomFilter
from watchmill.session import session_settings

LOOKUP_ROWS = [("hot", 1), ("cold", 2), (None, 3), ("unused", 4)]
FACT_ROWS = [("hot",)] * 300 + [(None,)] * 200 + [("cold",), ("unknown",)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    lookup_df = create_df(spark, "key string, value int", LOOKUP_ROWS)
    facts_df = create_df(spark, "key string", FACT_ROWS)
    assert_rows_equal(
        Lookup(lookup_df, "key").attach(facts_df, how=how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_duplicate_hot_key_rows_are_spread_across_all_partitions(
    spark, as_if_large, hot_key
):
    facts_df = create_df(spark, "key string", [(hot_key,)] * 4000)
    joined_df = Lookup(
        create_df(spark, "key string, value int", LOOKUP_ROWS), "key"
    ).attach(facts_df)
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "value").collect()
    )
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 2000


def test_salting_two_join_keys_uses_one_checkpoint(spark, as_if_large):
    rows = [("cold", "hot")] * 4000 + [("hot", None), ("unknown", "cold")]
    facts_df = create_df(spark, "one string, other string", rows)
    lookup = Lookup(create_df(spark, "key string, value int", LOOKUP_ROWS), "key")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    joined_df = lookup.attach_each(
        facts_df, {"one": {"value": "first"}, "other": {"value": "second"}}
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1

    values_by_key = {"hot": 1, "cold": 2}
    assert_rows_equal(
        joined_df, [(*keys, *map(values_by_key.get, keys)) for keys in rows]
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "*").collect()
    )
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 2000


def test_broadcast_decision_uses_uncompressed_size(spark):
    facts_df = create_df(spark, "key string", FACT_ROWS)
    schema = "key string, value string"
    small_df = create_df(spark, schema, [("hot", "x")])
    compressible_df = create_df(
        spark, schema, [(str(n), "x" * 9000) for n in range(50)]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "SortMergeJoin" not in physical_plan(
            Lookup(small_df, "key").attach(facts_df)
        )
        assert "SortMergeJoin" in physical_plan(
            Lookup(compressible_df, "key").attach(facts_df)
        )


def test_running_totals_carry_over_between_blocks(spark, as_if_large):
    groups = {"large": list(range(300)), "small": [5, 7], "last": list(range(40))}
    df = create_df(
        spark, "g string, n int", [(g, n) for g in groups for n in groups[g]]
    )
    totals_df = with_running_totals(df, [desc("n")], {"total": col("n")}, within=["g"])
    expected = [
        (group, n, total, sum(numbers))
        for group, numbers in groups.items()
        for n, total in zip(numbers[::-1], accumulate(numbers[::-1]))
    ]
    assert_rows_equal(totals_df.select("g", "n", "total", "total_overall"), expected)


@pytest.mark.parametrize("length", [1, 8, 21])
def test_chains_resolve_to_terminal_node(spark, length):
    edges_df = create_df(
        spark, "node int, target int", [(n, n + 1) for n in range(length)]
    )
    assert_rows_equal(
        resolve_terminal_nodes(edges_df).rows,
        [(n, length, length - n) for n in range(length)],
    )


def test_resolve_terminal_nodes_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_terminal_nodes(
            create_df(spark, "node int, target int", [(1, 2), (2, 3), (3, 1)])
        )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 140))]
    edges += [(201, 202), (202, 203), (203, 201), (202, 201), (300, 300)]
    expected = [(node, 0) for node in range(1, 60)] + [(202, 201), (203, 201)]
    expected += [(node, 100) for node in [*range(101, 140), 199]]
    assert_rows_equal(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )


@pytest.mark.parametrize("keys", [0, 1000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, keys):
    values = [*range(10_000), 7, None]
    bloom_filter = KeyBloomFilter(Lookup(spark.range(keys), "id"))
    split_dfs = bloom_filter.split(create_df(spark, "id bigint", zip(values)))
    candidates, rejected = ([value for (value,) in df.collect()] for df in split_dfs)
    assert Counter(candidates + rejected) == Counter(values) and None in rejected
    assert set(range(keys)) <= set(candidates) and len(candidates) <= 1.1 * keys
