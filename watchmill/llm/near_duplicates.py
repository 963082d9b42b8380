"""Near-duplicate clustering with weighted MinHash and locality-sensitive hashing (LSH).

Shingles are TF-IDF weighted, so boilerplate counts for less than a document's distinctive content.
Improved consistent weighted sampling (Ioffe, 2010) produces signatures whose collision probability
equals the weighted Jaccard similarity. Signatures are banded into LSH buckets, and candidate pairs
are verified exactly.

Buckets are never expanded into all pairs. Each member is first compared with one pivot. The
overlaps with the pivot give an upper bound on the overlap of any two members, so only pairs that
are still in different clusters and pass that bound are also compared. This pruning loses no
connectivity within a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from watchmill.errors import ConfigurationError
from watchmill.llm.batches import make_row_udf
from watchmill.llm.components import find_connected_components
from watchmill.llm.jobs import document_key, to_keyed_rows, stored_result
from watchmill.llm.shingle_weights import (
    CHUNK_BYTES,
    ShingleVector,
    map_shingle_vectors,
)
from watchmill.llm.words import deterministic_random, mix64
from watchmill.operators.ranking import first_per_group
from watchmill.workspace import materialize

_SKETCH_SCHEMA = """node bigint, total double, shared double, commonness double, buckets array<bigint>,
    shingles binary, weights binary"""
_SAMPLING_BLOCK_SIZE = 128
_TILE_SIZE = 256
# Prevents floating-point rounding from rejecting values exactly at a bound.
_TOLERANCE_FACTOR = 1 - 1e-9


@dataclass(frozen=True)
class WeightedMinHash:
    """Matches two texts if the weighted Jaccard similarity of their shingles reaches ``threshold``.

    With the defaults, a pair at the threshold shares a bucket with probability 0.9999.
    ``chunk_bytes`` is the amount of text for which a task computes weights at a time.

    Duplicates inflate the document frequencies of their shingles, so the more often a text is
    copied, the more small edits outweigh the shared content. ``smoothing`` bounds this effect at
    any corpus size by adding a fraction of the corpus size to every frequency. By default, a
    shingle in a third of all rows has 0.57 times the weight of a unique shingle, and one in all
    rows has 0.29 times. Set it to 0 for standard TF-IDF weights.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    chunk_bytes: int = CHUNK_BYTES
    smoothing: float = 0.1

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.samples_per_band,
            self.chunk_bytes,
        )
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ConfigurationError(
                "The threshold lies in (0, 1], and all sizes are positive"
            )
        if self.smoothing < 0:
            raise ConfigurationError("The smoothing cannot be negative")

    def sketches(self, vectors: Iterable[ShingleVector]) -> Iterator[dict | None]:
        """Yield a sketch of each document with its LSH buckets and its non-unique shingles.

        Identical vectors get the same ``node`` id. A document with too much weight in unique
        shingles cannot reach the threshold with any other, so it is not sampled and yields None.
        """
        for shingles, weights, frequencies in vectors:
            is_shared = frequencies > 1
            total_weight = weights.sum(dtype=float)
            shared_weight = weights[is_shared].sum(dtype=float)
            if shared_weight < self.threshold * total_weight * _TOLERANCE_FACTOR:
                yield None
                continue
            samples = draw_weighted_samples(
                shingles, weights, self.bands * self.samples_per_band
            )
            yield {
                "node": xxhash.xxh3_64_intdigest(shingles.tobytes() + weights.tobytes())
                - 2**63,
                "total": total_weight,
                "shared": shared_weight,
                "commonness": np.log(frequencies).mean(dtype=float),
                "buckets": samples.reshape(self.bands, -1).sum(axis=1).view(np.int64),
                "shingles": shingles[is_shared].tobytes(),
                "weights": weights[is_shared].tobytes(),
            }


def draw_weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw ``num_samples`` consistent weighted samples, each hashed with its level and index."""
    multipliers = (deterministic_random(5, num_samples, 1) >> 32).astype(np.uint32) | 1
    sample_idx = np.arange(num_samples)
    min_ranks = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    for start in range(0, len(shingles), _SAMPLING_BLOCK_SIZE):
        block = slice(start, start + _SAMPLING_BLOCK_SIZE)
        # Five uniform values in (0, 1) per sample and shingle, deterministic across documents.
        bits = (multipliers * shingles[block].astype(np.uint32)) >> 8 | 1
        uniform = bits.view(np.int32).astype(np.float32) * np.float32(2**-24)
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        level = np.floor(np.log(weights[block]) / step + uniform[4])
        rank = np.log(scale) - step * (level - uniform[4] + 1)

        min_idx = rank.argmin(axis=1)
        is_new_min = rank[sample_idx, min_idx] < min_ranks
        min_ranks[is_new_min] = rank[sample_idx, min_idx][is_new_min]
        selected_levels = level[sample_idx, min_idx].astype(np.int64).view(np.uint64)
        samples[is_new_min] = (shingles[block][min_idx] + selected_levels)[is_new_min]
    return mix64(samples ^ deterministic_random(num_samples))


@stored_result
def near_duplicate_classes(
    documents: DataFrame, method: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Return each row's ``doc_id``, its ``class_id`` and the ``class_size`` in rows.

    A class is a connected component of the similarity graph, identified by its smallest ``doc_id``
    (nulls first). Texts are compared in full, ignoring case and punctuation, and document
    frequencies are computed over all rows. A text shorter than the shingle size forms a single
    shingle. Null is treated as empty, and a text without words matches only identical texts.
    Duplicate rows count as ordinary copies. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    classes_df = _assign_duplicate_classes(documents, method)
    return classes_df.select(
        "doc.doc_id", col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, method: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged row per class, with the smallest ``doc_id``."""
    canonical_df = stored_result(_assign_duplicate_classes)(documents, method).filter(
        col("doc") == col("first")
    )
    retained_df = to_keyed_rows(documents).join(
        canonical_df.select("doc"), "doc", "left_semi"
    )
    return first_per_group(
        retained_df, ["doc"], [xxhash64(col("row").cast("string"))]
    ).select("row.*")


def _assign_duplicate_classes(
    documents: DataFrame, method: WeightedMinHash
) -> DataFrame:
    """Return each row's key (``doc``), its class's smallest key (``first``) and ``class_size``."""
    texts_df = documents.select(document_key(), "text")
    weighting_args = (method.shingle_words, method.smoothing, method.chunk_bytes)
    sketches_df = materialize(
        map_shingle_vectors(texts_df, method.sketches, _SKETCH_SCHEMA, *weighting_args)
    )
    sampled_df = sketches_df.filter(col("node").isNotNull())
    nodes_df = materialize(sampled_df.drop("doc").dropDuplicates(["node"]))

    members_df = materialize(
        _with_component(
            sampled_df.select("doc", "node"), _cluster_similar_nodes(nodes_df, method)
        )
    )
    classes_df = materialize(
        members_df.groupBy("component").agg(
            F.min("doc").alias("first"), count("*").alias("size")
        )
    )
    clustered_df = members_df.join(classes_df, "component").select(
        "doc", "first", "size"
    )
    singletons_df = sketches_df.filter(col("node").isNull()).select(
        "doc", "doc", lit(1)
    )
    return clustered_df.union(singletons_df).withColumnRenamed("size", "class_size")


def _cluster_similar_nodes(nodes_df: DataFrame, method: WeightedMinHash) -> DataFrame:
    """Return the connected components of the verified edges between nodes that share a bucket."""
    bucket = explode("buckets").alias("bucket")
    entries_df = nodes_df.select("node", "total", "shared", "commonness", bucket)
    # Use the member with the most frequent shingles as the pivot, as it is likely the original.
    pivot = F.max(struct("commonness", "node"))["node"].alias("pivot")
    buckets_df = entries_df.groupBy("bucket").agg(pivot, count("*").alias("size"))
    non_pivots_df = materialize(
        entries_df.drop("commonness")
        .join(materialize(buckets_df.filter(col("size") > 1)), "bucket")
        .filter(col("node") != col("pivot"))
    )
    pivot_pairs_df = materialize(
        _compute_pair_similarity(non_pivots_df.select("node", "pivot"), nodes_df)
    )
    is_match = col("similarity") >= method.threshold * _TOLERANCE_FACTOR
    edges_df = pivot_pairs_df.filter(is_match)
    components_df = find_connected_components(edges_df)

    pivot_overlap_df = pivot_pairs_df.select(
        col("a").alias("node"), col("b").alias("pivot"), "common"
    )
    members_df = non_pivots_df.filter(col("size") > 2).join(
        pivot_overlap_df, ["node", "pivot"]
    )
    candidate_pairs_df = _find_remaining_candidate_pairs(
        materialize(_with_component(members_df, components_df)), method.threshold
    )
    extra_edges_df = materialize(
        _compute_pair_similarity(candidate_pairs_df, nodes_df).filter(is_match)
    )
    return (
        components_df
        if extra_edges_df.isEmpty()
        else find_connected_components(edges_df.union(extra_edges_df))
    )


def _with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = df.join(components_df, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def _compute_pair_similarity(pairs_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Compute the ``common`` weight and exact ``similarity`` of each distinct pair ``(a, b)``."""

    def select_join_side(prefix: str) -> DataFrame:
        vectors_df = nodes_df.select("node", "total", struct("shingles", "weights"))
        return vectors_df.toDF(prefix, f"{prefix}_total", f"{prefix}_vector")

    intersection = make_row_udf(_intersection_weight, "double")("a_vector", "b_vector")
    return (
        materialize(pairs_df.toDF("a", "b").distinct())
        .join(select_join_side("a"), "a")
        .join(select_join_side("b"), "b")
        .withColumn("common", intersection)
        .select(
            "a",
            "b",
            "common",
            expr("common / (a_total + b_total - common) AS similarity"),
        )
    )


def _intersection_weight(one: pa.StructScalar, other: pa.StructScalar) -> float:
    shingles = [
        np.frombuffer(vector["shingles"].as_buffer(), np.uint64)
        for vector in (one, other)
    ]
    weights = [
        np.frombuffer(vector["weights"].as_buffer(), np.float32)
        for vector in (one, other)
    ]
    _, left_idx, right_idx = np.intersect1d(
        *shingles, assume_unique=True, return_indices=True
    )
    return np.minimum(weights[0][left_idx], weights[1][right_idx]).sum(dtype=float)


def _find_remaining_candidate_pairs(
    bucket_members_df: DataFrame, threshold: float
) -> DataFrame:
    """Return same-bucket pairs that are in different components but could still match.

    Each member's weight is split into three parts: ``inside`` (shared with the pivot), ``outside``
    (shared only with other documents) and ``private`` (unique to the member). The intersection of
    two members is at most their minimum ``inside`` plus their minimum ``outside``. Members of a
    bucket's largest component are never paired with each other. The rest are paired only if they
    pass the bound against the bucket's best-case values. Large buckets are salted into tiles to
    limit join skew.
    """
    members_df = bucket_members_df.select(
        "bucket",
        "node",
        "component",
        "total",
        col("common").alias("inside"),
        (col("shared") - col("common")).alias("outside"),
        (col("total") - col("shared")).alias("private"),
    )
    best_case_aggs = [
        *(F.max(name).alias(name) for name in ("inside", "outside")),
        *(F.min(name).alias(name) for name in ("total", "private")),
    ]
    mixed_buckets_df = materialize(
        members_df.groupBy("bucket", "component")
        .agg(count("*").alias("size"), *best_case_aggs)
        .groupBy("bucket")
        .agg(
            count("*").alias("components"),
            F.max(struct("size", "component"))["component"].alias("largest"),
            ceil(F.sum("size") / _TILE_SIZE).alias("tiles"),
            struct(*best_case_aggs).alias("best"),
        )
        .filter(col("components") > 1)
    )
    member = struct("node", "component", "inside", "outside", "total", "private")
    mixed_members_df = materialize(
        members_df.join(mixed_buckets_df, "bucket").select(
            "bucket", "largest", "tiles", "best", member.alias("member")
        )
    )

    def can_reach_threshold(one: Column, other: Column) -> Column:
        max_intersection = least(one.inside, other.inside) + least(
            one.outside, other.outside
        )
        min_union = one.total + greatest(other.total - max_intersection, other.private)
        return max_intersection >= min_union * (threshold * _TOLERANCE_FACTOR**2)

    left, right = col("member"), col("other")
    replicated_df = mixed_members_df.filter(
        (left.component != col("largest")) & can_reach_threshold(left, col("best"))
    ).select("bucket", left, explode(sequence(lit(0), col("tiles") - 1)).alias("tile"))
    salted_df = mixed_members_df.select(
        "bucket", "largest", left.alias("other"), pmod(left.node, "tiles").alias("tile")
    )
    is_canonical_order = (right.component == col("largest")) | (left.node < right.node)
    return (
        replicated_df.join(salted_df, ["bucket", "tile"])
        .filter(
            (left.component != right.component)
            & is_canonical_order
            & can_reach_threshold(left, right)
        )
        .select(least(left.node, right.node), greatest(left.node, right.node))
    )
