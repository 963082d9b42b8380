"""Batch inference: batch keywords, render prompts and call the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    md5,
    pmod,
    row_number,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from watchmill.domain import LABEL_DELIMITER
from watchmill.functions.labels import is_sendable_keyword
from watchmill.language_models import LanguageModel, ModelCaller, SamplingParams
from watchmill.operators.labels import filter_genre_entries
from watchmill.operators.ranking import first_per_group
from watchmill.operators.search import distinct_keywords, clean_keywords
from watchmill.prompts import GENRE_INSTRUCTIONS, build_genre_instructions
from watchmill.sources import schemas
from watchmill.workspace import materialize

DEFAULT_BATCH_SIZE = 100

# Only the last batch of a bucket can be partial, so about 1% of calls are wasted.
_BATCHES_PER_BUCKET = 50


def batch_keywords(
    keywords: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Split distinct keywords into rows of ``batch_id`` and at most ``batch_size`` ``keywords``.

    Keywords are hashed into buckets and numbered within each bucket, which avoids a global sort.
    The bucket count grows with the vocabulary. Batches and their ids are deterministic: they
    depend only on the set of keywords, not on row order.
    """
    if batch_size < 1:
        raise ValueError(f"The batch size must be positive, not {batch_size}")
    num_buckets = keywords.agg(
        ceil(count("keyword") / (batch_size * _BATCHES_PER_BUCKET))
    )
    bucket_window = Window.partitionBy("bucket").orderBy("keyword")
    return (
        keywords.select(
            "keyword", pmod(xxhash64("keyword"), num_buckets.scalar()).alias("bucket")
        )
        .withColumn("batch", ceil(row_number().over(bucket_window) / batch_size))
        .groupBy("bucket", "batch")
        .agg(sort_array(collect_list("keyword")).alias("keywords"))
        .select(md5(to_json("keywords")).alias("batch_id"), "keywords")
    )


def render_prompts(
    batches: DataFrame, instructions: str = GENRE_INSTRUCTIONS
) -> DataFrame:
    """Add each batch's ``prompt``: the instructions, then its keywords as one line of JSON."""
    prompt = concat(lit(f"{instructions}\n"), to_json("keywords"))
    return batches.withColumn("prompt", prompt)


def render_few_shot_prompts(
    keywords: DataFrame,
    entries: DataFrame,
    searches: DataFrame,
    max_examples: int = 7,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Render prompts for keywords with no genre, using up to ``max_examples`` labelled examples.

    Each example is the most searched keyword of its genre among those without conflicting labels,
    and examples are ordered by descending search count. Keywords that cannot be represented in a
    response line are excluded from both the batches and the examples.
    """
    is_sendable = is_sendable_keyword(col("keyword"))
    labelled = materialize(
        filter_genre_entries(entries)
        .filter(is_sendable)
        .groupBy("keyword")
        .agg(when(F.min("genre") == F.max("genre"), F.min("genre")).alias("genre"))
    )
    candidates = (
        clean_keywords(searches)
        .groupBy("keyword")
        .count()
        .join(labelled.dropna(), "keyword")
    )
    order_by = [desc("count"), "keyword"]
    examples = (
        first_per_group(candidates, ["genre"], order_by)
        .orderBy(*order_by)
        .take(max_examples)
    )
    example_lines = [
        f"{row['keyword']} {LABEL_DELIMITER} {row['genre']}" for row in examples
    ]

    unlabelled = (
        distinct_keywords(keywords)
        .filter(is_sendable)
        .join(labelled, "keyword", "anti")
    )
    batches = batch_keywords(materialize(unlabelled), batch_size)
    with_examples = batches.withColumn(
        "examples", lit(example_lines).cast("array<string>")
    )
    return render_prompts(with_examples, build_genre_instructions(example_lines))


def call_model(
    prompts: DataFrame,
    model: LanguageModel,
    concurrency: int,
    sampling: SamplingParams = SamplingParams(),
) -> DataFrame:
    """Return one response-log row per prompt, with at most ``concurrency`` model calls in flight.

    Failed calls are recorded with their error. Every action on the result calls the model again,
    so materialize it once and work from the materialized rows.
    """
    if concurrency < 1:
        raise ValueError(
            f"The number of concurrent calls must be positive, not {concurrency}"
        )
    repartitioned = prompts.select("batch_id", "keywords", "prompt").repartition(
        concurrency
    )
    return repartitioned.mapInArrow(ModelCaller(model, sampling), schemas.RESPONSE_LOG)
