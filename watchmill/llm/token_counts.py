"""Compute exact corpus token counts for any context limit from a single length histogram."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from watchmill.errors import ConfigurationError
from watchmill.functions.expressions import null_to_zero
from watchmill.llm.batches import make_text_udf
from watchmill.llm.tokens import ENCODING_SLICE_BYTES, Encoder
from watchmill.operators.ranking import with_running_totals


def compute_length_histogram(
    documents_df: DataFrame, vocabulary: str | None = None
) -> DataFrame:
    """Count documents by the token length of their ``text`` and add suffix sums.

    Returns one row per distinct ``length``, with its ``documents`` count and:

    - ``documents_at_least``, ``tokens_at_least``: document and token counts for documents of this
      length or longer;
    - ``total_documents``, ``total_tokens``: the same counts for the whole corpus;
    - ``quantile``: the fraction of documents of this length or shorter;
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length.

    Null and empty texts have length 0, long texts are encoded without truncation, and duplicate
    rows are counted separately. Other columns are ignored. Empty input returns no rows.
    """
    encoder = Encoder(vocabulary)
    token_count_udf = make_text_udf(
        lambda texts: pc.list_value_length(encoder.encode(texts)).to_numpy(),
        "bigint",
        ENCODING_SLICE_BYTES,
    )
    length = col("length")
    count = col("documents")
    counts_df = (
        documents_df.select(token_count_udf("text").alias("length"))
        .groupBy("length")
        .agg(F.count("*").alias("documents"))
    )
    totals_df = with_running_totals(
        counts_df, [length.desc()], {"longer": count, "tokens": length * count}
    )
    return totals_df.select(
        "length",
        "documents",
        col("longer").alias("documents_at_least"),
        col("tokens").alias("tokens_at_least"),
        col("longer_overall").alias("total_documents"),
        col("tokens_overall").alias("total_tokens"),
        expr("(longer_overall - longer + documents) / longer_overall").alias(
            "quantile"
        ),
        expr("tokens_overall - tokens + length * longer").alias("truncated_tokens"),
    )


def compute_length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``), return the smallest ``length`` reaching that quantile."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ConfigurationError("A quantile's share lies between 0 and 1")
    exploded_df = histogram_df.withColumn(
        "share", explode(lit(list(probabilities)).cast("array<double>"))
    )
    candidates_df = exploded_df.filter(col("quantile") >= col("share"))
    return candidates_df.groupBy("share").agg(F.min("length").alias("length"))


def compute_truncation_totals(
    histogram_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Compute ``cut_documents``, ``lost_tokens`` and ``kept_tokens`` for each context ``limit``.

    The suffix sums at the first length above a limit fully determine what it truncates.
    """
    exploded_df = histogram_df.withColumn(
        "limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    exceeds_limit = col("length") > col("limit")
    truncated_docs = null_to_zero(F.max(when(exceeds_limit, col("documents_at_least"))))
    lost_tokens = null_to_zero(
        F.max(when(exceeds_limit, col("tokens_at_least")))
    ) - truncated_docs * col("limit")
    return exploded_df.groupBy("limit").agg(
        truncated_docs.alias("cut_documents"),
        lost_tokens.alias("lost_tokens"),
        (F.max("total_tokens") - lost_tokens).alias("kept_tokens"),
    )
