"""Streaming job over the response log of an in-progress classification run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, inline, sort_array

from watchmill.functions.expressions import pushdown_barrier, min_nulls_first
from watchmill.functions.labels import parse_response_entries
from watchmill.operators.labels import filter_successful_calls
from watchmill.sources import schemas
from watchmill.streaming.base import StatefulAggregationJob


class ResponseDictionary(StatefulAggregationJob):
    """Track the minimum category (in byte order) and call count for each keyword in the responses."""

    input_schema = schemas.RESPONSE_LOG

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "keyword string, category string, calls bigint"
        super().__init__(spark, folder, schema, ["keyword"])

    def transform(self, df: DataFrame) -> DataFrame:
        # Streaming does not support distinct counts, so deduplicate keywords within each call.
        def is_first_occurrence(entry: Column, index: Column) -> Column:
            return ~entry["keyword"].eqNullSafe(get("entries", index - 1)["keyword"])

        sorted_entries = sort_array(parse_response_entries(col("response")))
        return (
            filter_successful_calls(df)
            .select(pushdown_barrier(sorted_entries).alias("entries"))
            .select(inline(F.filter("entries", is_first_occurrence)))
            .filter(col("keyword") != "")
            .groupBy("keyword")
            .agg(
                min_nulls_first(col("category")).alias("category"),
                count("*").alias("calls"),
            )
        )
