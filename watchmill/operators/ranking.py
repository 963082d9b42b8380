"""Rankings and running totals that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from watchmill.functions.expressions import null_to_zero
from watchmill.workspace import materialize


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Keep the top ``n`` rows of each group and add their 1-based rank as ``place``.

    For limits up to 1,000, Spark applies a window group limit before the shuffle, so the final
    task for a group receives only a few rows from each upstream task, however large the group is.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row of each group."""
    return top_n_per_group(df, group_by, order_by, 1).drop("place")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums over the whole table, or within a few very large groups.

    Each entry of ``totals`` adds two columns: ``name`` sums its expression up to and including
    the current row, and ``name_overall`` sums it over the whole group. ``order_by`` must not have
    ties, and the ``within`` columns must not be null.

    Rows are range-partitioned into blocks of similar size and materialized to fix the partition
    boundaries. Each block is summed independently, then offset by the totals of preceding blocks.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    blocks = materialize(partitioned)
    block_key = [*within, "_block"]

    # The offsets table is small: one row per shuffle partition, plus one per group.
    block_window = Window.partitionBy(*within).orderBy("_block")
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        blocks.groupBy(*block_key)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *block_key,
            *(
                null_to_zero(F.sum(name).over(preceding_blocks)).alias(name)
                for name in totals
            ),
            *(F.sum(name).over(all_blocks).alias(f"{name}_overall") for name in totals),
        )
    )

    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(name) + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        blocks.join(broadcast(offsets), block_key)
        .withColumns(running_totals)
        .drop("_block")
    )
