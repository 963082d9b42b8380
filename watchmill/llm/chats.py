"""Build training examples from multi-speaker conversations using native Spark functions.

Each conversation is rendered once per participant, with that participant as the assistant and the
others as named users, so each participant turn contributes to the loss in exactly one example.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from watchmill.errors import ConfigurationError
from watchmill.functions.expressions import null_to_zero
from watchmill.llm.jobs import stored_result
from watchmill.operators.lookup import Lookup
from watchmill.workspace import materialize

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as ``start``, a header line, text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    assistant: str = "assistant"
    user: str = "user"
    name_prefix: str = " name="

    def header(self, speaker: Column, participant: Column) -> Column:
        """Return the header line for a turn by ``speaker``, with ``participant`` as assistant."""
        name = regexp_replace(self.plain(speaker), r"(?U)\s+", "_")
        role = (
            when(speaker == self.system, self.system)
            .when(speaker == participant, self.assistant)
            .otherwise(concat_ws(self.name_prefix, lit(self.user), name))
        )
        return concat(lit(self.start), role, lit("\n"))

    def plain(self, text: Column) -> Column:
        """Replace each start or end marker in the text with a space to prevent turn injection."""
        return regexp_replace(
            text, f"{re.escape(self.start)}|{re.escape(self.end)}", " "
        )


def render_participant_views(
    conversations: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the turns (``conv_id``, ``turn``, speaker, ``text``) once per participant.

    Each output row has ``conv_id``, ``participant``, ``part``, the rendered ``text``, a
    ``loss_mask`` that is true for the participant's turns, and ``loss_spans``: the ``start`` and
    ``end`` offsets, in code points, of the participant's messages, including the end marker. System
    turns keep their role and are excluded from the loss. Conversations with more than
    ``turns_per_part`` turns are split into parts, numbered from 0, that concatenate to the full
    text, so no task has to hold an entire conversation.

    Turns are ordered by ``turn`` (nulls last), then by speaker and text hash. Duplicate rows count
    once. Null text is treated as empty, and long texts are not truncated. A null speaker is
    rendered as an unnamed user and is not a participant; conversations without participants produce
    no rows. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ConfigurationError("A part must hold at least one turn")
    text = coalesce("text", lit(""))
    position = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        col(speaker).cast("string").alias("speaker"),
        xxhash64(text).alias("digest"),
    )
    turns = conversations.select(
        struct("conv_id").alias("conversation"),
        position.alias("position"),
        text.alias("text"),
    )
    turn_parts = _assign_parts(turns.drop("text").distinct(), turns_per_part)

    # Few turns fall outside the first part, so the texts are usually shuffled only once.
    key = struct("conversation", "position")
    part_lookup = Lookup(
        turn_parts.filter(col("part") > 0).select(key.alias("key"), "part"), "key"
    )
    message = struct(
        "position", "position.speaker", template.plain(col("text")).alias("text")
    )
    parts = (
        part_lookup.attach(turns, key)
        .groupBy("conversation", null_to_zero("part").alias("part"))
        .agg(sort_array(collect_set(message)).alias("turns"))
    )
    views = (
        turn_parts.select("conversation", col("position.speaker").alias("participant"))
        .filter(col("participant") != template.system)
        .distinct()
        .join(
            turn_parts.groupBy("conversation").agg(F.max("part").alias("last")),
            "conversation",
        )
        .withColumn("part", explode(sequence(lit(0), "last")))
    )
    return _render_views(parts.join(views, ["conversation", "part"]), template)


@stored_result
def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a ``part`` by numbering the turns across evenly sized range partitions."""
    partitioned = turns.repartitionByRange("conversation", "position")
    blocks = materialize(partitioned.withColumn("block", spark_partition_id()))
    running_count = F.sum("count").over(
        Window.partitionBy("conversation").orderBy("block")
    )
    # Only a block's first conversation can start in an earlier block, so there is at most one
    # offset row per block.
    block_offsets = (
        blocks.groupBy("conversation", "block")
        .count()
        .select("conversation", "block", (running_count - col("count")).alias("before"))
        .filter(col("before") > 0)
    )
    row_num = row_number().over(
        Window.partitionBy("conversation", "block").orderBy("position")
    )
    part = floor((null_to_zero("before") + row_num - 1) / turns_per_part).alias("part")
    return blocks.join(
        broadcast(block_offsets), ["conversation", "block"], "left"
    ).select("conversation", "position", part)


def _render_views(views: DataFrame, template: ChatTemplate) -> DataFrame:
    participant = col("participant")

    def to_message(turn: Column) -> Column:
        return struct(
            template.header(turn.speaker, participant).alias("header"),
            concat(turn.text, lit(template.end)).alias("body"),
            turn.speaker.eqNullSafe(participant).alias("learned"),
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.at + length(message.header)
        end = start + length(message.body)
        appended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message.learned, appended).otherwise(acc.spans)
        return struct((end + 1).alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("at"), empty_spans.alias("spans"))
    lines = transform("messages", lambda msg: concat(msg.header, msg.body, lit("\n")))
    return views.withColumn("messages", transform("turns", to_message)).select(
        "conversation.conv_id",
        "participant",
        "part",
        array_join(lines, "").alias("text"),
        col("messages.learned").alias("loss_mask"),
        aggregate("messages", initial_state, accumulate_spans).spans.alias(
            "loss_spans"
        ),
    )
