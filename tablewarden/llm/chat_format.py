"""Convert multi-speaker conversations into training examples, one per speaker's perspective.

Only native column expressions are used, so all rows stay in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tablewarden.operators.ordering import with_row_number
from tablewarden.operators.skew import Lookup

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"


def rotate_perspectives(
    conversations: DataFrame, speaker_col: str = "role", max_turns: int = 512
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    `conversations` has one row per turn, with `conv_id`, `turn`, `text` and the `speaker_col`
    column. The participant's turns are rendered as `assistant` and the others' as
    `user name=<speaker>`. `system` is not a participant and keeps its role. Special tokens in texts
    and names are escaped by inserting a space, to prevent turn injection.

    The result has `conv_id`, `part`, `perspective`, `n_turns`, the rendered `text`, and its
    `loss_spans`: the offsets of the participant's message bodies, each including its end token.
    Conversations longer than `max_turns` are split into parts numbered from 0, each rendered for
    its own participants, so every participant turn appears in exactly one loss span.

    Duplicate rows are dropped. Turns with the same number are ordered by speaker and text, and null
    turn numbers sort last. A null text becomes empty, a null speaker becomes `unknown`, and rows
    with a null `conv_id` form one conversation. A part with only `system` turns yields one row with
    a null `perspective`. Other columns are ignored.
    """
    turn = struct(
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        coalesce("text", lit("")).alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    turns = conversations.select(
        struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    parts = (
        _chunk_conversations(turns, max_turns)
        .groupBy("conversation", "part")
        .agg(sort_array(collect_set("turn")).alias("turns"))
    )
    participants = array_remove(array_distinct("turns.speaker"), SYSTEM_ROLE)
    perspectives = parts.withColumn("perspective", explode_outer(participants))
    rendered = perspectives.withColumn("messages", transform("turns", _build_message))
    return rendered.select(
        "conversation.conv_id",
        "part",
        "perspective",
        size("messages").cast("long").alias("n_turns"),
        array_join(transform("messages", _render_message), "").alias("text"),
        _compute_loss_spans(col("messages")).alias("loss_spans"),
    )


def _chunk_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn a `part`. Only long conversations need range-partitioned row numbering."""
    turn_counts = turns.groupBy("conversation").count()
    long_conversations = Lookup.of(
        turn_counts.where(col("count") > max_turns), ["conversation"]
    )
    joined_df = long_conversations.join(turns, "left", spread_by=["turn"])
    short_df = joined_df.where(col("count").isNull()).withColumn("part", lit(0))
    long_df = joined_df.where(col("count").isNotNull()).distinct()
    numbered_df = with_row_number(long_df, ["conversation"], ["turn"], "number")
    chunked_df = numbered_df.withColumn("part", floor((col("number") - 1) / max_turns))
    return short_df.unionByName(chunked_df.drop("number"))


def _sanitize_special_tokens(text: Column) -> Column:
    for token in (TURN_START, TURN_END):
        text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
    return text


def _build_message(turn: Column) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(col("perspective"))
    name = _sanitize_special_tokens(regexp_replace(turn["speaker"], r"\s", "_"))
    role = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise(concat(lit("user name="), name))
    )
    return struct(
        concat(lit(TURN_START), role, lit("\n")).alias("header"),
        concat(_sanitize_special_tokens(turn["text"]), lit(TURN_END)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _render_message(message: Column) -> Column:
    return concat(message["header"], message["body"], lit("\n"))


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["header"])
        end = start + length(message["body"])
        with_span = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["is_own"], with_span).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    initial_value = struct(
        lit(0).cast("long").alias("length"), empty_spans.alias("spans")
    )
    return aggregate(messages, initial_value, accumulate_spans)["spans"]
