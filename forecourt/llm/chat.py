"""Build training examples from multi-party dialogues using only built-in Spark functions.

Each dialogue is rendered once per participant. That participant's turns get the assistant role and
count towards the training loss; all other participants become named users.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode_outer,
    expr,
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

from forecourt.functions.columns import let
from forecourt.operators.skew import add_row_numbers, split_hot_keys

MAX_TURNS = 1024
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``start``, role and name, newline, text, ``end`` and newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    before_name: str = " name="

    def defuse(self, text: Column) -> Column:
        """Escape turn markers in the text by inserting a space, preventing turn injection."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def header(self, message: Column) -> Column:
        """Render the message header, which is always excluded from the loss."""
        speaker = concat_ws(self.before_name, message["role"], message["name"])
        return concat(lit(self.start), speaker, lit("\n"))

    def render(self, message: Column) -> Column:
        """Render a message as a complete turn."""
        return concat(self.header(message), message["content"], lit(self.end + "\n"))


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "speaker",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render turns (conv_id, turn, ``speaker``, text) once with each participant as the assistant.

    Returns conv_id, ``part``, ``assistant`` (the participant), ``messages`` (role, name, content,
    trained), the rendered ``text``, and ``loss_spans``: zero-based, half-open code point ranges
    (``start``, ``end``) covering each assistant turn's content and end marker.

    Dialogues longer than ``max_turns`` are split into consecutive parts of up to that many turns,
    each rendered for its own participants. Later parts are prefixed with context that is excluded
    from the loss: the first part's system turns before any participant speaks, and the last turn
    of the previous part. No turns are dropped, and no row or task holds more than one part and its
    context.

    The ``system`` speaker keeps the system role, and a null speaker becomes an unnamed user.
    Neither counts as a participant; a part with no participants yields one row with a null
    assistant. Null text is treated as empty. Turns are ordered by turn number (nulls first), then
    speaker and text, and deduplicated on all four columns. Turns with a null conv_id form a single
    dialogue. Other columns are ignored.
    """
    # Wrap conv_id in a struct to get a null-safe join key.
    turns_df = turns.select(
        struct("conv_id").alias("dialogue"),
        "turn",
        col(speaker).cast("string").alias("speaker"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    sort_cols = ["turn", "speaker", "text"]
    short_df, long_df = split_hot_keys(turns_df, "dialogue", max_turns)
    parts_df = short_df.withColumns(
        {"part": lit(0).cast("long"), "context": lit(False)}
    )
    if long_df is not None:
        numbered_df = add_row_numbers(
            long_df.distinct(), "dialogue", sort_cols, "number"
        )
        parts_df = parts_df.unionByName(_split_into_parts(numbered_df, max_turns))

    speakers = array_distinct(
        F.filter("turns", lambda turn: ~turn["context"])["speaker"]
    )
    return (
        parts_df.groupBy("dialogue", "part")
        .agg(sort_array(collect_set(struct(*sort_cols, "context"))).alias("turns"))
        # Drop the trailing context-only part created when a dialogue exactly fills its last part.
        .filter(size(speakers) > 0)
        .withColumn(
            "assistant", explode_outer(F.filter(speakers, lambda name: name != SYSTEM))
        )
        .withColumn(
            "messages", transform("turns", lambda turn: _build_message(turn, template))
        )
        .select(
            "dialogue.conv_id",
            "part",
            "assistant",
            "messages",
            array_join(transform("messages", template.render), "").alias("text"),
            _loss_spans(col("messages"), template).alias("loss_spans"),
        )
    )


def _split_into_parts(numbered_df: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn to a ``part`` and copy it to any parts that need it as ``context``."""
    row_number = col("number")
    speaker = col("speaker")
    parts_df = numbered_df.withColumn("part", expr(f"number div {max_turns}"))
    overlap_df = parts_df.filter((row_number + 1) % max_turns == 0).withColumn(
        "part", col("part") + 1
    )
    running_window = Window.partitionBy("dialogue").orderBy("number")
    system_prompt_df = (
        parts_df.filter(row_number < max_turns)
        .withColumn("spoken", count_if(speaker != SYSTEM).over(running_window))
        .filter((speaker == SYSTEM) & (col("spoken") == 0))
        .drop("spoken", "part")
        .join(overlap_df.select("dialogue", "part"), "dialogue")
    )
    context_df = system_prompt_df.unionByName(overlap_df).withColumn(
        "context", lit(True)
    )
    return (
        parts_df.withColumn("context", lit(False))
        .unionByName(context_df)
        .drop("number")
    )


def _build_message(turn: Column, template: ChatTemplate) -> Column:
    speaker = turn["speaker"]
    is_assistant = coalesce(speaker == col("assistant"), lit(False))
    role = when(is_assistant, ASSISTANT).when(speaker == SYSTEM, SYSTEM).otherwise(USER)
    name = template.defuse(regexp_replace(speaker, r"\R", " "))
    return struct(
        role.alias("role"),
        when(role == USER, name).alias("name"),
        template.defuse(turn["text"]).alias("content"),
        (is_assistant & ~turn["context"]).alias("trained"),
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def append_offset(offsets: Column, message: Column) -> Column:
        end = element_at(offsets, -1) + length(template.render(message))
        return concat(offsets, array(end))

    def build_spans(offsets: Column) -> Column:
        def build_span(message: Column, i: Column) -> Column:
            start = offsets[i] + length(template.header(message))
            end = offsets[i + 1] - 1
            return when(
                message["trained"], struct(start.alias("start"), end.alias("end"))
            )

        return array_compact(transform(messages, build_span))

    return let(
        aggregate(messages, array(lit(0)).cast("array<long>"), append_offset),
        build_spans,
    )
