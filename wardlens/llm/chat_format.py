"""Convert multi-party conversations into chat training examples using only DataFrame operations.

Each conversation is rendered once from each participant's perspective: that speaker is the assistant, everyone
else is a named user, and only the assistant's messages contribute to the loss. The format is ChatML::

    <|im_start|>user name=ann
    Is it raining?<|im_end|>
    <|im_start|>assistant
    Not yet.<|im_end|>
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.tasks import sanitize_text
from wardlens.operators.joins import LookupTable
from wardlens.operators.ordered import OrderedGroups, running_sum
from wardlens.sources.scratch import materialize

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM_ROLE = "system"
_NON_PARTICIPANT_ROLES = ["", SYSTEM_ROLE]

PART_CHARS = 500_000
# Added to each turn's text length, so that the number of empty turns in a part is also bounded.
_TURN_OVERHEAD_CHARS = 50

_TURN_ORDER = ["is_unnumbered", "turn", "speaker", "text"]


def render_perspectives(
    turns: DataFrame, speaker_column: str = "role", part_chars: int = PART_CHARS
) -> DataFrame:
    """Render one example per conversation and participant from rows of ``conv_id``, ``turn``, speaker and ``text``.

    Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``, the rendered ``text``, and ``loss_spans``: the
    ``start`` and exclusive ``end``, in code points, of each of the speaker's messages including its end token.

    To bound row size, a new ``part`` begins at the first turn that starts past each multiple of ``part_chars``.
    Every participant gets every part, even those in which they have no turns, so concatenating their texts in
    ``part`` order always yields the full conversation. Span offsets are relative to the start of their part.

    ``system`` turns keep their role in every perspective, and turns with a null or empty speaker are rendered as an
    unnamed user. Neither is a participant, so a conversation with only such turns produces no rows. Turns are sorted
    by number with nulls last, then by speaker and text, and are deduplicated. Null text is treated as empty, a null
    ``conv_id`` is treated as a regular key, and other columns are dropped. ``<|`` in a name or text is escaped as
    ``<\\|`` to prevent special token injection. Empty input produces empty output.
    """
    turns = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        sanitize_text(speaker_column).alias("speaker"),
        sanitize_text().alias("text"),
    )
    views = _build_speaker_views(turns, part_chars)
    messages = F.transform(
        "turns", lambda turn: _format_message(turn, F.col("speaker"))
    )
    lines = F.transform(
        "messages",
        lambda message: F.concat(message["header"], message["body"], F.lit("\n")),
    )
    return views.withColumn("messages", messages).select(
        "conv_id",
        "part",
        "speaker",
        F.size("messages").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("text"),
        _compute_loss_spans(F.col("messages")).alias("loss_spans"),
    )


def _build_speaker_views(turns: DataFrame, part_chars: int) -> DataFrame:
    """Return the ``turns`` of each ``part``, once per ``speaker`` who participates anywhere in the conversation.

    Only oversized conversations need a running total and a speaker lookup table, and both are distributed across tasks.
    """
    turn_chars = F.length("text").cast("long") + _TURN_OVERHEAD_CHARS
    totals = turns.groupBy("conv_id").agg(F.sum(turn_chars).alias("chars"))
    oversized = LookupTable(
        totals.where(F.col("chars") > part_chars).select("conv_id"), ["conv_id"]
    )
    if oversized.table.isEmpty():
        return _build_single_part_views(turns)
    long_turns = materialize(oversized.join_to(turns, "left_semi").distinct())
    cumulative = (
        OrderedGroups.split(long_turns, ["conv_id"], _TURN_ORDER)
        .scan(chars_so_far=running_sum(turn_chars))
        .rows
    )
    parts = _collect_turns_by_part(
        cumulative, F.floor((F.col("chars_so_far") - turn_chars) / part_chars)
    )
    speakers = (
        long_turns.select("conv_id", "speaker")
        .where(~F.col("speaker").isin(_NON_PARTICIPANT_ROLES))
        .distinct()
    )
    multipart_views = LookupTable(speakers, ["conv_id"]).join_to(parts, "inner")
    return _build_single_part_views(oversized.join_to(turns, "left_anti")).unionByName(
        multipart_views
    )


def _build_single_part_views(turns: DataFrame) -> DataFrame:
    speakers = F.array_except("turns.speaker", F.lit(_NON_PARTICIPANT_ROLES))
    return _collect_turns_by_part(turns, F.lit(0).cast("long")).withColumn(
        "speaker", F.explode(speakers)
    )


def _collect_turns_by_part(turns: DataFrame, part: Column) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_ORDER)))
    return (
        turns.withColumn("part", part)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def _format_message(turn: Column, assistant: Column) -> Column:
    speaker = turn["speaker"]
    role = (
        F.when(speaker == assistant, "assistant")
        .when(speaker == SYSTEM_ROLE, SYSTEM_ROLE)
        .when(speaker == "", "user")
        .otherwise(
            F.concat(
                F.lit("user name="),
                F.regexp_replace(_escape_special_tokens(speaker), r"\s", "_"),
            )
        )
    )
    return F.struct(
        F.concat(F.lit(START), role, F.lit("\n")).alias("header"),
        F.concat(_escape_special_tokens(turn["text"]), F.lit(END)).alias("body"),
        (speaker == assistant).alias("is_trained"),
    )


def _compute_loss_spans(messages: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def add_message(acc: Column, message: Column) -> Column:
        start = acc["position"] + F.length(message["header"])
        end = start + F.length(message["body"])
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return make_state(
            end + 1,
            F.when(message["is_trained"], updated_spans).otherwise(acc["spans"]),
        )

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start: int, end: int>>")
    )
    return F.aggregate(messages, initial_state, add_message, lambda acc: acc["spans"])
