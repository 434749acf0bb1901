"""Build chat training examples by rendering conversations from each participant's perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tripleweave.llm.common.columns import prefix_scan, text_or_empty
from tripleweave.llm.common.offsets import with_global_position
from tripleweave.operators.joins import skew_join
from tripleweave.storage.scratch import Saved

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format, ChatML by default. A message is rendered as ``start``, the role, ``name_prefix`` and
    the name (users only), a newline, the content, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    name_prefix: str = " name="

    def escape(self, text: Column) -> Column:
        """Escape start and end markers with a zero-width space so that text cannot inject another turn."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]}\u200b{marker[1:]}"))
        return text

    def render(self, message: Column) -> Column:
        header = concat_ws(self.name_prefix, message["role"], message["name"])
        return concat(
            lit(self.start), header, lit("\n"), message["content"], lit(f"{self.end}\n")
        )


def render_speaker_perspectives(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation once per speaker, with that speaker as the assistant and the others as named users.

    Returns the id, ``part``, ``speaker``, ``messages`` (``role, name, content, trained``), ``text`` and
    ``loss_spans``: the half-open ``[start, end)`` ranges of ``text``, in code points, on which the loss is computed.
    Each span covers the content and end marker of one of the speaker's messages. Conversations longer than
    ``max_turns`` are split into parts, which bounds row size without dropping turns. Every part is rendered for
    all speakers in the conversation, so each speaker's parts cover the whole dialogue. Parts do not overlap, and
    system turns are not repeated. ``loss_spans`` is empty if the speaker has no turns in a part.

    The ``system`` speaker keeps its role and a null speaker becomes the user ``unknown``; neither is rendered as the
    assistant. Null text is treated as empty. Null turn numbers sort last, and ties are broken by speaker and text.
    Duplicate rows are dropped. Rows with a null id form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    normalized_df = turns_df.select(
        struct(col(id_column).alias("id")).alias("conversation"),
        struct(
            col(turn_column).isNull().alias("unnumbered"),
            col(turn_column).alias("number"),
            col(speaker_column).cast("string").alias("speaker"),
            text_or_empty(text_column).alias("text"),
        ).alias("turn"),
    )

    def build_loss_span(message: Column, end: Column) -> Column:
        start = end - 1 - len(template.end) - length(message["content"])
        return when(
            message["trained"], struct(start.alias("start"), (end - 1).alias("end"))
        )

    end_offsets = prefix_scan(
        transform("rendered", lambda message: length(message)), lambda a, b: a + b
    )
    return (
        _expand_turns_per_speaker(normalized_df, max_turns)
        .withColumn(
            "messages",
            transform(
                "turns", lambda turn: _turn_to_message(col("speaker"), turn, template)
            ),
        )
        .withColumn("rendered", transform("messages", template.render))
        .select(
            col("conversation.id").alias(id_column),
            "part",
            "speaker",
            "messages",
            concat_ws("", "rendered").alias("text"),
            array_compact(zip_with("messages", end_offsets, build_loss_span)).alias(
                "loss_spans"
            ),
        )
    )


def _turn_to_message(speaker: Column, turn: Column, template: ChatTemplate) -> Column:
    role = (
        when(turn["speaker"] == speaker, ASSISTANT)
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise(USER)
    )
    name = regexp_replace(
        template.escape(coalesce(turn["speaker"], lit(UNKNOWN_SPEAKER))), r"\s+", "_"
    )
    return struct(
        role.alias("role"),
        when(role == USER, name).alias("name"),
        template.escape(turn["text"]).alias("content"),
        (role == ASSISTANT).alias("trained"),
    )


def _expand_turns_per_speaker(df: DataFrame, max_turns: int) -> DataFrame:
    """Collect ``turns`` by ``conversation`` and ``part``, with one row per ``speaker`` in the whole conversation.

    Only oversized conversations need row numbers, which come from a range sort that spreads each over many tasks.
    """

    def collect_turns(parts_df: DataFrame) -> DataFrame:
        return parts_df.groupBy("conversation", "part").agg(
            sort_array(collect_set("turn")).alias("turns")
        )

    def expand_single_part(short_df: DataFrame) -> DataFrame:
        participants = array_remove(
            array_compact(array_distinct("turns.speaker")), SYSTEM
        )
        return collect_turns(short_df.selectExpr("*", "0L AS part")).withColumn(
            "speaker", explode(participants)
        )

    oversized = Saved(
        df.groupBy("conversation")
        .count()
        .filter(col("count") > max_turns)
        .drop("count")
    )
    if not oversized.count:
        return expand_single_part(df)
    single_part_df = expand_single_part(
        df.join(oversized.broadcast_if_small(), "conversation", "left_anti")
    )
    indexed_df = with_global_position(
        df.join(oversized.broadcast_if_small(), "conversation", "left_semi").distinct(),
        "conversation",
        "turn",
    )
    offsets_df = indexed_df.groupBy("conversation").agg(
        F.min("position").alias("start")
    )
    multi_part_df = skew_join(indexed_df, offsets_df, "conversation").selectExpr(
        *df.columns, f"(position - start) DIV {max_turns} AS part"
    )
    speakers_df = (
        indexed_df.select("conversation", "turn.speaker")
        .filter(col("speaker") != SYSTEM)
        .distinct()
    )
    return single_part_df.unionByName(
        skew_join(collect_turns(multi_part_df), speakers_df, "conversation")
    )
