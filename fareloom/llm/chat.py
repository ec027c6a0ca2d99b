"""Convert conversations to training examples: one per assistant turn, with all earlier turns as context."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.llm.columns import evaluate_once, null_to_empty, prefix_scan

# Approximate limit on the characters one task writes per conversation, since output is quadratic in its length.
CHARS_PER_TASK = 128 * 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Within roles and texts, these markers, the ``reserved`` strings and every ``&`` are escaped by replacing their
    first character with a numeric character reference such as ``&#60;``. This prevents turn injection and is lossless.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls}
        if first_chars & {"", *"&#;0123456789"} or any(
            set(token[1:]) & first_chars for token in self._controls
        ):
            raise ValueError(
                "A control string must open with a character that is in no reference and only opens"
            )

    def render(self, role: Column, text: Column) -> Column:
        markers = [
            F.lit(marker) for marker in (self.turn_start, self.role_end, self.turn_end)
        ]
        return F.concat(
            markers[0], self.escape(role), markers[1], self.escape(text), markers[2]
        )

    def parse(self, transcript: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) structs."""

        def parse_turn(rendered_turn: Column) -> Column:
            role, text = (
                F.split_part(rendered_turn, F.lit(self.role_end), F.lit(part))
                for part in (1, 2)
            )
            role = F.substr(role, F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(transcript, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )

    def escape(self, text: Column) -> Column:
        for token in ("&", *self._controls):
            text = F.replace(text, F.lit(token), F.lit(_escape_control_token(token)))
        return text

    def unescape(self, text: Column) -> Column:
        for token in (*self._controls, "&"):
            text = F.replace(text, F.lit(_escape_control_token(token)), F.lit(token))
        return text

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved


def build_chat_examples(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per ``assistant`` turn from (``conv_id``, ``turn``, ``role``, ``text``) rows.

    Each example has ``conv_id``, ``example`` (zero-based), ``is_last``, ``n_turns``, the conversation ``text`` through
    that reply, and the loss mask offsets ``loss_start`` and ``loss_end``, which cover only the reply text. With
    ``keep_unanswered``, a conversation that does not end in a reply gets a final example with an empty loss mask.

    Turns are sorted by ``turn`` (nulls last), then role and text; duplicate rows count as separate turns. Null roles
    and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Nothing is truncated, so
    a conversation, like its last example, must fit in a single row. Other columns are ignored.
    """
    return DataFrame.union(
        *build_chat_examples_by_length(turns_df, template, keep_unanswered)
    )


def build_chat_examples_by_length(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the output of ``build_chat_examples`` as separate DataFrames for short and long conversations.

    Examples from short conversations stay partitioned by ``conv_id``, so grouping by it needs no extra shuffle.
    Examples from conversations too long for one task are distributed across several tasks.
    """
    conversations_df = _collect_ordered_turns(turns_df)
    marker_chars = len(template.turn_start + template.role_end + template.turn_end)
    turn_lengths = F.transform(
        "turns", lambda turn: F.length(turn.role) + F.length(turn.text) + marker_chars
    )
    total_chars = F.aggregate(
        turn_lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    is_long = total_chars * F.size("turns") > CHARS_PER_TASK
    short_df, long_df = (
        _format_transcripts(
            conversations_df.where(condition), template, keep_unanswered
        )
        for condition in (~is_long, is_long)
    )

    examples_per_task = F.ceil(CHARS_PER_TASK / F.length("text")).cast("int")
    chunks_df = (
        long_df.withColumn(
            "first",
            F.explode(
                F.when(
                    F.col("last") >= 0, F.sequence(F.lit(0), "last", examples_per_task)
                )
            ),
        )
        .withColumn(
            "targets", F.slice("targets", F.col("first") + 1, examples_per_task)
        )
        .withColumn("text", F.left("text", F.element_at("targets", -1)["end"]))
        .repartition(
            turns_df.sparkSession.sparkContext.defaultParallelism, "conv_id", "first"
        )
    )
    return _explode_examples(
        short_df.withColumn("first", F.lit(0)), template
    ), _explode_examples(chunks_df, template)


def extract_trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Extract and unescape the text covered by an example's loss mask."""
    return template.unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def _collect_ordered_turns(turns_df: DataFrame) -> DataFrame:
    turn_struct = F.struct(
        F.col("turn").isNull(),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    return turns_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )


def _format_transcripts(
    conversations_df: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Render each conversation once, adding ``targets`` (turns that end an example) and ``last`` (their last index)."""
    rendered_df = conversations_df.withColumn(
        "parts",
        F.transform("turns", lambda turn: template.render(turn.role, turn.text)),
    )

    def build_turn_metadata(end_offset: Column, index: Column) -> Column:
        turn = F.get("turns", index)
        reply_chars = F.when(
            turn.role == "assistant", F.length(template.escape(turn.text))
        )
        return F.struct(
            (index + 1).alias("n_turns"),
            end_offset.alias("end"),
            reply_chars.alias("reply_chars"),
        )

    def filter_targets(turn_metadata: Column) -> Column:
        unanswered_turn_no = F.size(turn_metadata) if keep_unanswered else F.lit(0)
        return F.filter(
            turn_metadata,
            lambda turn: turn.reply_chars.isNotNull()
            | (turn.n_turns == unanswered_turn_no),
        )

    end_offsets = prefix_scan(
        F.transform("parts", lambda part: F.length(part)), lambda a, b: a + b
    )
    targets = evaluate_once(
        F.transform(end_offsets, build_turn_metadata), filter_targets
    )
    transcripts_df = rendered_df.select(
        "conv_id", F.array_join("parts", "").alias("text"), targets.alias("targets")
    )
    return transcripts_df.withColumn("last", F.size("targets") - 1)


def _explode_examples(transcripts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Explode ``targets`` into one example per target, numbered from ``first``."""
    exploded_df = transcripts_df.select(
        "conv_id", "text", "first", "last", F.posexplode_outer("targets")
    )
    loss_end = F.col("col.end") - len(template.turn_end)
    return exploded_df.where("pos is not null").select(
        "conv_id",
        F.expr("first + pos as example"),
        F.expr("first + pos = last as is_last"),
        F.col("col.n_turns").alias("n_turns"),
        F.left("text", F.col("col.end")).alias("text"),
        (loss_end - F.coalesce("col.reply_chars", F.lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def _escape_control_token(token: str) -> str:
    return f"&#{ord(token[0])};{token[1:]}"
