"""Render multi-party dialogues as training text from each participant's perspective, without Python UDFs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
)

from headroom.errors import InputError
from headroom.llm.expressions import text_or_empty
from headroom.operators.joins import lookup_join, union_all
from headroom.operators.ranking import top_n_per_group, with_row_number
from headroom.sources.scratch import materialize

ASSISTANT = "assistant"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_TURN_SORT_COLUMNS = ("turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn. ``begin`` is followed by the role and a newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in the text by inserting a space, so that injected markers cannot spoof another role."""
        for marker in (self.begin, self.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text


def render_perspectives(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int | None = None,
    context_turns: int = 8,
) -> DataFrame:
    """Render ``conversations(conv_id, turn, role, text)`` once for each participant.

    Every role except ``system`` is a participant. The participant in ``perspective`` is rendered as the assistant,
    the others as named users, and system turns are unchanged. In addition to ``conv_id`` and ``perspective``, each
    output row has:

    - ``text`` and ``n_turns``;
    - ``turn_mask``: whether each turn contributes to the loss;
    - ``loss_spans``: the half-open code point ranges of ``text`` that contribute to the loss (the assistant's
      messages and their end markers), and ``n_loss_chars``, their total length;
    - ``part``, the zero-based segment index, and ``first_turn``, the segment's first turn number.

    By default a dialogue is rendered in full as part 0, regardless of length. Setting ``segment_turns`` splits it into
    segments of that many turns, each rendered for its own speakers. Later segments start with masked context: up to
    ``context_turns`` of the earliest preceding system turns, and the last ``context_turns`` turns of the previous
    segment. In both cases each participant turn contributes to the loss exactly once, and no text is truncated.

    Ties on ``turn`` are broken by speaker and text, with null turns first. Duplicate rows are dropped. A null role
    becomes ``unknown``, null text is treated as empty, and turns with a null ``conv_id`` form one dialogue. A segment
    with only system turns is rendered once, with a null perspective and no loss. Other columns are ignored, and empty
    input gives empty output.
    """
    if (segment_turns is not None and segment_turns < 1) or context_turns < 0:
        raise InputError(
            "segment_turns must be at least 1, and context_turns must not be negative"
        )
    turns = conversations.select(
        struct("conv_id").alias("dialogue"),
        "turn",
        coalesce("role", lit(UNKNOWN_SPEAKER)).alias("speaker"),
        text_or_empty().alias("text"),
    )
    if segment_turns is None:
        segmented = turns.repartition("dialogue").selectExpr(
            "*", "0L AS part", "true AS is_own"
        )
    else:
        segmented = union_all(
            _assign_segments(turns, segment_turns, context_turns)
        ).repartition("dialogue", "part")
    own_turns_sql = "filter(turns, it -> it.is_own)"
    perspectives = _collect_segment_turns(segmented, template).selectExpr(
        "*",
        f"explode_outer(array_except({own_turns_sql}.speaker, array('{SYSTEM}'))) AS perspective",
    )
    formatted = perspectives.withColumn(
        "frames", transform("turns", lambda turn: _render_turn(turn, template))
    )
    rendered = formatted.select(
        "dialogue.conv_id",
        "perspective",
        expr(f"{own_turns_sql}[0].turn AS first_turn"),
        "part",
        size("frames").alias("n_turns"),
        expr(
            r"array_join(transform(frames, it -> concat(it.header, it.body, '\n')), '')"
        ).alias("text"),
        col("frames.trained").alias("turn_mask"),
        _loss_spans(col("turns"), template).alias("loss_spans"),
    )
    return rendered.selectExpr(
        "*",
        "aggregate(loss_spans, 0L, (sum, it) -> sum + it.end - it.start) AS n_loss_chars",
    )


def _collect_segment_turns(segmented: DataFrame, template: ChatTemplate) -> DataFrame:
    """Deduplicate each segment's turns and collect them in order. Needs no shuffle if they are already co-partitioned.

    Each turn has its non-assistant ``header`` and its ``end`` offset in a text rendered with only those headers.
    """
    speaker_name = regexp_replace(template.defused(col("speaker")), r"\s", "_")
    role = when(col("speaker") == SYSTEM, SYSTEM).otherwise(
        concat(lit("user name="), speaker_name)
    )
    body = concat(template.defused(col("text")), lit(template.end))
    running_window = (
        Window.partitionBy("dialogue", "part")
        .orderBy(*_TURN_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        segmented.distinct()
        .withColumns({"header": _role_header(role, template), "body": body})
        .withColumn(
            "end", F.sum(length("header") + length("body") + 1).over(running_window) - 1
        )
        .groupBy("dialogue", "part")
        .agg(
            expr(
                "sort_array(collect_list(struct(`end`, turn, speaker, header, body, is_own))) AS turns"
            )
        )
    )


def _assign_segments(
    turns: DataFrame, segment_turns: int, context_turns: int
) -> list[DataFrame]:
    """Assign turns to their own segment and, as context, to later ones. Long dialogues are ranked across partitions."""
    partitioned = (
        turns.distinct()
        .repartitionByRange("dialogue", *_TURN_SORT_COLUMNS)
        .withColumn("range", spark_partition_id())
    )
    partitioned = materialize(partitioned, "turns")
    ranked = with_row_number(
        partitioned, ["dialogue"], ", ".join(_TURN_SORT_COLUMNS), "range", "rank"
    )
    own_turns = ranked.withColumn("part", expr(f"(rank - 1) DIV {segment_turns}"))
    last_parts = partitioned.groupBy("dialogue").agg(
        expr(f"(count(*) - 1) DIV {segment_turns} AS last_part")
    )
    context_candidates = lookup_join(own_turns, last_parts, ["dialogue"]).filter(
        "part < last_part"
    )

    recent_context = context_candidates.filter(
        f"rank > (part + 1) * {segment_turns} - {context_turns}"
    )
    system_context = top_n_per_group(
        context_candidates.filter(col("speaker") == SYSTEM),
        ["dialogue"],
        "rank",
        context_turns,
        "system_no",
    )
    return [
        own_turns.selectExpr("dialogue", *_TURN_SORT_COLUMNS, "part", "true AS is_own"),
        recent_context.selectExpr(
            "dialogue", *_TURN_SORT_COLUMNS, "part + 1 AS part", "false AS is_own"
        ),
        system_context.selectExpr(
            "dialogue",
            *_TURN_SORT_COLUMNS,
            "explode(sequence(part + 1, last_part)) AS part",
            "false AS is_own",
        ),
    ]


def _role_header(role: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.begin), role, lit("\n"))


def _is_assistant(turn: Column) -> Column:
    return turn["speaker"].eqNullSafe(col("perspective"))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    """Render a turn from the row's perspective as a struct of header, body and loss mask flag."""
    header = when(
        _is_assistant(turn), _role_header(lit(ASSISTANT), template)
    ).otherwise(turn["header"])
    is_trained = _is_assistant(turn) & turn["is_own"]
    return struct(
        header.alias("header"), turn["body"].alias("body"), is_trained.alias("trained")
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    """Return the spans of the assistant's non-context messages. Each assistant header shifts later offsets equally."""

    def to_span(turn: Column, index: Column) -> Column:
        header_shift = length(_role_header(lit(ASSISTANT), template)) - length(
            turn["header"]
        )
        end = turn["end"] + (index + 1) * header_shift.cast("long")
        return when(
            turn["is_own"],
            struct((end - length(turn["body"])).alias("start"), end.alias("end")),
        )

    return array_compact(transform(F.filter(turns, _is_assistant), to_span))
