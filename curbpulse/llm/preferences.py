"""Render pairs of chosen and rejected conversations for preference training.

The turns that both conversations begin with are rendered once, as the prompt. What follows on
either side is a completion, with a mask of the characters that a model is to be trained on.
Everything is built-in expressions. The fork is found from digests, so texts are shuffled only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.llm.texts import with_struct_fields
from curbpulse.operators.combine import union_all

SIDES = ("chosen", "rejected")
_PART_KEYS = ["conv_id", "part"]
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, the role, a line break, the text, ``closing`` and a line break."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """One row per conversation and ``part``, from ``conv_id``, ``turn``, ``role``, ``text``.

    - ``prompt`` holds the turns before the first number at which the two sides differ, and
      ``chosen`` and ``rejected`` hold the rest; ``n_prompt_turns`` and its like count them.
    - ``chosen_mask`` and ``rejected_mask`` list the ``start`` and exclusive ``end``, in code points
      of the completion, of every text of the trained role with its closing marker.
    - ``is_usable`` says that both completions of the conversation have something to train on.

    No row gathers more than ``turns_per_part`` turn numbers. A longer conversation has several
    parts, whose texts follow one another in the order of ``part``.

    Rows without ``conv_id`` belong to no conversation. A null turn comes last, a null role is
    ``unknown``, and a null text is empty. Repeated rows count once, and different rows of one turn
    are ordered by role and text. If one side lacks a conversation, its completion and the prompt
    are empty. Markers inside a role or text are broken up by a space. Other columns are ignored.
    """
    turns = union_all(
        _normalize_turns(rows, side, turns_per_part)
        for side, rows in zip(SIDES, (chosen, rejected))
    )
    message = F.struct("turn", "role", "text")
    parts = turns.groupBy(*_PART_KEYS).agg(
        *(
            F.sort_array(F.collect_set(_when_side(side, message))).alias(side)
            for side in SIDES
        )
    )
    sections = {
        "prompt": F.filter("chosen", lambda turn: ~_is_response_turn(turn["turn"])),
        **{
            side: F.filter(side, lambda turn: _is_response_turn(turn["turn"]))
            for side in SIDES
        },
    }
    pieces = F.struct(
        *(
            _build_segments(some, template).alias(name)
            for name, some in sections.items()
        )
    )
    return with_struct_fields(
        parts.join(_find_divergence_points(turns, template), _PART_KEYS), pieces
    ).select(
        *_PART_KEYS,
        *(_render_segments(name).alias(name) for name in sections),
        *(_mask(side).alias(f"{side}_mask") for side in SIDES),
        *(F.size(name).alias(f"n_{name}_turns") for name in sections),
        "is_usable",
    )


def _normalize_turns(rows: DataFrame, side: str, turns_per_part: int) -> DataFrame:
    turn = f"coalesce(bigint(turn), {_MAX_TURN})"
    return rows.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"{turn} DIV {turns_per_part} AS part",
        f"{turn} AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
        f"'{side}' AS side",
    )


def _find_divergence_points(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Per part, its conversation's ``fork`` (null if the sides are equal) and ``is_usable``."""
    reply = F.when(F.col("role") == template.trained_role, F.col("turn"))
    messages = turns.groupBy(*_PART_KEYS, "turn", "role", F.sha2("text", 256)).agg(
        F.collect_set("side").alias("sides")
    )
    last_replies = [
        F.max(F.when(F.array_contains("sides", side), reply)).alias(side)
        for side in SIDES
    ]
    first_difference = F.min(F.when(F.size("sides") < len(SIDES), F.col("turn"))).alias(
        "fork"
    )
    conversation = Window.partitionBy("conv_id")
    overall = {side: F.max(side).over(conversation) for side in SIDES}
    is_usable = _is_response_turn(F.col("chosen")) & _is_response_turn(
        F.col("rejected")
    )
    return (
        messages.groupBy(*_PART_KEYS)
        .agg(first_difference, *last_replies)
        .withColumns({**overall, "fork": F.min("fork").over(conversation)})
        .select(*_PART_KEYS, "fork", is_usable.alias("is_usable"))
    )


def _is_response_turn(turn: Column) -> Column:
    return F.coalesce(turn >= F.col("fork"), F.lit(False))


def _when_side(side: str, value: Column) -> Column:
    return F.when(F.col("side") == side, value)


def _build_segments(turns: Column, template: ChatTemplate) -> Column:
    """Each turn's ``header`` and ``body``, and whether the body ``is_trained``."""

    def harmless(text: Column) -> Column:
        for marker in filter(None, (template.opening, template.closing)):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def piece(turn: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(template.opening), harmless(turn["role"]), F.lit("\n")
            ).alias("header"),
            F.concat(harmless(turn["text"]), F.lit(template.closing)).alias("body"),
            (turn["role"] == template.trained_role).alias("is_trained"),
        )

    return F.transform(turns, piece)


def _render_segments(pieces: str) -> Column:
    lines = F.transform(
        pieces, lambda piece: F.concat(piece["header"], piece["body"], F.lit("\n"))
    )
    return F.array_join(lines, "")


def _mask(pieces: str) -> Column:
    def advance(done: Column, piece: Column) -> Column:
        start = done["length"] + F.length(piece["header"])
        end = start + F.length(piece["body"])
        with_span = F.array_append(
            done["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(piece["is_trained"], with_span).otherwise(done["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    no_spans = F.array().cast("ARRAY<STRUCT<start INT, end INT>>")
    nothing = F.struct(F.lit(0).alias("length"), no_spans.alias("spans"))
    return F.aggregate(pieces, nothing, advance)["spans"]
