"""Formatting pairs of chosen and rejected conversations for preference training, in built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    greatest,
    length,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from featurewatch.functions.columns import column
from featurewatch.llm.expressions import null_to_empty
from featurewatch.operators.joins import null_safe_join

SIDES = ("chosen", "rejected")
TURNS_PER_ROW = 1024


class ChatTemplate(NamedTuple):
    """A turn is written as ``opening``, role, ``separator``, text, ``closing`` and ``spacing``; by default in ChatML.

    The loss covers the text and the closing of the turns of ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    spacing: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    id_col: str = "conv_id",
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Split each pair of conversations into the prompt that they share and two completions with loss masks.

    Both tables have a row per turn: ``id_col``, which names the pair, ``turn``, ``role`` and ``text``. The
    prompt is the longest run of first turns that agree in role and text. The result has ``id_col``, ``part``,
    ``prompt`` and ``prompt_turns``, and for each side the completion (``chosen``), its number of turns
    (``chosen_turns``) and its mask (``chosen_mask``): the ``start`` and exclusive ``end``, in code points of the
    completion, of everything to train on.

    A pair makes one row, unless its turn numbers pass ``turns_per_row``. Then every such range of numbers is a
    ``part`` of its own, so that no task gathers an endless conversation, and the prompt and the completions are
    those of the parts in order. Both sides of such a pair must number their shared turns alike.

    Equal conversations have empty completions, and one without a counterpart has an empty prompt. A null text is
    empty, a null role is ``missing_role``, a null turn comes first, and a null id is an id like any other. Repeated
    rows count once; different turns with the same number are ordered by role and text.
    """
    turns = _turns(chosen, "chosen", id_col, template).union(
        _turns(rejected, "rejected", id_col, template)
    )
    part = greatest(floor(col("turn.number") / turns_per_row), lit(0))
    gathered = [
        array_sort(collect_set(when(col("side") == side, col("turn")))).alias(side)
        for side in SIDES
    ]
    parts = turns.groupBy("id", part.alias("part")).agg(*gathered)

    agree = zip_with(
        *SIDES, lambda a, b: a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text)
    )
    parts = parts.withColumn(
        "first_difference", array_position(agree, False).cast("int")
    )
    shared = (
        when(col("fork").isNotNull(), 0)
        .when(col("first_difference") > 0, col("first_difference") - 1)
        .otherwise(size("chosen"))
    )
    split = null_safe_join(
        parts, _parts_after_fork(parts), ["id", "part"], "left"
    ).withColumn("prompt_turns", shared)
    prompt = _render_turns(F.slice("chosen", 1, col("prompt_turns")), template)
    completions = [
        value for side in SIDES for value in _completion_columns(side, template)
    ]
    return split.select(
        col("id").alias(id_col),
        "part",
        prompt.alias("prompt"),
        "prompt_turns",
        *completions,
    )


def _turns(df: DataFrame, side: str, id_col: str, template: ChatTemplate) -> DataFrame:
    turn = struct(
        col("turn").cast("long").alias("number"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        null_to_empty(col("text")).alias("text"),
    )
    return df.select(
        column(id_col).alias("id"), lit(side).alias("side"), turn.alias("turn")
    )


def _parts_after_fork(parts: DataFrame) -> DataFrame:
    """The parts that are completion throughout, because the sides differed in an earlier one, the ``fork``."""
    forks = (
        parts.filter("first_difference > 0")
        .groupBy("id")
        .agg(F.min("part").alias("fork"))
    )
    later = parts.select("id", "part").filter("part > 0")
    return null_safe_join(later, forks, ["id"]).filter("part > fork")


def _completion_columns(side: str, template: ChatTemplate) -> list[Column]:
    turns = F.slice(side, col("prompt_turns") + 1, size(side))
    return [
        _render_turns(turns, template).alias(side),
        size(turns).alias(f"{side}_turns"),
        _mask(turns, template).alias(f"{side}_mask"),
    ]


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    opening, separator, ending = map(
        lit, (template.opening, template.separator, template.closing + template.spacing)
    )
    return concat_ws(
        "",
        transform(
            turns, lambda turn: concat(opening, turn.role, separator, turn.text, ending)
        ),
    )


def _mask(turns: Column, template: ChatTemplate) -> Column:
    """Spans follow from lengths alone, so a text that quotes the template's markers cannot move them."""

    def advance(state: Column, turn: Column) -> Column:
        start = (
            state.written
            + len(template.opening)
            + length(turn.role)
            + len(template.separator)
        )
        end = start + length(turn.text) + len(template.closing)
        longer = concat(
            state.spans, array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(turn.role.isin(*template.trained_roles), longer).otherwise(
            state.spans
        )
        return struct(
            (end + len(template.spacing)).alias("written"), spans.alias("spans")
        )

    nothing = struct(lit(0), array()).cast(
        "struct<written: int, spans: array<struct<start: int, end: int>>>"
    )
    return aggregate(turns, nothing, advance).spans
