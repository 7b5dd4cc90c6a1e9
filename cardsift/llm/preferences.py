"""Formatting chosen and rejected conversations for preference training. Built-in Spark functions only."""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.expressions import let, prefix_scan, sanitize_text
from cardsift.operators.ordering import with_row_number
from cardsift.operators.skew import find_hot_keys, skew_join
from cardsift.sources.scratch import materialize

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"
# Sort keys use a prefix of this length plus a hash of the full text, so they stay small for long texts.
SORT_PREFIX_LENGTH = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, role, ``after_role``, text, ``end``, ``after_turn``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Apply ``format_sided_turns`` to two ``(conv_id, turn, role, text)`` DataFrames, paired on ``conv_id``."""
    chosen_turns, rejected_turns = (
        turns.select("conv_id", F.lit(side).alias("side"), "turn", "role", "text")
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    return format_sided_turns(
        chosen_turns.unionByName(rejected_turns), template, turns_per_part
    )


def format_sided_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Pair the conversations in ``(conv_id, side, turn, role, text)`` and render their common prefix as the prompt.

    Each row has ``conv_id``, ``part``, ``prompt_turns`` and ``prompt``, the longest prefix of turns with matching
    role and text; the ``chosen`` and ``rejected`` completions; and the loss masks ``chosen_mask`` and
    ``rejected_mask``, code point spans covering the trained role's texts and end markers in each completion.
    ``trainable`` is true if both masks are non-empty, so it is false for identical or one-sided conversations.

    Long conversations are chunked so that no task holds one in full. Each row covers up to ``turns_per_part`` turns
    per side, regardless of numbering. Concatenate a pair's rows in ``part`` order to get its prompt and completions.

    Rows are deduplicated. Turns are sorted by number (nulls first), with ties broken by role, text prefix and text
    hash. Null text is treated as empty and a null role as ``unknown``. Rows with a null id or a side not in ``SIDES``
    are dropped, and empty input gives empty output. Template markers inside a text are escaped by inserting a space
    to prevent turn injection. Other columns are ignored.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE))
    turns = turns.filter(
        F.col("conv_id").isNotNull() & F.col("side").isin(*SIDES)
    ).select(
        "conv_id",
        "side",
        F.col("turn").cast("long"),
        role.alias("role"),
        sanitize_text().alias("text"),
    )
    parts = _build_parts_with_divergence(turns, turns_per_part)
    prompt_turns = F.when(F.col("part") > F.col("forked_part"), 0).otherwise(
        F.coalesce(F.col("fork") - 1, F.size("chosen"))
    )
    prompt_turns = prompt_turns.cast("int")
    rendered = parts.select(
        "conv_id",
        "part",
        prompt_turns.alias("prompt_turns"),
        _render(F.slice("chosen", 1, prompt_turns), template).text.alias("prompt"),
        *(
            _render(F.slice(side, prompt_turns + 1, F.size(side)), template).alias(side)
            for side in SIDES
        ),
    )
    return rendered.select(
        "conv_id",
        "part",
        "prompt_turns",
        "prompt",
        *(F.col(side).text.alias(side) for side in SIDES),
        *(F.col(side).mask.alias(f"{side}_mask") for side in SIDES),
        ((F.size("chosen.mask") > 0) & (F.size("rejected.mask") > 0)).alias(
            "trainable"
        ),
    )


def _build_parts_with_divergence(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split each pair into parts, compare the sides, and add ``forked_part``, the first part where they diverge."""

    def build_single_part(df: DataFrame) -> DataFrame:
        return _compare_parts(df.withColumn("part", F.lit(0).cast("long"))).withColumn(
            "forked_part", F.lit(0)
        )

    sizes = turns.groupBy("conv_id").agg(
        F.greatest(*(F.count_if(F.col("side") == s) for s in SIDES)).alias("turns")
    )
    long_pairs = materialize(
        sizes.filter(F.col("turns") > turns_per_part).select("conv_id")
    )
    if long_pairs.isEmpty():
        return build_single_part(turns)

    # Short pairs fit in a single part, so only the turns of long pairs need row numbers.
    hot_keys = find_hot_keys(turns, "conv_id")
    short_df, long_df = (
        skew_join(turns, long_pairs, "conv_id", how, hot_keys)
        for how in ("left_anti", "left_semi")
    )
    sort_keys = _turn_sort_keys(*map(F.col, ("turn", "role", "text")))
    numbered = with_row_number(
        long_df.distinct(), sort_keys, "place", by=["conv_id", "side"], keep=materialize
    )
    parts = materialize(
        _compare_parts(
            numbered.withColumn("part", F.floor((F.col("place") - 1) / turns_per_part))
        )
    )
    divergences = (
        parts.dropna(subset="fork")
        .groupBy("conv_id")
        .agg(F.min("part").alias("forked_part"))
    )
    return build_single_part(short_df).unionByName(
        skew_join(parts, divergences, "conv_id")
    )


def _turn_sort_keys(turn: Column, role: Column, text: Column) -> list[Column]:
    return [turn, role, F.substring(text, 1, SORT_PREFIX_LENGTH), F.xxhash64(text)]


def _compare_parts(turns: DataFrame) -> DataFrame:
    """Collect each side's sorted messages per pair and part, and add ``fork``, the first position where they differ."""

    def add_sort_keys(row: Column) -> Column:
        message = F.struct(row.role.alias("role"), row.text.alias("text"))
        return F.struct(
            *_turn_sort_keys(row.turn, row.role, row.text), message.alias("message")
        )

    def collect_messages(side: str) -> Column:
        distinct_turns = F.collect_set(
            F.when(F.col("side") == side, F.struct("turn", "role", "text"))
        )
        return F.sort_array(F.transform(distinct_turns, add_sort_keys)).message.alias(
            side
        )

    mismatches = F.zip_with(
        *SIDES, lambda chosen, rejected: ~chosen.eqNullSafe(rejected)
    )
    first_mismatch = F.nullif(F.array_position(mismatches, True), F.lit(0))
    return (
        turns.groupBy("conv_id", "part")
        .agg(*map(collect_messages, SIDES))
        .withColumn("fork", first_mismatch)
    )


def _render(messages: Column, template: ChatTemplate) -> Column:
    """Apply the chat template and return a struct of the rendered ``text`` and its loss ``mask``."""

    def escape_markers(text: Column) -> Column:
        for marker in (template.start, template.end):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text

    def render_turn(message: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(template.start),
                escape_markers(message.role),
                F.lit(template.after_role),
            ).alias("head"),
            F.concat(
                escape_markers(message.text), F.lit(template.end + template.after_turn)
            ).alias("body"),
            (message.role == template.trained_role).alias("trained"),
        )

    def build_loss_span(turn: Column, end: Column) -> Column:
        start = end - F.length(turn.body)
        return F.when(
            turn.trained,
            F.struct(
                start.alias("start"), (end - len(template.after_turn)).alias("end")
            ),
        )

    def assemble(turns: Column) -> Column:
        texts = F.transform(turns, lambda turn: F.concat(turn["head"], turn.body))
        ends = prefix_scan(
            F.transform(
                turns, lambda turn: F.length(turn["head"]) + F.length(turn.body)
            ),
            add,
        )
        mask = F.filter(
            F.zip_with(turns, ends, build_loss_span), lambda span: span.isNotNull()
        )
        return F.struct(F.array_join(texts, "").alias("text"), mask.alias("mask"))

    return let(F.transform(messages, render_turn), assemble)
