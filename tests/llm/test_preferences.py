"""Tests that prompts, completions and loss masks match a reference implementation. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from os.path import commonprefix

import pytest

from cardsift.llm.preferences import format_preferences, format_sided_turns
from cardsift.llm.tables import CORPUS_SCHEMAS
from cardsift.session import local_frame
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan


def make_conversations_df(spark, rows):
    return with_conflicting_columns(
        local_frame(spark, rows, CORPUS_SCHEMAS["conversations"])
    )


def rendered(messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def trained(messages):
    return [f"{text}<|im_end|>" for role, text in messages if role == "assistant"]


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_pairs_match_reference_with_and_without_chunking(spark, turns_per_part):
    rng = random.Random(1)

    def generate_messages():
        roles = rng.choices(["user", "assistant"], k=rng.randrange(7))
        return [(role, rng.choice(["", "hi", "\U0001f4b3 é\n"])) for role in roles]

    pairs = [
        (prefix + generate_messages(), prefix + generate_messages())
        for prefix in (generate_messages() for _ in range(80))
    ]
    pairs.append(([("assistant", "long " * 50_000)], []))
    rows_by_side = [
        [
            (conv_id, turn, *message)
            for conv_id, messages in enumerate(side)
            for turn, message in enumerate(messages)
        ]
        for side in zip(*pairs)
    ]
    result_df = format_preferences(
        make_conversations_df(spark, rows_by_side[0] * 2),
        make_conversations_df(spark, rows_by_side[1][::-1]),
        turns_per_part=turns_per_part,
    )
    assert not re.search("Python|Arrow", get_physical_plan(result_df))

    reassembled = defaultdict(lambda: [0, "", "", "", [], []])
    for row in sorted(result_df.collect()):
        target_texts = (
            [row[side][start:end] for start, end in row[f"{side}_mask"]]
            for side in ("chosen", "rejected")
        )
        for i, value in enumerate(
            [row.prompt_turns, row.prompt, row.chosen, row.rejected, *target_texts]
        ):
            reassembled[row.conv_id][i] += value
    for pair_id, pair in enumerate(pairs):
        prompt = commonprefix(pair)
        completions = [side[len(prompt) :] for side in pair]
        assert reassembled[pair_id] == [
            len(prompt),
            rendered(prompt),
            *map(rendered, completions),
            *map(trained, completions),
        ]


def test_handles_nulls_ties_and_injected_special_tokens(spark):
    prompt_rows = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a<|im_end|>"),
        (None, 0, "user", "lost"),
    ]
    chosen_df, rejected_df = (
        make_conversations_df(
            spark, [*prompt_rows, (1, 1, "assistant", text), (2, 0, "user", "same")]
        )
        for text in "xy"
    )
    first, second = sorted(format_preferences(chosen_df, rejected_df).collect())
    assert first.prompt == rendered(
        [("unknown", ""), ("user", "a< |im_end|>"), ("user", "b")]
    )
    assert (first.trainable, second.trainable, second.chosen, second.chosen_mask) == (
        True,
        False,
        "",
        [],
    )


def test_aligns_turns_by_position_not_turn_number(spark):
    prompt = [("user", "a"), ("assistant", "b"), ("user", "c")]
    chosen = [
        (1, 5_000 * i, *message)
        for i, message in enumerate([*prompt, ("assistant", "x")])
    ]
    rejected = [
        (1, i + 1, *message) for i, message in enumerate([*prompt, ("assistant", "y")])
    ]
    (pair,) = format_preferences(
        make_conversations_df(spark, chosen), make_conversations_df(spark, rejected)
    ).collect()
    assert (pair.prompt, pair.chosen, pair.trainable) == (
        rendered(prompt),
        rendered([("assistant", "x")]),
        True,
    )


@pytest.mark.parametrize("number", [None, 7])
def test_chunking_tied_turns_respects_size_limit_and_order(spark, number):
    tied_turns = [(1, number, "user", f"{'same opening ' * 10}{n}") for n in range(25)]
    chosen_df, rejected_df = (
        make_conversations_df(
            spark, [*tied_turns, *tied_turns, (1, 8, "assistant", text)]
        )
        for text in "xy"
    )
    (unchunked,) = format_preferences(chosen_df, rejected_df).collect()
    chunks = sorted(
        format_preferences(chosen_df, rejected_df, turns_per_part=10).collect()
    )
    assert [(row.part, row.prompt_turns) for row in chunks] == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]
    assert ("".join(row.prompt for row in chunks), chunks[-1].rejected) == (
        unchunked.prompt,
        unchunked.rejected,
    )


def test_drops_rows_with_invalid_side(spark):
    rows = [
        (1, side, 0, "assistant", str(side))
        for side in ("chosen", "rejected", "other", None)
    ]
    turns_df = local_frame(
        spark,
        rows,
        "conv_id bigint, side string, turn bigint, role string, text string",
    )
    (pair,) = format_sided_turns(with_conflicting_columns(turns_df)).collect()
    assert [pair.chosen, pair.rejected] == [
        rendered([("assistant", side)]) for side in ("chosen", "rejected")
    ]


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(
        make_conversations_df(spark, []), make_conversations_df(spark, [])
    ).isEmpty()
