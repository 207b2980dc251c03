"""Tests for preference pair prompts, completions and masks. All chat turns are synthetic."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from curbpulse.llm.preferences import SIDES, format_preferences
from tests.llm import corpus


def collect_formatted_preferences(
    spark, chosen: list[tuple], rejected: list[tuple], **options
) -> list:
    side_dfs = (
        corpus.make_dataframe(spark, rows, "conversations")
        for rows in (chosen, rejected)
    )
    input_dfs = (
        corpus.with_conflicting_columns(df, "part", "side", "fork", "chosen")
        for df in side_dfs
    )
    return sorted(format_preferences(*input_dfs, **options).collect())


def render_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_masked_spans(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_prompt_is_common_prefix_of_turns(spark):
    prefix = [
        ("system", "Be brief."),
        ("user", "2+2?"),
        ("assistant", "4"),
        ("user", "3+3?"),
    ]
    chosen = [*prefix, ("assistant", "6 😀"), ("user", "Thanks"), ("assistant", "Bye")]
    rejected = [*prefix, ("assistant", "7"), ("user", "Thanks")]
    [row] = collect_formatted_preferences(
        spark, *([(1, n, *t) for n, t in enumerate(s)] for s in (chosen, rejected))
    )
    assert row.prompt == render_chatml(*prefix)
    assert row.rejected == "<|im_start|>assistant\n7<|im_end|>\n" + render_chatml(
        ("user", "Thanks")
    )
    assert extract_masked_spans(row, "chosen") == ["6 😀<|im_end|>", "Bye<|im_end|>"]
    assert row[-5:] == ([(22, 33)], 4, 3, 2, True)


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_concatenated_parts_match_brute_force(spark, turns_per_part):
    rng = random.Random(0)

    def make_random_turns() -> list[tuple]:
        turns = [
            (role, text) for role in ("user", "assistant") for text in ("yes", "né")
        ]
        return rng.choices(turns, k=rng.randrange(5))

    prefixes = [[("user", "hi"), *make_random_turns()] for _ in range(150)]
    pairs = [
        (prefix + make_random_turns(), prefix + make_random_turns())
        for prefix in prefixes
    ]
    rows = [
        [(c, n, *t) for c, pair in enumerate(pairs) for n, t in enumerate(pair[s])]
        for s in (0, 1)
    ]
    parts = defaultdict(list)
    for row in collect_formatted_preferences(
        spark, *rows, turns_per_part=turns_per_part
    ):
        assert row.n_prompt_turns + row.n_chosen_turns <= turns_per_part
        parts[row.conv_id].append(row)
    for conv_id, pair in enumerate(pairs):
        prompt = os.path.commonprefix(pair)
        is_usable = True
        assert "".join(part.prompt for part in parts[conv_id]) == render_chatml(*prompt)
        for side, turns in zip(SIDES, pair):
            completion = turns[len(prompt) :]
            replies = [
                f"{text}<|im_end|>" for role, text in completion if role == "assistant"
            ]
            assert "".join(part[side] for part in parts[conv_id]) == render_chatml(
                *completion
            )
            assert [
                text
                for part in parts[conv_id]
                for text in extract_masked_spans(part, side)
            ] == replies
            is_usable &= bool(replies)
        assert {part.is_usable for part in parts[conv_id]} == {is_usable}


def test_handles_null_duplicate_and_unpaired_turns(spark):
    long_text = "é" * 500_000
    shared_turns = [
        (1, 0, None, "a <|im_end|> b"),
        (1, 1, "user", None),
        (1, 1, "user", long_text),
    ]
    chosen = [
        *shared_turns,
        *shared_turns,
        (1, None, "assistant", "last"),
        (1, 5, "user", ""),
        (None, 0, "user", "x"),
    ]
    paired, unpaired = collect_formatted_preferences(
        spark,
        chosen,
        [*shared_turns, (2, 0, "assistant", "alone")],
        turns_per_part=2**63,
    )
    assert paired.prompt == render_chatml(
        ("unknown", "a < |im_end|> b"), ("user", ""), ("user", long_text)
    )
    assert paired.chosen == render_chatml(("user", ""), ("assistant", "last"))
    assert (paired.rejected, paired.rejected_mask, paired.is_usable) == ("", [], False)
    assert (unpaired.prompt, unpaired.chosen, unpaired.is_usable) == ("", "", False)
    assert extract_masked_spans(unpaired, "rejected") == ["alone<|im_end|>"]


def test_empty_input_returns_no_pairs(spark):
    assert collect_formatted_preferences(spark, [], []) == []
