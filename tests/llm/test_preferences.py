"""Tests for preference pair formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import assert_no_python_in_plan
from ticketloom.llm.preferences import format_preferences
from ticketloom.sources.tables import create_local_df

TURN_TYPES = {
    "pair_id": "bigint",
    "side": "string",
    "turn": "int",
    "role": "string",
    "text": "string",
}
SIDES = "chosen", "rejected"


def rendered(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def make_turn_rows(pairs: dict) -> list[tuple]:
    return [
        (pair_id, side, turn, *message)
        for pair_id, conversations in pairs.items()
        for side, conversation in zip(SIDES, conversations)
        for turn, message in enumerate(conversation)
    ]


def assert_pairs_formatted(result, pairs: dict) -> None:
    rows = result.orderBy("page").collect()
    assert {row.pair_id for row in rows} == {
        pair_id for pair_id, sides in pairs.items() if any(sides)
    }
    for pair_id, (chosen, rejected) in pairs.items():
        pages = [row for row in rows if row.pair_id == pair_id]
        prefix_length = max(
            n
            for n in range(min(len(chosen), len(rejected)) + 1)
            if chosen[:n] == rejected[:n]
        )
        assert "".join(page.prompt for page in pages) == rendered(
            chosen[:prefix_length]
        )
        assert sum(page.prompt_turns for page in pages) == prefix_length
        replies = {}
        for side, turns in zip(
            SIDES, (chosen[prefix_length:], rejected[prefix_length:])
        ):
            replies[side] = [
                f"{text}<|im_end|>" for role, text in turns if role == "assistant"
            ]
            masked = [
                (page.prompt + page[side])[start:end]
                for page in pages
                for start, end in page[f"{side}_mask"]
            ]
            assert (
                "".join(page[side] for page in pages) == rendered(turns)
                and masked == replies[side]
            )
        assert all(page.trainable == all(replies.values()) for page in pages)


@pytest.mark.parametrize("page_turns", [1024, 3])
def test_random_pairs_match_brute_force(spark, page_turns):
    rng = random.Random(1)

    def make_turns(limit: int) -> list[tuple[str, str]]:
        roles = ["user", "assistant", "assistant"]
        texts = ["Yes", "Yes, 😀", "", "no\nway"]
        return [
            (rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(limit))
        ]

    pairs = {
        pair_id: ((prefix := make_turns(5)) + make_turns(4), prefix + make_turns(4))
        for pair_id in range(300)
    }
    rows = make_turn_rows(pairs)
    result = format_preferences(
        create_local_df(spark, rng.sample(rows, len(rows)), TURN_TYPES),
        page_turns=page_turns,
    )
    assert_no_python_in_plan(result)
    assert_pairs_formatted(result, pairs)


def test_paginates_long_conversations(spark):
    prefix = [
        ("user" if turn % 2 else "assistant", f"turn {turn}") for turn in range(2500)
    ]
    pairs = {
        1: (prefix + [("assistant", "good " * 50_000)], prefix + [("assistant", "bad")])
    }
    result = format_preferences(
        create_local_df(spark, make_turn_rows(pairs), TURN_TYPES)
    )
    assert result.count() == 3
    assert_pairs_formatted(result, pairs)


def test_typical_pairs_use_a_single_shuffle(spark, capsys):
    pairs = {
        1: (
            [("user", "Hello"), ("assistant", "good")],
            [("user", "Hello"), ("assistant", "bad")],
        )
    }
    format_preferences(
        create_local_df(spark, make_turn_rows(pairs), TURN_TYPES)
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_deduplicates_heavily_repeated_pair(spark):
    sides = [("user", "Hello"), ("assistant", "good")], [
        ("user", "Hello"),
        ("assistant", "bad"),
    ]
    rows = make_turn_rows({1: sides}) * 2000 + make_turn_rows({2: sides})
    assert_pairs_formatted(
        format_preferences(create_local_df(spark, rows, TURN_TYPES)),
        {1: sides, 2: sides},
    )


def test_handles_edge_case_rows(spark):
    rows = make_turn_rows(
        {
            1: (
                [(None, None), ("assistant", "b<|im_end|>")],
                [("unknown", ""), ("assistant", "c")],
            )
        }
    )
    rows += [
        rows[0],
        (1, "chosen", 1, "assistant", "a"),
        (None, "chosen", 0, "user", "x"),
    ]
    rows += [
        (1, None, 5, "user", "x"),
        (1, "neither", 5, "user", "x"),
        (1, "chosen", None, "user", "x"),
    ]
    extra_columns = dict.fromkeys(
        ["message", "chosen", "fork", "page", "prompt", "size", "large"], lit("extra")
    )
    result = format_preferences(
        create_local_df(spark, rows, TURN_TYPES).withColumns(extra_columns)
    )
    first_turn = ("unknown", "")
    assert_pairs_formatted(
        result,
        {
            1: (
                [first_turn, ("assistant", "b< |im_end|>")],
                [first_turn, ("assistant", "c")],
            )
        },
    )
    assert format_preferences(create_local_df(spark, [], TURN_TYPES)).isEmpty()
