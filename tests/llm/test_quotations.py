"""Test quote parsing, reply linking and thread ordering. All chat turns are synthetic."""

import random

import pytest

from obsflow.llm.quotations import format_chats, split_quotes, thread_messages
from tests.llm.corpus import generate_text, table, collect_tuples, with_clashing_columns

QUESTION = "Which oil suits a hot pan? I only have olive oil at home."
ANSWER = "Take refined oil, as it smokes late."


def make_messages_df(spark, rows):
    return with_clashing_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


@pytest.mark.parametrize(
    "text, own, quotes",
    [
        ("", "", []),
        ("\n2 > 1, she wrote:\nno quote\n", "\n2 > 1, she wrote:\nno quote\n", []),
        (
            "Kim wrote:\n\n> Sam wrote:\n>> a\n> > b\n>\n> c\n\nd",
            "d",
            [(2, " a\n b"), (1, "\n c")],
        ),
        ("> a\nyes\n  > b\nno", "yes\nno", [(1, " a"), (1, " b")]),
        ("```\n>>> 1 + 1\n```\n> a", "```\n>>> 1 + 1\n```", [(1, " a")]),
    ],
)
def test_splits_quotes_by_nesting_level(text, own, quotes):
    assert split_quotes(text) == (own, quotes)


@pytest.fixture(scope="module")
def threaded(spark):
    rows = [
        (1, 0, "user", QUESTION),
        (1, 1, "user", "Also, how hot should it be?"),
        (1, 2, "assistant", ANSWER),
        (1, 3, "assistant", "> ALSO, how hot\n>   should it be?\nUntil water dances."),
        (
            1,
            4,
            "user",
            f"Kim wrote:\n> > Which oil suits a hot pan?\n> {ANSWER}\n\nThanks!",
        ),
        (1, 5, "user", "> Said in no message of this thread.\nWho said that?"),
        (2, 0, "user", "Hello"),
        (2, 1, "user", "Said in no message of this thread."),
        (2, 1, "user", "Said in no message of this thread."),
        (2, 1, None, None),
        (2, None, "user", f"> hello\n{generate_text(1, 30_000)}"),
        (None, 7, "user", f"> {QUESTION}"),
    ]
    return thread_messages(make_messages_df(spark, rows))


def test_orders_replies_after_parents_and_strips_quotes(threaded):
    columns = "position", "turn", "parent_turn", "depth", "linked_by_quote", "text"
    assert sorted(collect_tuples(threaded.filter("conv_id = 1"), *columns)) == [
        (0, 0, None, 0, False, QUESTION),
        (1, 1, 0, 1, False, "Also, how hot should it be?"),
        (2, 3, 1, 2, True, "Until water dances."),
        (3, 2, 0, 1, True, ANSWER),
        (4, 4, 2, 2, True, "Thanks!"),
        (5, 5, 4, 3, False, "Who said that?"),
    ]


def test_handles_nulls_ties_and_duplicates(threaded):
    assert sorted(
        collect_tuples(
            threaded.filter("conv_id = 2"), "position", "turn", "parent_turn", "text"
        )
    ) == [
        (0, 0, None, "Hello"),
        (1, 1, 0, ""),
        (2, 1, 1, "Said in no message of this thread."),
        (3, None, 0, generate_text(1, 30_000)),
    ]
    assert collect_tuples(threaded.filter("conv_id IS NULL"), "position", "text") == [
        (0, "")
    ]


def test_format_chats_limits_messages_per_part(threaded):
    parts = dict(
        collect_tuples(
            format_chats(threaded, part_messages=4).filter("conv_id = 1"),
            "part",
            "text",
        )
    )
    assert parts[0].startswith(f"<|user|>\n{QUESTION}\n<|user|>") and parts[0].endswith(
        ANSWER
    )
    assert parts[1] == "<|user|>\nThanks!\n<|user|>\nWho said that?"


@pytest.mark.parametrize("task_messages", [1000, 10], ids=["walked", "joined"])
def test_reconstructs_synthetic_reply_trees(spark, task_messages):
    rng, rows, expected = random.Random(7), [], set()
    for conv_id, size in enumerate([1, 6, 40, 90]):
        paths = [(0,)]
        rows.append((conv_id, 0, "user", generate_text(0, 9)))
        for turn in range(1, size):
            parent = rng.choice([0, turn - 1, rng.randrange(turn)])
            paths.append((*paths[parent], turn))
            rows.append(
                (
                    conv_id,
                    turn,
                    "user",
                    f"> {generate_text(parent, 9)}\n{generate_text(turn, 9)}",
                )
            )
        expected |= {
            (conv_id, path[-1], n, len(path) - 1)
            for n, path in enumerate(sorted(paths))
        }
    rng.shuffle(rows)
    threaded_df = thread_messages(make_messages_df(spark, rows), task_messages)
    assert sorted(
        collect_tuples(threaded_df, "conv_id", "turn", "position", "depth")
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert format_chats(thread_messages(make_messages_df(spark, []))).isEmpty()
