import random
from hashlib import md5

import pytest

from countersign.llm.chat import ChatTemplate, format_conversations
from tests.llm.corpus import make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate("", ":", ";", "?")


@pytest.mark.parametrize("segment_turns", [4096, 3])
def test_removes_duplicate_and_prefix_conversations(spark, segment_turns):
    # Sample from only a few synthetic turns, so many conversations are duplicates or prefixes of others.
    rng = random.Random(0)
    choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = [
        tuple(rng.choices(choices, [6, 1, 1], k=rng.randint(1, 8))) for _ in range(300)
    ]
    rows = [
        (conv_id, (i - 2) * (conv_id % 4 + 1), *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    prefixes = {chat[:size] for chat in chats for size in range(len(chat))}
    expected = {
        chats.index(chat): (
            len(chat),
            chats.count(chat),
            "".join(f"{role}:{text};" for role, text in chat),
        )
        for chat in set(chats) - prefixes
    }

    actual = {}
    for row in sorted(
        format_conversations(
            make_df(spark, TURN_SCHEMA, rows), PLAIN_TEMPLATE, segment_turns
        ).collect()
    ):
        n_turns, _, text = actual.get(row.conv_id, (0, 0, ""))
        actual[row.conv_id] = (n_turns + row.n_turns, row.n_copies, text + row.text)
        assert row.n_turns < 2 * segment_turns and row.part == n_turns // segment_turns
    assert actual == expected


def test_handles_nulls_ties_and_extreme_values(spark):
    # Synthetic turns.
    rows = [
        *[(1, 0, None, None)] * 2,
        (1, None, "user", "last"),
        (1, 2**62, "user", "x" * 100_000),
        (2, 0, "user", "tie"),
        (2, 0, "user", "tied"),
        (3, 9, "user", "tied"),
        (3, 9, "user", "tie"),
        (4, 0, "use", "rtie"),
        (None, 0, "user", "no id"),
    ]
    turns_df = make_df(
        spark,
        f"{TURN_SCHEMA}, segment string, part int",
        [(*row, "mine", n) for n, row in enumerate(rows)],
    )
    actual = {
        row.conv_id: row[1:]
        for row in format_conversations(turns_df, PLAIN_TEMPLATE).collect()
    }
    assert actual.pop(2) in [
        (0, 2, 2, "user:tie;user:tied;"),
        (0, 2, 2, "user:tied;user:tie;"),
    ]
    assert actual == {
        1: (0, 3, 1, f"?:;user:{'x' * 100_000};user:last;"),
        4: (0, 1, 1, "use:rtie;"),
        None: (0, 1, 1, "user:no id;"),
    }


def test_splits_skewed_turn_numbers_and_preserves_order(spark):
    # Synthetic turns. Conversation 2 is a copy of 1 with duplicate rows, and 3 is an earlier snapshot.
    chat = [
        (turn, "user", f"{turn}-{n}") for turn in (0, 1, 50, None) for n in range(150)
    ]
    rows = [
        (conv_id, *row)
        for conv_id, turns in {1: chat, 2: chat * 2, 3: chat[:300]}.items()
        for row in turns
    ]
    sorted_turns = sorted(
        chat,
        key=lambda row: (
            row[0] is None,
            row[0],
            md5(f"4:user{row[2]}".encode()).digest(),
        ),
    )

    parts = sorted(
        format_conversations(
            make_df(spark, TURN_SCHEMA, rows), PLAIN_TEMPLATE, segment_turns=20
        ).collect()
    )
    assert {(part.conv_id, part.n_copies) for part in parts} == {(1, 2)}
    assert "".join(part.text for part in parts) == "".join(
        f"user:{text};" for *_, text in sorted_turns
    )
    assert max(part.n_turns for part in parts) <= 60
