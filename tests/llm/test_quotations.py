"""All messages and names in these tests are synthetic."""

import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_df, get_physical_plan, generate_text
from typefill.llm.quotations import THREAD_BYTES, build_conversations, parse_message

COLUMNS = "conv_id turn role text"

parametrize_thread_bytes = pytest.mark.parametrize("thread_bytes", [THREAD_BYTES, 0])


def collect_branches(spark, messages, **options):
    """Map each `(conv_id, first_turn, part)` to its parent turn and the turns it contains."""
    return {
        (row.conv_id, row.first_turn, row.part): (
            row.branches_from,
            [m.turn for m in row.messages],
        )
        for row in build_conversations(
            make_df(spark, COLUMNS, messages), **options
        ).collect()
    }


def make_thread_rows(conv_id, texts_by_turn):
    return [(conv_id, turn, "user", text) for turn, text in texts_by_turn.items()]


def hashes(text, quote_depth):
    return {
        hash_
        for hash_, depth, _ in parse_message(text)["passages"]
        if depth == quote_depth
    }


def test_quotes_match_regardless_of_wrapping_and_nesting():
    reply = "Kim wrote:\r\n> Sam wrote:\r\n> > Is it OPEN\r\n>>on Sunday?\r\n> No.  Never\r\nThanks"
    assert hashes(reply, 2) == hashes("Is it open, on Sunday?", 0)
    assert hashes(reply, 1) == hashes("No.\n\nNever!", 0) and len(hashes(reply, 1)) == 2
    assert parse_message(reply)["body"] == "Thanks"


@pytest.mark.parametrize(
    ("text", "body"),
    [
        ("> one\nYes.\n\n> two\n\n  No.\nSorry.", "Yes.\n\n  No.\nSorry."),
        ("Fine.\n\nAm Montag schrieb Kim:\n\n> Gut?", "Fine."),
        ("Try:\n```\n>>> 2 > 1\n```", "Try:\n```\n>>> 2 > 1\n```"),
        ("As the poet wrote:\nnothing", "As the poet wrote:\nnothing"),
        ("> only a quote", ""),
    ],
)
def test_strips_quotes_and_attribution_lines_from_body(text, body):
    assert parse_message(text)["body"] == body


@parametrize_thread_bytes
def test_links_replies_to_quoted_messages(spark, as_if_huge, thread_bytes):
    two_topics = {
        0: "Tea? Cake?",
        1: "> Tea?\nGreen.",
        2: "> Cake?\nPlum.",
        3: "> Green.\nGood.",
    }
    two_topics[4] = ">> Cake?\n> Plum.\nFine."
    missing_parent = {
        0: "First.",
        1: "Aside.",
        3: ">> First.\n> Not in the archive.\nAgreed.",
    }
    duplicate_text = {
        0: "Ready.",
        5000: "Ready.",
        5001: "Aside.",
        90_000: "> Ready.\nGo.",
    }
    longest_quote = {
        0: "A long first thought.",
        1: "Short.",
        2: "> Short. A long first thought.",
    }
    other_thread = {7: "Hello.", 8: "> Tea?\n> Later.\nWhat?", 9: "Later."}
    threads = [two_topics, missing_parent, duplicate_text, longest_quote, other_thread]
    messages = [
        message
        for n, texts in enumerate(threads)
        for message in make_thread_rows(n, texts)
    ]
    assert collect_branches(spark, messages, thread_bytes=thread_bytes) == {
        (0, 0, 0): (None, [0, 1, 3]),
        (0, 2, 0): (0, [2, 4]),
        (1, 0, 0): (None, [0, 1]),
        (1, 3, 0): (0, [3]),
        (2, 0, 0): (None, [0, 5000, 5001]),
        (2, 90_000, 0): (5000, [90_000]),
        (3, 0, 0): (None, [0, 1]),
        (3, 2, 0): (0, [2]),
        (4, 7, 0): (None, [7, 8, 9]),
    }


@parametrize_thread_bytes
def test_splits_long_thread_into_parts(spark, thread_bytes):
    messages = make_thread_rows(1, dict.fromkeys(range(25), "> Again.\nAgain."))
    expected = {
        (1, 0, part): (None, [*range(25)][10 * part :][:10]) for part in range(3)
    }
    assert (
        collect_branches(spark, messages, max_turns=10, thread_bytes=thread_bytes)
        == expected
    )


def test_size_threshold_does_not_change_results_for_random_threads(spark):
    rng = random.Random(4)

    def make_line():
        return ">" * rng.choice([0, 0, 1, 1, 2]) + generate_text(
            n := rng.randrange(12), 1 + n % 3
        )

    def make_message(conv_id):
        text = ".\n".join(make_line() for _ in range(rng.randrange(5)))
        return conv_id, rng.choice([None, *range(0, 20_000, 700)]), "user", text

    messages = [make_message(n or None) for n in range(60) for _ in range(2 + n % 30)]
    messages_df = make_df(spark, COLUMNS, messages + messages[::7])
    default_rows, low_threshold_rows = (
        sorted(map(repr, build_conversations(messages_df, 3, threshold).collect()))
        for threshold in (THREAD_BYTES, 4000)
    )
    assert len(default_rows) > 300 and default_rows == low_threshold_rows


def test_normal_sized_threads_are_shuffled_once_and_can_span_batches(spark):
    texts = {turn: f"> Point {turn - 1}.\nPoint {turn}." for turn in range(7000)}
    messages_df = make_df(
        spark,
        COLUMNS,
        [message for n in range(4) for message in make_thread_rows(n, texts)],
    )
    result_df = build_conversations(
        messages_df.withColumn("conv_id", messages_df.conv_id.cast("string")), 7000
    )
    assert get_physical_plan(result_df).count("Exchange") == 1
    expected = [(turn, "user", f"Point {turn}.", turn > 0) for turn in texts]
    assert [[*map(tuple, row.messages)] for row in result_df.collect()] == [
        expected
    ] * 4


@parametrize_thread_bytes
def test_handles_nulls_ties_duplicates_edge_case_texts_and_column_conflicts(
    spark, thread_bytes
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    messages = [(None, 0, None, "Hi."), (None, None, "assistant", "> Hi.\nHello.")] * 2
    messages += [
        (-1, 0, "user", "Ask."),
        (-1, 1, "user", "One."),
        (-1, 1, "user", "Two."),
    ]
    messages += [(n, 0, "user", text) for n, text in enumerate(texts)]
    messages_df = make_df(
        spark, f"{COLUMNS} message", [(*row, "x") for row in messages]
    )
    rows = build_conversations(messages_df, thread_bytes=thread_bytes).collect()

    (null_id_row,) = (row for row in rows if row.conv_id is None)
    assert [*map(tuple, null_id_row.messages)] == [
        (0, "unknown", "Hi.", False),
        (None, "assistant", "Hello.", True),
    ]
    assert null_id_row.text == (
        "<|im_start|>unknown\nHi.<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n"
    )
    tied_branch_sizes = {
        row.branches_from: len(row.messages) for row in rows if row.conv_id == -1
    }
    assert tied_branch_sizes == {None: 2, 0: 1}
    bodies = {row.conv_id: row.messages[0].content.split() for row in rows}
    assert [bodies[n] for n in range(len(texts))] == [
        (text or "").split() for text in texts
    ]
    assert build_conversations(messages_df.limit(0)).collect() == []
