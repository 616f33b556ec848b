"""Test histories, summaries and suggestions on conversations with a known structure.

All chat turns are synthetic.
"""

from __future__ import annotations

import pytest

from askloom.operators import history, insights, recaps, turns
from tests import builders as b
from tests.comparing import collect_sorted


def build_long_conversation(turn_count: int, **columns) -> list[dict]:
    messages = []
    for n in range(1, turn_count + 1):
        result = b.result("top", "species:STRING n:INTEGER", (f"Oak {n}", "7"))
        messages += [
            b.user_message(f"Question {n}?"),
            b.answer(f"Answer {n}. " + "More. " * 100),
            result,
        ]
    return b.conversation("long", *messages, **columns)


def test_history_length_counts_all_prior_messages(spark):
    thought = b.text_message("THOUGHT", "é")
    rows = b.conversation(
        "c",
        b.user_message("a"),
        *[thought] * 12,
        b.user_message("b"),
        *[thought] * 19,
        b.user_message("c"),
    )
    lengths = history.compute_history_lengths(b.table(spark, "chat_messages", rows))
    assert collect_sorted(lengths, "history_len", "history_bytes") == [
        (0, 0),
        (13, 25),
        (33, 64),
    ]


def test_turn_spanning_multiple_blocks_preserves_order(spark):
    rows = b.conversation(
        "c", b.user_message("q"), *(b.job(f"j{n}") for n in range(300)), step=1000
    )
    messages = b.table(spark, "chat_messages", rows)
    assert turns.summarize_turns(messages).first().trace.split("\n") == [
        f"data/big_query_job j{n}" for n in range(300)
    ]
    assert collect_sorted(turns.assign_turns(messages), "seq", "step_no") == [
        (n * 1000, n) for n in range(301)
    ]


def test_long_client_side_history_is_fully_replayed(spark):
    payloads = history.replay_history(
        b.table(spark, "chat_messages", build_long_conversation(100, request_id=1)),
        b.table(spark, "chat_requests", [b.request(1)]),
    )
    expected = [
        (question_seq, seq, seq)
        for question_seq in range(0, 300, 3)
        for seq in range(question_seq + 1)
    ]
    assert collect_sorted(payloads, "question_seq", "payload_no", "seq") == expected


@pytest.mark.parametrize("last_turns", [0, 40, None])
def test_compact_history_keeps_requested_number_of_turns(spark, last_turns):
    payloads = history.compact_history(
        b.table(spark, "chat_messages", build_long_conversation(60)), last_turns
    )
    expected = []
    for turn in range(60):
        first_turn = 0 if last_turns is None else max(turn - last_turns, 0)
        text_seqs = [seq for seq in range(3 * first_turn, 3 * turn + 1) if seq % 3 < 2]
        expected += [
            (turn + 1, position, seq) for position, seq in enumerate(text_seqs)
        ]
    assert collect_sorted(payloads, "turn_no", "payload_no", "seq") == expected


def test_summaries_are_compact_and_cover_all_older_turns(spark):
    short_conversation = b.conversation("short", b.user_message(None), b.answer("Yes"))
    messages = b.table(
        spark, "chat_messages", build_long_conversation(500) + short_conversation * 2
    )
    rows = recaps.summarize_older_turns(messages).orderBy("conv_id", "seq").collect()
    summaries = [row for row in rows if row.speaker == "summary"]

    covered_turns = [
        turn for row in summaries for turn in range(row.first_turn, row.last_turn + 1)
    ]
    assert covered_turns == list(range(1, 499))
    assert len(summaries) == 8 and sum(len(row.text) for row in summaries) < 1000
    assert summaries[-1].text == (
        'Turns 497-498: Asked "Question 497?". Last asked "Question 498?". '
        "Found species=Oak 498, n=7."
    )
    assert [row.text for row in rows[8:]] == [
        *(
            text
            for n in (499, 500)
            for text in (f"Question {n}?", f"Answer {n}. " + "More. " * 100)
        ),
        None,
        "Yes",
    ]


def test_summary_lists_recurring_questions_and_results(spark):
    # The questions are synthetic. The first eight turns form one summary span.
    questions = [
        "First?",
        "Who?",
        "Why?",
        "Who?",
        "Why?",
        "Who?",
        "Once?",
        "Last?",
        *"abcdefgh",
    ]
    top_species = ["Ash", "Elm", "Elm", "Elm", "Elm", "Yew", "Yew", "Oak", *"ABCDEFGH"]
    turn_messages = [
        (b.user_message(question), b.result("r", "species:STRING", (species,)))
        for question, species in zip(questions, top_species)
    ]
    rows = b.conversation(
        "main", *(message for turn in turn_messages for message in turn)
    )
    summarized_history = recaps.summarize_older_turns(
        b.table(spark, "chat_messages", rows * 2)
    )
    oldest, *newer = summarized_history.orderBy("seq").collect()
    assert oldest.text == (
        'Turns 1-8: Asked "First?". Last asked "Last?". Found species=Oak. '
        'Recurring: species=Elm (4 times); "Who?" (3 times); species=Yew (2 times).'
    )
    assert not any("Recurring" in row.text for row in newer)


def test_insights_use_results_and_suggestions_use_other_conversations(spark):
    ranking = b.result(
        "r",
        "care_taker:STRING n:INTEGER",
        ("Elm", "1500"),
        ("Oak", "3000"),
        (None, "500"),
    )
    rows = b.conversation(
        "main",
        *(b.user_message("Who  LEADS?"), b.answer("Oak."), ranking),
        *(
            b.user_message("Private matter?"),
            b.answer("Ten."),
            b.result("r", "n:INTEGER", ("10",)),
        ),
        *(b.user_message("Any?"), b.answer("No."), b.result("r", "n:INTEGER")),
        *(b.user_message("Hello?"), b.answer("Hello.")),
        b.user_message("Unanswered?"),
    )
    for n in range(3):
        rows += b.conversation(
            f"other{n}", b.user_message("Who leads?"), b.user_message("Since when?")
        )
    actual = insights.generate_insights_and_suggestions(
        b.table(spark, "chat_messages", rows * 2)
    )
    default_suggestion = "How does that break down by category?"
    assert collect_sorted(actual, "turn_no", "kind", "item_no", "text") == [
        (
            1,
            "insight",
            0,
            '"Oak" leads with n = 3,000, 60.0% of the total over 3 rows.',
        ),
        (1, "insight", 1, '"Elm" follows, 1,500 behind.'),
        (1, "insight", 2, "The care taker is missing in 1 of the rows."),
        (1, "suggestion", 0, 'Show more detail for the care taker "Oak".'),
        (1, "suggestion", 1, 'Compare "Oak" with "Elm".'),
        (1, "suggestion", 2, "Which records have no care taker?"),
        (1, "suggestion", 3, "Since when?"),
        (2, "insight", 0, "The answer is n = 10."),
        (2, "suggestion", 0, default_suggestion),
        (3, "insight", 0, "The query returned no rows."),
        (3, "suggestion", 0, default_suggestion),
        (4, "insight", 0, 'The answer was "Hello.".'),
        (4, "suggestion", 0, default_suggestion),
    ]
