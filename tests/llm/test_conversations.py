"""Quotations are removed and become links between messages."""

from ripplerank.llm.conversations import link_quotations

# Made up: replies with nested, partial, unknown and repeated quotations.
MESSAGES = [
    (1, 0, "user", "Shall we meet?\n\nBring  the plan."),
    (1, 1, "assistant", "> shall we\tmeet?\n\nYes."),
    (1, 2, "user", ">> Shall we meet?\n> Yes.\nWhen?"),
    (1, 3, "assistant", "> Bring the plan.\n\nI will."),
    (1, 4, "user", "A new matter."),
    (1, 5, "user", "> never said\nOdd."),
    (1, 6, "user", "> A new matter.\n> \n> When?\nBoth."),
    (2, 0, "user", None),
    (2, 1, "user", "> Shall we meet?\nOther place."),
    (3, None, "user", "> Yes.\nNowhere."),
    (None, 1, "user", "Alone"),
]


def test_threads_of_replies(spark):
    messages = spark.createDataFrame([(*m, 1) for m in MESSAGES], "conv_id long, turn long, role string, text string, thread int")
    got = {(r.conv_id, r.turn): (r.reply_to, r.thread, r.depth, r.levels, r.text) for r in link_quotations(messages).collect()}
    assert got == {
        (1, 0): (None, 0, 0, 0, "Shall we meet?\n\nBring  the plan."),
        (1, 1): (0, 0, 1, 1, "Yes."),
        (1, 2): (1, 0, 2, 2, "When?"),
        (1, 3): (0, 0, 1, 1, "I will."),
        (1, 4): (None, 4, 0, 0, "A new matter."),
        (1, 5): (None, 5, 0, 1, "Odd."),
        (1, 6): (4, 4, 1, 1, "Both."),
        (2, 0): (None, 0, 0, 0, ""),
        (2, 1): (None, 1, 0, 1, "Other place."),
        (3, None): (None, None, 0, 1, "Nowhere."),
        (None, 1): (None, 1, 0, 0, "Alone"),
    }


def test_deeper_quotations_link_when_nearer_ones_are_empty_or_unknown(spark):
    # Made up: messages that quote an empty or a missing message, which quoted a known one.
    rows = [(0, "First."), (1, "Second."), (2, None), (3, ">> Second.\n> \n\nThird."), (4, ">>> First.\n>> lost\n> lost too\nFourth."),
            (5, ">> Third.\n> First.\nFifth."), (6, "> > Fifth.\n>>>First.\nSixth.")]
    messages = spark.createDataFrame([(1, t, "user", text) for t, text in rows], "conv_id long, turn long, role string, text string")
    got = {r.turn: (r.reply_to, r.thread, r.levels) for r in link_quotations(messages).collect()}
    assert got == {0: (None, 0, 0), 1: (None, 1, 0), 2: (None, 2, 0), 3: (1, 1, 2), 4: (0, 0, 3), 5: (0, 0, 2), 6: (5, 0, 3)}


def test_long_chain_and_repeated_rows(spark):
    rows = [(1, t, "user", (f"> text {t - 1}\n" if t else "") + f"text {t}") for t in range(40)]
    messages = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")
    got = link_quotations(messages).collect()
    assert len(got) == 43
    assert all((r.thread, r.depth) == (0, r.turn) for r in got)
    assert link_quotations(messages.limit(0)).count() == 0
