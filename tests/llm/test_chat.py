"""Tests for chat event replay and template rendering. All conversations are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from editlake.llm import chat
from editlake.schemas import LONG, STRING, columns
from editlake.sources.scratch import materialize
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import make_df, with_conflicting_columns

EVENTS = columns(
    conv_id=LONG, seq=LONG, turn=LONG, kind=STRING, role=STRING, text=STRING
)
MESSAGES = columns(conv_id=LONG, part=LONG, turn=LONG, role=STRING, text=STRING)


def reference_replay(events: list[tuple]) -> list[tuple]:
    conversations = defaultdict(dict)
    for conv_id, _, turn, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        messages = conversations[conv_id]
        old_role, old_text = messages.get(turn, ("", ""))
        if kind == chat.DELTA:
            text = None if old_text is None else old_text + (text or "")
        else:
            text = None if kind == chat.DELETE else text or ""
        messages[turn] = old_role if role is None else role, text
        if kind == chat.REGENERATE:
            conversations[conv_id] = {
                index: message for index, message in messages.items() if index <= turn
            }
    final = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in turns.items()
    ]
    return [message for message in final if message[-1] is not None]


def test_regenerate_starts_new_branch_but_edit_does_not(spark):
    log = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Wrong"),
        (2, "message", "user", "No."),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi"),
        (1, "delta", None, " there"),
        (0, "edit", None, "Hello"),
        (0, "typing", None, "ignored"),
        (None, "message", "user", "ignored"),
    ]
    events = [(1, seq, *event) for seq, event in enumerate(log)] + [
        (1, None, 0, "edit", None, "ignored")
    ]
    messages_df = chat.replay_events(
        with_conflicting_columns(make_df(spark, events, EVENTS))
    )
    assert rows_of(chat.ChatTemplate().render(messages_df)) == [
        (1, 0, 2, "[INST]Hello[/INST]<s>Hi there</s>", [{"start": 21, "end": 29}])
    ]


@pytest.mark.parametrize("turns_per_part", [256, 2, 1])
def test_replay_matches_reference_for_out_of_order_and_duplicate_events(
    spark, turns_per_part
):
    rng = Random(1)
    kinds = [*chat.KINDS, chat.MESSAGE, *[chat.DELTA] * 5]
    events = [
        (
            conv_id,
            700 * seq,
            rng.randrange(5),
            rng.choice(kinds),
            rng.choice(["user", "tool", None]),
            text,
        )
        for conv_id in [None, *range(60)]
        for seq, text in enumerate(
            rng.choices([None, "", "a", "b", "cd"], k=30), start=-3
        )
    ]
    delivered = rng.sample(events + events[::3], k=len(events) + len(events[::3]))
    messages_df = chat.replay_events(
        make_df(spark, delivered, EVENTS), turns_per_part=turns_per_part
    )
    assert_same_rows(messages_df.drop("part"), reference_replay(events))


def test_shuffles_text_once_and_splits_long_conversations(spark, capsys):
    events = spark.range(3000).selectExpr(
        "1 conv_id", "id seq", "id turn", "'message' kind", "'user' role", "'a' text"
    )
    rendered_df = chat.ChatTemplate().render(
        chat.replay_events(materialize(events, "events"))
    )
    rendered_df.explain()
    # Only one exchange shuffles text. The other two shuffle a single number per part.
    assert capsys.readouterr().out.count("Exchange") == 3
    assert rows_of(rendered_df.select("part", "n_turns")) == [
        *((part, 256) for part in range(11)),
        (11, 184),
    ]


def test_breaks_sequence_number_ties_by_kind_and_text(spark):
    log = [("delta", "c"), ("edit", "a"), ("delta", "b"), ("message", "z")]
    events = make_df(spark, [(1, 5, 0, kind, None, text) for kind, text in log], EVENTS)
    assert rows_of(chat.replay_events(events)) == [(1, 0, 0, "", "abc")]


@pytest.mark.parametrize("learn_to_stop", [False, True])
def test_adversarial_texts_and_roles_round_trip(spark, learn_to_stop):
    rng = Random(2)
    template = chat.ChatTemplate(learn_to_stop=learn_to_stop)
    fragments = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "</s>",
        "[/INST]",
        "[SAYS]",
        "[\\ROLE]",
        "$1",
        "\n",
        "𝒳",
        " ok ",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "", "[SAYS]</s>"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
        for _ in range(900)
    ]
    turns.append(("assistant", "long " * 100_000))
    messages_df = make_df(
        spark,
        [(1, index // 100, index, *turn) for index, turn in enumerate(turns)],
        MESSAGES,
    )
    parts = template.render(messages_df).orderBy("part").collect()

    assert [part.n_turns for part in parts] == [100] * 9 + [1]
    assert template.parse("".join(part.formatted for part in parts)) == turns
    masked = [
        template.unescape(part.formatted[start:end])
        for part in parts
        for start, end in part.loss_mask
    ]
    assert masked == [
        text + "</s>" * learn_to_stop for role, text in turns if role == "assistant"
    ]


def test_empty_log_produces_no_conversations(spark):
    assert (
        chat.ChatTemplate()
        .render(chat.replay_events(make_df(spark, [], EVENTS)))
        .isEmpty()
    )
