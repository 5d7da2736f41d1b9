import hashlib
import random

import pytest

from chargelake.llm.chat_format import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    audit_chats,
    resolve_final_messages,
    format_chats,
)
from tests.llm.corpus import get_physical_plan, generate_prose, add_conflicting_columns
from tests.support import assert_rows, make_df

# All chats in this file are synthetic.
EVENTS_SCHEMA = "conv_id long, turn long, message_id string, seq long, kind string, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(
    "[TURN]", "[SAYS]", "</s>", reserved=("<s>", "[INST]", "[/INST]")
)


def log(spark, events):
    events = list(events)
    random.Random(0).shuffle(events)
    return make_df(spark, EVENTS_SCHEMA, events)


def make_message_events(conv_id, turns):
    return [
        (conv_id, turn, "m", 0, "message", role, text)
        for turn, (role, text) in enumerate(turns)
    ]


def compute_expected_digests(conv_id, turns) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text)
    )
    return conv_id, len(turns), full_digest, len(assistant_text), assistant_digest


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    histories = {
        (0, "user"): [("message", "Helo"), ("edit", "Hullo"), ("edit", "Hello")],
        (1, "assistant"): [
            ("delta", "Go "),
            ("delta", "away"),
            ("regenerate", None),
            ("delta", "ha"),
            ("delta", "ha"),
        ],
        (2, "user"): [("message", "oops"), ("delete", None), ("delta", "late")],
        (3, "user"): [("message", "first"), ("delete", None), ("message", "again")],
        (4, "assistant"): [("delta", str(digit % 10)) for digit in range(12)],
    }
    events = [
        (1, turn, "m", seq, kind, role if seq == 0 else None, text)
        for (turn, role), history in histories.items()
        for seq, (kind, text) in enumerate(history)
    ]
    expected = [
        (0, "user", "Hello"),
        (1, "assistant", "haha"),
        (3, "user", "again"),
        (4, "assistant", "012345678901"),
    ]
    for n_deliveries in (1, 2):
        assert_rows(
            resolve_final_messages(log(spark, events * n_deliveries)).select(
                "turn", "role", "text"
            ),
            expected,
        )


def test_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    (row,) = format_chats(
        log(
            spark,
            make_message_events(1, [("user", "😀</s>"), ("assistant", "[INST] é")]),
        )
    ).collect()
    user_turn = r"user<|im_sep|>😀<\/s>"
    assistant_turn = r"assistant<|im_sep|>[\INST] é"
    assert (
        row.formatted
        == f"<|im_start|>{user_turn}<|im_end|><|im_start|>{assistant_turn}<|im_end|>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == [r"[\INST] é"]


@pytest.mark.parametrize(
    "template", [DEFAULT_TEMPLATE, BRACKET_TEMPLATE], ids=["default", "brackets"]
)
def test_adversarial_text_round_trips_without_injecting_turns(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<<<[[[\\\\\\$\n",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    chats = {
        n: [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for n in range(400)
    }
    parts_df = format_chats(
        log(
            spark,
            (event for chat in chats.items() for event in make_message_events(*chat)),
        ),
        template,
    )
    for row in parts_df.collect():
        assert template.parse(row.formatted) == chats[row.conv_id]
        assert [row.formatted.count(control) for control in template.controls] == [
            4
        ] * 3 + [0] * len(template.reserved)
    assert_rows(
        audit_chats(parts_df, template).drop("formatted_chars"),
        [compute_expected_digests(*chat) for chat in chats.items()],
    )


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(start="<<SYS>>")


def test_splits_long_conversation_into_parts_with_one_shuffle(spark):
    turns = [
        (("user", "assistant")[n % 2], generate_prose(n, 100_000 if n == 7 else 3))
        for n in range(3_000)
    ]
    parts_df = format_chats(log(spark, make_message_events(5, turns)))
    assert get_physical_plan(parts_df).count("Exchange hashpartitioning") == 1
    assert parts_df.count() == 12
    assert_rows(
        audit_chats(parts_df).drop("formatted_chars"),
        [compute_expected_digests(5, turns)],
    )


def test_handles_edge_case_rows(spark):
    events = [
        (None, None, "a", 0, "message", "assistant", "last"),
        (None, 0, "b", 0, "message", "user", "tie two"),
        (None, 0, "c", 0, "message", "user", "tie one"),
        (None, -1, None, None, "message", None, None),
        (None, 1, "d", 0, "delta", "assistant", "!"),
        (None, 1, "d", 0, "message", "assistant", "same seq"),
        (None, 1, "d", 1, None, "assistant", "no kind"),
        (2, 0, "e", 0, "typing", "user", "unknown kind"),
    ]
    events_df = add_conflicting_columns(
        log(spark, events), "part", "event", "formatted", "body"
    )
    turns = [
        ("", ""),
        ("user", "tie one"),
        ("user", "tie two"),
        ("assistant", "same seq!"),
        ("assistant", "last"),
    ]
    assert_rows(
        audit_chats(format_chats(events_df)).drop("formatted_chars"),
        [compute_expected_digests(None, turns)],
    )
    assert audit_chats(format_chats(events_df.limit(0))).isEmpty()
