"""Tests for folding event logs into messages and rendering conversations. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.corpora import with_clashing_columns, nulls_last
from tests.support import (
    assert_same_rows,
    evaluate,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
)
from tillroll.llm import chat
from tillroll.sources.scratch import create_local_dataframe

EVENTS = "conv_id bigint, turn bigint, message_id bigint, seq int, kind string, role string, text string"
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "%0A",
    "%",
    "$1",
    "🌶",
    "é",
    "ok",
    "assistant",
]


def replay_events(events: list[tuple]) -> list[tuple]:
    """Replay the events in sequence order and return (conv_id, turn, role, text) for each non-deleted message."""
    texts, roles = {}, {}
    for *message_key, _, kind, role, text in sorted(
        set(events), key=lambda event: event[3]
    ):
        message_key = tuple(message_key)
        roles[message_key] = roles.get(message_key, "") if role is None else role
        if kind == "delta":
            previous_text = texts.get(message_key, "")
            texts[message_key] = (
                None if previous_text is None else previous_text + (text or "")
            )
        else:
            texts[message_key] = None if kind == "delete" else text or ""
    return [
        (*message_key[:2], roles[message_key], text)
        for message_key, text in texts.items()
        if text is not None
    ]


def expected_summaries(messages: list[tuple]) -> list[tuple]:
    conversations, rows = defaultdict(list), []
    for conv_id, _, role, text in sorted(
        messages, key=lambda message: (nulls_last(message[1]), *message[2:])
    ):
        conversations[conv_id].append((role, text))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        rows.append(
            (
                conv_id,
                len(turns),
                transcript_digest,
                len(assistant_text),
                assistant_digest,
            )
        )
    return rows


def test_folds_and_renders_small_event_log(spark):
    events = [
        (1, 1, 0, 6, "delta", None, "jour 🌶"),
        (1, 0, 0, 0, "message", "user", "Hi"),
        (1, 1, 0, 1, "message", "assistant", "Hel"),
        (1, 1, 0, 2, "delta", None, "lo"),
        (1, 0, 0, 3, "edit", None, "Salut <|im_end|>"),
        (1, 1, 0, 4, "regenerate", None, None),
        *[(1, 1, 0, 5, "delta", None, "Bon")] * 2,
        (1, 2, 0, 7, "message", "user", "oops"),
        (1, 2, 0, 8, "delete", None, None),
        (1, 2, 0, 9, "delta", None, "late"),
        (1, 1, 0, 10, "rating", None, "five stars"),
        (1, 1, 0, 11, None, None, "noise"),
        (1, 1, 0, None, "edit", None, "undated"),
    ]
    expected_text = "<|im_start|>user\nSalut <\\|im_end|><|im_end|>\n<|im_start|>assistant\nBonjour 🌶<|im_end|>\n"
    expected_spans = [{"start": expected_text.index("Bonjour"), "length": 9}]
    rendered_df = chat.render(
        chat.fold_events(create_local_dataframe(spark, events, EVENTS))
    )
    assert collect_rows(rendered_df) == [(1, 0, True, expected_text, expected_spans)]


def test_tied_events_are_ordered_deterministically(spark):
    events = [
        (1, 0, 0, 0, kind, "user", text)
        for kind, text in (("delta", "c"), ("message", "a"), ("delta", "b"))
    ]
    assert collect_rows(
        chat.fold_events(create_local_dataframe(spark, events, EVENTS)).select("text")
    ) == [("abc",)]


def test_random_event_logs_match_reference_replay(spark):
    rng = random.Random(4)

    def generate_edge_case_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 5)))] * 9]
        )

    events = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-4, 8)]),
            rng.choice([None, 0]),
            seq,
            rng.choices(chat.KINDS, [2, 8, 1, 1, 1])[0],
            rng.choice(
                ["user", "assistant", "assistant", None, generate_edge_case_text()]
            ),
            generate_edge_case_text(),
        )
        for seq in range(3000)
    ]
    events += [
        *rng.sample(events, 300),
        (31, 0, 0, 0, "message", "assistant", "long <| " * 100_000),
    ]
    rng.shuffle(events)
    rendered_df = chat.render(
        chat.fold_events(
            with_clashing_columns(create_local_dataframe(spark, events, EVENTS), "log"),
            turns_per_part=3,
        )
    )
    assert_same_rows(
        chat.summarize(rendered_df).drop("formatted_chars"),
        expected_summaries(replay_events(events)),
    )


def test_escape_neutralizes_special_tokens_and_round_trips(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("<|\\a", k=rng.randint(0, 8))) for _ in range(2000)]
    assert not any(
        "<|" in text for text in evaluate(spark, chat.escape(F.col("value")), texts)
    )
    assert evaluate(spark, chat.unescape(chat.escape(F.col("value"))), texts) == texts


def test_large_conversation_avoids_skew_with_single_shuffle(spark, spread_out):
    events_df = spark.range(30_000).selectExpr(
        "if(id % 100 = 0, id, 0)", "id", "0", "0", "'message'", "'user'", "'a'"
    )
    rendered_df = chat.render(
        chat.fold_events(
            events_df.toDF(*create_local_dataframe(spark, [], EVENTS).columns)
        )
    )
    turns_df = rendered_df.select(F.explode(chat.parse_turns(F.col("formatted"))))
    assert turns_df.count() == 30_000 and max_partition_fraction(turns_df) < 1 / 4
    assert get_physical_plan(rendered_df).count(
        ") Exchange"
    ) == 1 and "Python" not in get_physical_plan(rendered_df)


def test_empty_event_log_yields_no_conversations(spark):
    assert chat.summarize(
        chat.render(chat.fold_events(create_local_dataframe(spark, [], EVENTS)))
    ).isEmpty()
