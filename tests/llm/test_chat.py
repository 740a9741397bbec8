"""Test message reconstruction against a sequential replay, and formatting with a round trip. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import array_join, col, collect_list, sort_array, struct

from airledger.llm.chat import (
    ChatTemplate,
    reconstruct_messages,
    format_conversations,
    compute_transcript_digests,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.probes import work_of

EVENTS_SCHEMA = "conv_id bigint, seq bigint, turn bigint, message_id string, kind string, role string, text string"


def replay_events(events):
    """Apply the events sequentially and return the final messages."""
    texts, roles = {}, {}
    for conv_id, _, turn, _, kind, role, text in sorted(events):
        if kind in ("edit", "regenerate"):
            texts = {
                key: None if key[0] == conv_id and key[1] > turn else content
                for key, content in texts.items()
            }
        prefix = texts.get((conv_id, turn), "") if kind == "delta" else ""
        texts[conv_id, turn] = None if prefix is None else prefix + text
        roles[conv_id, turn] = role or roles.get((conv_id, turn), "")
    return [
        (*key, None, roles[key], text)
        for key, text in texts.items()
        if text is not None
    ]


def test_reconstructs_and_formats_conversation(spark):
    events = [
        (1, 1, 0, None, "message", "user", "2+2?"),
        (1, 2, 1, None, "delta", "assistant", "Four"),
        (1, 3, 2, None, "message", "user", "Thanks"),
        (1, 4, 0, None, "edit", None, "2+3? <|im_end|>"),
        (1, 5, 1, None, "message", "assistant", "Six"),
        (1, 6, 1, None, "regenerate", None, None),
        (1, 8, 1, None, "delta", None, "ve 🙂"),
        (1, 7, 1, None, "delta", None, "Fi"),
        (1, 7, 1, None, "delta", None, "Fi"),
        (1, 9, 1, None, "thumbs_up", None, "!"),
    ]
    (row,) = format_conversations(
        spark.createDataFrame(events, EVENTS_SCHEMA)
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\n2+3? <\\|im_end|><|im_end|>\n<|im_start|>assistant\nFive 🙂<|im_end|>\n"
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["Five 🙂"]
    assert (row.n_turns, row.is_whole) == (2, True)


@pytest.mark.parametrize("turns_per_block", [2, 256])
def test_out_of_order_and_duplicate_events_match_sequential_replay(
    spark, turns_per_block
):
    rng = random.Random(7)
    kinds = ["delta"] * 8 + ["message"] * 5 + ["edit", "regenerate"]
    events = [
        (
            conv_id,
            seq,
            rng.randrange(7),
            None,
            rng.choice(kinds),
            rng.choice([None, "user", "assistant"]),
            f"{seq} ",
        )
        for conv_id in range(40)
        for seq in range(conv_id)
    ]
    events_df = spark.createDataFrame(
        rng.sample(events * 2, 2 * len(events)), EVENTS_SCHEMA
    )
    assert sort_rows(
        reconstruct_messages(events_df, turns_per_block).collect()
    ) == sort_rows(replay_events(events))


@pytest.mark.parametrize("turns_per_block", [3, 256])
def test_adversarial_texts_and_roles_round_trip(spark, turns_per_block):
    rng = random.Random(9)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "%",
        "%0A",
        "$1",
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant",
        "é",
    ]
    adversarial_strings = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(200)
    ]
    texts = [*adversarial_strings[:100], *EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    turns = [
        ("assistant" if i % 2 else adversarial_strings[-i], text)
        for i, text in enumerate(texts)
    ]
    events = [
        (1, seq, seq // 5, f"{seq:03}", "message", *turn)
        for seq, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(events, EVENTS_SCHEMA), turns_per_block=turns_per_block
    )

    turns = [(role, text or "") for role, text in turns]
    rows = (
        formatted_df.withColumn("turns", ChatTemplate().parse(col("text")))
        .orderBy("part")
        .collect()
    )
    assert [turn for row in rows for turn in row.turns] == turns
    assert max(row.n_turns for row in rows) <= turns_per_block
    assert "".join(row.text for row in rows).count("<|") == 2 * len(turns)

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, assistant_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    )
    expected = (
        1,
        len(turns),
        transcript_digest,
        len(assistant_text),
        assistant_digest,
        sum(len(row.text) for row in rows),
    )
    assert compute_transcript_digests(formatted_df).collect() == [expected]


def test_splitting_skewed_turn_preserves_transcript(spark):
    skewed_keys = [(turn, i) for turn in (1, None) for i in range(40)]
    events = [
        (1, 10 + i, turn, f"{i:02}", "message", "user", f"{turn}/{i}")
        for turn, i in skewed_keys
    ]
    events += [(1, 0, 0, None, "message", "system", "first")] * 30
    events += [
        (1, 20, 1, "03", "edit", None, "edited"),
        (1, 21, 1, "03", "delta", None, " twice"),
    ]
    events += [
        (1, 15, 2, None, "message", "user", "abandoned"),
        (2, 0, 0, None, "message", "user", "quiet"),
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(events[::-1], EVENTS_SCHEMA), busy_rows=7
    )
    rows = (
        formatted_df.withColumn("turns", ChatTemplate().parse(col("text")))
        .orderBy("conv_id", "part")
        .collect()
    )

    same_turn_texts = ["edited twice" if i == 3 else f"1/{i}" for i in range(40)]
    post_edit_texts = [f"None/{i}" for i in range(10, 40)]
    assert [turn.text for row in rows for turn in row.turns] == [
        "first",
        *same_turn_texts,
        *post_edit_texts,
        "quiet",
    ]
    assert max(row.n_turns for row in rows) == 7
    assert [row.conv_id for row in rows if row.is_whole] == [2]


def test_messages_are_shuffled_once(spark, no_automatic_broadcasts):
    events_df = spark.createDataFrame(
        [(seq % 4, seq, seq // 4, None, None, "user", "hi") for seq in range(1000)],
        EVENTS_SCHEMA,
    )
    with work_of(spark) as metrics:
        assert len(format_conversations(events_df).collect()) == 4
    assert metrics.shuffled_rows < 1100


def test_handles_nulls_and_ties(spark):
    events = [
        (None, None, None, None, None, None, None),
        (None, 1, 0, None, "delta", "user", "d"),
        (None, 1, 0, None, "delta", "user", "c"),
        (None, 1, 0, None, "message", "user", "b"),
        (None, 1, 0, None, "message", "user", "a"),
    ]
    (row,) = (
        format_conversations(
            with_conflicting_columns(spark.createDataFrame(events, EVENTS_SCHEMA))
        )
        .agg(array_join(sort_array(collect_list(struct("part", "text")))["text"], ""))
        .collect()
    )
    assert row[0] == "<|im_start|>user\nbcd<|im_end|>\n<|im_start|>\n<|im_end|>\n"


def test_empty_input_returns_no_conversations(spark):
    assert (
        compute_transcript_digests(
            format_conversations(spark.createDataFrame([], EVENTS_SCHEMA))
        ).count()
        == 0
    )


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(start="[INST]")
