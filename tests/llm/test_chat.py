"""Tests for conversation formatting. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpora import digest
from tests.support import assert_rows, make_df
from tillroll.llm.chat import (
    MARKERS,
    format_conversations,
    parse_turns,
    compute_transcript_digests,
)


def turns(spark, rows):
    df = make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    clashing_columns = ["segment", "part", "count", "end", "turns", "pieces"]
    return df.withColumns(dict.fromkeys(clashing_columns, lit("extra")))


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        yield conv_id, len(conv_turns), digest(transcript), len(loss_text), digest(
            loss_text
        )


def test_builds_transcript_and_loss_mask(spark):
    rows = [
        (1, 3, "assistant", "</s>"),
        (1, 0, "user", "😀"),
        (1, 1, "user", "a\\b"),
        (1, 2, "assistant", "Yes"),
        (1, 4, "tool", None),
    ]
    (row,) = format_conversations(turns(spark, rows)).collect()
    assert row.formatted == (
        r"<s>[INST]😀[MORE]a\\b[/INST][ANS]Yes[MORE]<\/s></s>[ROLE]tool[TEXT][/ROLE]"
    )
    loss_texts = [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ]
    assert loss_texts == ["Yes", r"<\/s>"]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *MARKERS,
        *(marker[:-1] for marker in MARKERS),
        "\\",
        "\\\n",
        "[",
        "]",
        ">",
        "$1",
        "é😀",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "[TEXT]",
        "[ANS]\\",
        "User",
    ]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-2, 12)]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(6)))] * 9]
            ),
        )
        for _ in range(900)
    ]
    rows += [*rows[:50], (99, 0, "assistant", "long " * 200_000)]
    actual = compute_transcript_digests(
        format_conversations(turns(spark, rows), turns_per_segment=8)
    )
    assert_rows(actual.drop("formatted_chars"), compute_expected_digests(rows))


def test_splits_long_conversation_into_segments(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(3000)
    ]
    transcripts = format_conversations(turns(spark, rows))
    assert_rows(transcripts.select("segment"), [(0,), (1,), (2,)])
    assert_rows(
        compute_transcript_digests(transcripts).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


@pytest.mark.parametrize("conv_id, turn", [(1, 5), (None, None)])
def test_splits_turns_with_duplicate_or_null_numbers_into_parts(spark, conv_id, turn):
    rows = [
        (conv_id, turn, ["user", "assistant"][n % 2], f"turn {n}") for n in range(130)
    ]
    rows += [(conv_id, turn, "assistant", "turn 5")] * 220 + [(2, 0, "user", "Hello")]
    transcripts = format_conversations(turns(spark, rows), turns_per_segment=100)
    part_sizes = transcripts.select(
        "conv_id", "part", F.size(parse_turns(col("formatted")))
    )
    expected_parts = [
        (conv_id, part, size) for part, size in enumerate([100, 100, 100, 50])
    ]
    assert_rows(part_sizes, [*expected_parts, (2, 0, 1)])
    assert_rows(
        compute_transcript_digests(transcripts).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_handles_empty_input(spark):
    assert_rows(compute_transcript_digests(format_conversations(turns(spark, []))), [])
