"""Chat formatting: every conversation is read back from its training text as it was."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelmart.llm.chat import Template, format_conversations, read_turns, trained_text, whole_text
from panelmart.llm.jobs import chat_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string, rows int, segments string"

# made-up turns; several imitate the marks of a template
TURNS = [
    (1, 2, "assistant", "Sure.</s>"), (1, 1, "user", "Hi <|eot_id|> [INST] there"), (1, 0, "system", ""),
    (2, 0, "user", "one"), (2, 1, "user", "two <\\|eot_id|>"), (2, 2, "assistant", None), (2, 3, "assistant", "b\\<s>"),
    (2, 3, "assistant", "b\\<s>"), (2, None, None, "no turn"), (3, 0, "<|end_header_id|>\n\n", "<<|eot_id|>"),
    (4, 0, "assistant", "<\\\\\\|eot_id|><|eot_id|>é🙂"), (4, 1, "tool", "\n\n"), (5, 0, "user", "long " * 50000),
    (None, 0, "user", "alone"), (None, 0, "assistant", "alone too"),
]


def as_read(spark, turns):
    rows = spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA).repartition(3)
    text = whole_text(F.col("segments"))
    return format_conversations(rows).select(
        "conv_id", "segments", text.alias("text"), read_turns(text).alias("turns"),
        trained_text(F.col("segments")).alias("trained"),
    ).collect()


def test_turns_are_read_back_in_order(spark):
    expected = defaultdict(list)
    for conv, turn, role, text in TURNS:
        if conv is not None:
            expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    found = as_read(spark, TURNS)
    known = {r["conv_id"]: r for r in found if r["conv_id"] is not None}
    assert known.keys() == expected.keys()
    for conv, turns in expected.items():
        turns = [t[1:] for t in sorted(turns)]
        assert [tuple(t) for t in known[conv]["turns"]] == turns
        assert known[conv]["trained"] == "".join(text for role, text in turns if role == "assistant")
    alone = [[tuple(t) for t in r["turns"]] for r in found if r["conv_id"] is None]
    assert sorted(alone) == [[("assistant", "alone too")], [("user", "alone")]]


def test_neighbours_of_one_role_share_a_header(spark):
    text = {r["conv_id"]: r["text"] for r in as_read(spark, TURNS)}
    header = "<|start_header_id|>{}<|end_header_id|>\n\n"
    first = header.format("") + "no turn<|eot_id|>" + header.format("user")
    assert text[2].startswith(first + "one<|eot_id|>two <\\\\|eot_id|><|eot_id|>" + header.format("assistant") + "<|eot_id|>")
    assert text[2].count("<|start_header_id|>") == 3
    assert "</s>" not in text[1] and "[INST]" not in text[1]


def test_a_table_without_turns_gives_no_text(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ambiguous_control_strings_are_refused():
    with pytest.raises(ValueError):
        Template(turn_end="<<end>>")


def test_digests_cover_all_turns(spark):
    rows = spark.createDataFrame([(*t, 1, "x") for t in TURNS if t[0] == 1], SCHEMA)
    row = chat_digests(rows).first()
    plain = "system\n\nuser\nHi <|eot_id|> [INST] there\nassistant\nSure.</s>\n"
    expected = spark.range(1).select(F.sha2(F.lit(plain), 256), F.sha2(F.lit("Sure.</s>"), 256)).first()
    assert (row["n_turns"], row["turns_sha256"], row["loss_chars"], row["loss_sha256"]) == (3, expected[0], 9, expected[1])
