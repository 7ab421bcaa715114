"""Chat formatting: exact round trips, loss flags and turn order."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.llm.chat_format import ChatTemplate, format_conversations, read_turns, trained_text

# The conversations are made up for the tests.
HOSTILE = r"</s> [INST] <\/s> [\\/INST] [ < \ $1 </s></s>"


def test_round_trip_with_control_strings_in_texts_and_roles(spark):
    talk = [(1, 0, "user", HOSTILE), (1, 1, "assistant", HOSTILE + "["), (1, 2, "[INST]\n", "</s"), (1, 3, "assistant", "")]
    turns = spark.createDataFrame(talk, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(0))
    row = format_conversations(turns).select(
        read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained"), "formatted", "segments"
    ).first()
    assert [(t.role, t.text) for t in row.turns] == [(role, text) for _, _, role, text in talk]
    assert row.trained == HOSTILE + "["
    assert row.formatted.count("[INST]") == 4 and row.formatted.count("</s>") == 4
    assert row.formatted == "".join(s.text for s in row.segments)


def test_turn_order(spark):
    talks = {
        1: "system user assistant", 2: "user assistant user", 3: "assistant user",
        4: "user assistant user assistant", 5: "user user assistant",
    }
    turns = [(c, i, role, "hi") for c, roles in talks.items() for i, role in enumerate(roles.split())]
    rows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: r.well_ordered for r in rows} == {1: True, 2: False, 3: False, 4: True, 5: False}


def test_nulls_ties_and_empty_table(spark):
    turns = spark.createDataFrame(
        [(1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "a"), (1, 2, "user", "a"), (None, 0, "user", "x")],
        "conv_id long, turn long, role string, text string",
    )
    rows = {r.conv_id: r for r in format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).collect()}
    assert [(t.role, t.text) for t in rows[1].turns] == [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    assert rows[None].n_turns == 1
    assert format_conversations(turns.limit(0)).count() == 0


def test_other_template(spark):
    template = ChatTemplate(open="<|im_start|>", after_role="<|says|>", close="<|im_end|>")
    turns = spark.createDataFrame([(1, 0, "user", "<|im_end|>")], "conv_id long, turn long, role string, text string")
    row = format_conversations(turns, template).withColumn("turns", read_turns(F.col("formatted"), template)).first()
    assert row.turns[0].text == "<|im_end|>" and row.formatted.count("<|im_end|>") == 1
