"""Renderings read back into the dialogue they came from; all turns are made up."""

import re

from tariffa.llm import chat_views

TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "ann", "Hi <|im_end|> <\\ there"), (1, 2, "bob", "Hello"), (1, 3, "cleo", None),
    (1, 4, "ann", "Bye"), (1, 4, "ann", "Bye"), (2, 0, "system", "Alone"), (None, 0, "ann", "stray"), (None, 0, "bob", "stray"),
    (3, 0, None, "who?"),
]


def read_back(view):
    turns = re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", view.text, re.S)
    return [(head, re.sub(r"<\\(.)", r"<\1", body)) for head, body in turns]


def test_every_speaker_is_the_assistant_once(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").repartition(3)
    views = chat_views.perspectives(turns).collect()
    assert sorted((v.conv_id or 0, v.participant or "") for v in views) == [
        (0, "ann"), (0, "bob"), (1, "ann"), (1, "bob"), (1, "cleo"), (2, ""), (3, "unknown")]
    for view in (v for v in views if v.conv_id == 1):
        expected = [("system" if who == "system" else "assistant" if who == view.participant else f"user name={who}", text or "")
                    for conv, _, who, text in TURNS if conv == 1]
        assert read_back(view) == expected
    for view in views:
        assert sum(run.length for run in view.mask) == len(view.text)
        at, trained = 0, []
        for run in view.mask:
            if run.trained:
                trained.append(view.text[at:at + run.length])
            at += run.length
        assert trained == re.findall(r"<\|im_start\|>assistant\n(.*?<\|im_end\|>\n)", view.text, re.S)


def test_plan_stays_out_of_python(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    plan = chat_views.perspectives(turns)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table_and_extra_columns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    assert chat_views.perspectives(turns.limit(0)).collect() == []
    # Extra columns that bear the names of results and steps.
    extra = turns.selectExpr("*", "'x' AS participant", "'x' AS speaker", "'x' AS stray", "'x' AS turns", "'x' AS mask", "'x' AS parts")
    assert sorted(map(str, chat_views.perspectives(extra).collect())) == sorted(map(str, chat_views.perspectives(turns).collect()))
