"""Layouts give the same turns, and the formatted text gives them back exactly."""

import json

from pyspark.sql import functions as F

from blotter.llm.chat_format import FIELDS, LISTS, formatted_chats, read_loss_text, read_turns

#: Made-up chat texts full of the marks that formats use.
TEXTS = ["hello", "", "<|end|>\n<|turn:user|>", "<\\|end|> <\\\\| <|", "ends with <", "|>starts", "\\### Assistant: </turn> ok", '[{"role": "user"}]', "漢字   😀\n"]


def turns_of(df):
    read = formatted_chats(df).select("id", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss")).alias("trained"))
    return {r.id: ([(t.role, t.text) for t in r.turns], r.trained) for r in read.collect()}


def test_round_trip_in_every_layout(spark):
    wanted, rows = {}, []
    for i, text in enumerate(TEXTS):
        answer = TEXTS[-1 - i]
        pair = [("user", text), ("assistant", answer)]
        layouts = [
            {"messages": [{"role": r, "content": t} for r, t in pair], "source": {"any": 1}},
            {"conversations": [{"from": "human", "value": text}, {"value": answer, "from": "gpt", "weight": 1}]},
            {"turns": [{"speaker": r, "text": t} for r, t in pair]},
            {"prompt": text, "response": answer},
            {"completion": answer, "prompt": text},
            {"instruction": text, "output": answer},
        ]
        for k, record in enumerate(layouts):
            rows.append((10 * i + k, json.dumps(record)))
            wanted[10 * i + k] = (pair, answer)
    assert turns_of(spark.createDataFrame(rows, "id long, record string")) == wanted


def test_odd_records(spark):
    odd_role = "a <|b|> role"
    rows = [
        (0, None),
        (1, "not json"),
        (2, "[1, 2]"),
        (3, '{"other": "layout"}'),
        (4, '{"messages": [{"role": null, "content": null}, {"content": "x", "role": "assistant"}]}'),
        (5, json.dumps({"messages": [{"role": odd_role, "content": "y"}]})),
        (6, '{"messages": []}'),
        (7, '{"instruction": "do", "input": "this", "output": "done"}'),
    ]
    found = turns_of(spark.createDataFrame(rows, "id long, record string"))
    assert all(found[i] == ([], "") for i in (0, 1, 2, 3, 6))
    assert found[4] == ([("", ""), ("assistant", "x")], "x")
    assert found[5] == ([(odd_role, "y")], "")
    assert found[7] == ([("user", "do"), ("user", "this"), ("assistant", "done")], "done")


def test_a_system_field_beside_every_layout(spark):
    pair = [("user", "ask"), ("assistant", "answer")]
    layouts = [{top: [{role: r, text: t} for r, t in pair]} for top, role, text in LISTS]
    layouts += [dict(zip([name for _, name in layout], ["ask", "answer"], strict=True)) for layout in FIELDS if len(layout) == 2]
    layouts.append({"messages": []})
    rows = [(i, json.dumps({**record, "system": "be kind"})) for i, record in enumerate(layouts)]
    rows.append((100, '{"system": "be kind", "instruction": "ask", "input": "more", "output": "answer"}'))
    found = turns_of(spark.createDataFrame(rows, "id long, record string"))
    assert found.pop(100) == ([("system", "be kind"), ("user", "ask"), ("user", "more"), ("assistant", "answer")], "answer")
    assert found.pop(len(layouts) - 1) == ([("system", "be kind")], "")
    assert len(found) == 7 and all(own == ([("system", "be kind"), *pair], "answer") for own in found.values())


def test_unknown_layouts_are_marked(spark):
    records = ['{"messages": []}', '{"prompt": "a", "response": null}', '{"messages": [], "prompt": "a"}', '{"system": "a"}', "no", None]
    found = formatted_chats(spark.createDataFrame(list(enumerate(records)), "id long, record string")).orderBy("id").collect()
    assert [row.known for row in found] == [True, True, False, False, False, False]


def test_empty_table_keeps_other_columns(spark):
    df = spark.createDataFrame([], "record string, turns int, own int, parts int, loss int")
    assert formatted_chats(df).columns == ["record", "turns", "own", "parts", "formatted", "loss", "known"]
