"""Chat formatting: exact round trips and mixed layouts. All chat texts are made up for these tests."""

import hashlib
import json

from pyspark.sql import functions as F

from tarmac.llm.chat_format import (
    canonical_turns,
    chat_digests,
    format_turns,
    formatted_chats,
    read_turns,
    record_schema,
)

HARD = ["", None, "</s>[INST] ok [/INST]", "<|turn|>user<|text|>", "<\\|end|>", "<\\\\|", "<<SYS>>a<</SYS>> [\\INST] $1 \\", "é\n<|end|><|", "<s><s> <" * 3000]


def test_round_trip_and_digests(spark):
    rows = [(c, t, ["user", "assistant", None, "sy<|text|>s"][(c + t) % 4], HARD[(c * 3 + t) % len(HARD)], "x") for c in range(12) for t in range(c)]
    df = spark.createDataFrame(rows[::-1] + [(None, 1, "assistant", "a", "x"), (None, 2, "user", "b", "x")], "conv_id long, turn int, role string, text string, turns string")
    assert formatted_chats(df).where("formatted rlike '</s>|\\\\[INST\\\\]'").count() == 0
    got = {r.conv_id: r for r in chat_digests(df).where("conv_id is not null").collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c in range(1, 12):
        own = [((r or ""), (x or "")) for k, _, r, x, _ in rows if k == c]
        loss = "".join(x for r, x in own if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (c, sha("".join(f"{r}\n{x}\n" for r, x in own)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), sha(loss))
    assert chat_digests(df).where("conv_id is null").count() == 2
    assert chat_digests(df.limit(0)).count() == 0


def test_mixed_layouts_become_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "id": 3},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "completion": "a"},
        {"prompt": "q", "response": "a", "score": 1.5},
        {"instruction": "q", "output": "a"},
        {"question": "q", "answer": "a"},
    ]
    df = spark.createDataFrame([(json.dumps(r),) for r in records], "line string").select(F.from_json("line", record_schema()).alias("r")).select("r.*")
    turns = df.select(canonical_turns(df).alias("turns"))
    assert [[tuple(t) for t in r.turns] for r in turns.collect()] == [[("user", "q"), ("assistant", "a")]] * len(records)
    again = format_turns(turns).select(read_turns(F.col("formatted")).alias("again"), "turns")
    assert again.where("again <> turns").count() == 0


def test_extra_fields_and_unknown_layouts(spark):
    line = [json.dumps({"system": "s", "instruction": "i", "input": "n", "output": "o"}), json.dumps({"title": "x"})]
    df = spark.createDataFrame([(x,) for x in line], "line string").select(F.from_json("line", record_schema()).alias("r")).select("r.*")
    first, second = df.select(canonical_turns(df).alias("turns")).collect()
    assert [tuple(t) for t in first.turns] == [("system", "s"), ("user", "i"), ("user", "n"), ("assistant", "o")]
    assert second.turns is None
