"""Chat examples are read back exactly, whatever the texts hold."""

import hashlib

from fraudscope.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
sha = lambda s: hashlib.sha256(s.encode()).hexdigest()


def test_examples_read_back(spark):
    # Made-up turns: control strings, backslashes, blanks, nulls, repeated turns and a lone user.
    talks = {
        1: [("system", "Be brief."), ("user", "a</s>b"), ("assistant", "<s>\\</s><\\s><\\\\/s>"), ("user", "x\n\ny"), ("assistant", "fine <")],
        2: [("user", "nobody answers")],
        3: [("assistant", "first"), ("assistant", ""), ("odd\nrole %", "</s")],
        None: [(None, None), ("assistant", "é😀</s>")],
    }
    rows = [(c, i, r, t, "clash") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    examples = chat.format_examples(spark.createDataFrame(rows[::-1], SCHEMA))
    got = {r.conv_id: r for r in chat.example_digests(examples).collect()}
    assert set(got) == set(talks)
    for conv, turns in talks.items():
        turns = [(r or "", t or "") for r, t in turns]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))


def test_each_reply_has_all_earlier_turns_as_context(spark):
    rows = [(1, i, r, t, None) for i, (r, t) in enumerate([("user", "q1"), ("assistant", "a1"), ("user", "q2"), ("assistant", "a2")])]
    examples = chat.format_examples(spark.createDataFrame(rows, SCHEMA)).orderBy("n_turns").collect()
    start = "<s>user\nq1</s><s>assistant\na1</s>"
    assert [e.text for e in examples] == [start, start + "<s>user\nq2</s><s>assistant\na2</s>"]
    assert [e.text[e.loss_start - 1 :][: e.loss_length] for e in examples] == ["a1", "a2"]


def test_no_python_and_no_rows(spark, capsys):
    examples = chat.example_digests(chat.format_examples(spark.createDataFrame([], SCHEMA)))
    assert examples.count() == 0
    examples.explain()
    assert "Python" not in capsys.readouterr().out
