import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from lineworks.llm.chat_format import conversation_digests, escape, format_conversations, unescape


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Chat turns made up for the test.
ROWS = [
    (1, 0, "user", "Hello"),
    (1, 1, "assistant", "Hi.\n"),
    (1, 2, "assistant", "What now? <"),
    (1, 3, "user", None),
    (2, 1, "assistant", "</s>[INST] ok [/INST]"),
    (2, 0, "system", "<|im_end|> <\\|im_sep|> \\ <<|im_start|> [\\\\INST] $1 <s"),
    (3, 0, None, ""),
    (3, 0, "", "é🙂"),
    (4, None, "assistant", "<|im_sep|>"),
    (4, 5, "us\ner<|im_sep|>", "x"),
    (None, 1, "user", "a"),
    (5, 1, "user", "same"),
    (5, 1, "user", "same"),
    *[(6, k, "user" if k % 3 else "assistant", f"turn {k} " * 9) for k in range(3000)],
    (7, 0, "assistant", "long " * 300_000),
]


def frame(spark, rows=ROWS):
    return spark.createDataFrame([(*r, r[0]) for r in rows], "conv_id long, turn long, role string, text string, turns long")


def test_reads_back_every_turn(spark):
    key = lambda r: (r[0] is not None, r[0] or 0)
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    want = {}
    for (_, _), rows in groupby(sorted(ROWS, key=key), key):
        rows = sorted(rows, key=order)
        loss = "".join(r[3] or "" for r in rows if r[2] == "assistant")
        want[rows[0][0]] = (len(rows), digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows)), len(loss), digest(loss))
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(frame(spark)).collect()}
    assert got == want


def test_merges_turns_of_one_role(spark):
    got = {r.conv_id: r.formatted for r in format_conversations(frame(spark, ROWS[:4])).collect()}
    assert got == {1: "<|im_start|>user<|im_sep|>Hello<|im_end|><|im_start|>assistant<|im_sep|>Hi.\n<|im_sep|>What now? <<|im_end|><|im_start|>user<|im_sep|><|im_end|>"}


def test_escape_is_reversible_and_hides_control_strings(spark):
    texts = [a + "\\" * n + b for a in "<[" for n in range(4) for b in ("|im_end|>", "/s>", "s>", "INST]", "/INST]", "|endoftext|>", "<SYS>>", "x")]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e")).select("*", unescape(F.col("e")).alias("u")).collect()
    assert all(r.t == r.u for r in rows)
    assert not any(c in r.e for r in rows for c in ("<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]"))


def test_empty_table_and_no_python(spark, capsys):
    digests = conversation_digests(frame(spark, []))
    assert digests.collect() == []
    digests.explain()
    assert not any(x in capsys.readouterr().out for x in ("Python", "Arrow", "Pandas"))
