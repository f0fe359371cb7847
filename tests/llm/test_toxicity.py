"""Texts and insults here are made up for the test."""

import random

from lineworks.llm.queries import toxicity_scores
from lineworks.llm.toxicity import Dictionaries, learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, toxic int"


def made_up_texts(count: int, seed: int) -> list[tuple]:
    """Random prose; every fourth text has some insults in it."""
    pick = random.Random(seed)
    syllables = ["ra", "ton", "mel", "is", "ka", "vor", "lin", "de", "su", "pe", "gar", "no"]
    rows = []
    for k in range(count):
        words = ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(pick.randint(30, 200))]
        if k % 4 == 0:
            for _ in range(4):
                words.insert(pick.randrange(len(words)), pick.choice(["Blockhead!", "nitwit", "numskull,", "dimwitted"]))
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    return rows


def test_insults_are_learnt_from_whole_texts(spark):
    texts = spark.createDataFrame(made_up_texts(800, 1), SCHEMA).repartition(4)
    model = learn_toxicity(texts.drop("toxic"), texts.drop("text"))
    assert {w for w in ("bloc", "nitw", "nums", "dimw") if w.encode() in model.dictionaries.toxic} == {"bloc", "nitw", "nums", "dimw"}
    fresh = score_toxicity(spark.createDataFrame(made_up_texts(400, 2), SCHEMA), model).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in fresh) >= 390


def test_only_typical_words_change_a_window():
    both = Dictionaries(b"some shared text " + b" dimwitted numskull ", b"some shared text " + bytes(21))
    assert both.savings("some shared text")[1] == 0
    assert both.savings("what a dimwitted numskull he is")[1] > 0


def test_odd_rows_and_missing_classes(spark):
    odd = spark.createDataFrame([(1, None, 1), (2, "", 0), (None, "x" * 100000, None), (4, "a b", 7)], SCHEMA).withColumnRenamed("toxic", "score")
    for rows, score in ([], 0.0), ([(1, "all", 0), (2, "fine", 0)], 0.0), ([(1, "one", 1), (2, "two", 0), (3, None, 1), (4, "six", 6)], 0.5):
        texts = spark.createDataFrame(rows, SCHEMA)
        model = learn_toxicity(texts, texts)
        assert [r.score for r in score_toxicity(odd, model).collect()] == [score] * 4
    texts = spark.createDataFrame(made_up_texts(200, 3), SCHEMA)
    model = learn_toxicity(texts, texts.union(texts))
    got = [r.score for r in score_toxicity(odd, model).collect()]
    assert len(got) == 4 and got[0] == got[1] and all(0 <= s <= 1 for s in got)
    assert score_toxicity(odd.limit(0), model).collect() == []


def test_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic")
    held_out = toxicity_scores(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    toxic = [r.score for r in held_out if r.toxic]
    ordinary = [r.score for r in held_out if not r.toxic]
    ahead = sum((t > o) + (t == o) / 2 for t in toxic for o in ordinary) / len(toxic) / len(ordinary)
    assert ahead >= 0.9
    assert sum(s >= 0.5 for s in ordinary) / len(ordinary) <= 0.02
