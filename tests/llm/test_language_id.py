import numpy as np

from lineworks.llm.language_id import LanguageFilter, identify_languages, learn_languages
from lineworks.llm.queries import language_predictions

# Texts made up for the test.
LABELLED = [
    ("The weather was fine and the children went to the river with their dog.", "en"),
    ("This is the house that they built with the money of their father.", "en"),
    ("Das Wetter war schön und die Kinder gingen mit dem Hund zum Fluss.", "de"),
    ("Dies ist das Haus, das sie mit dem Geld ihres Vaters gebaut haben.", "de"),
    (None, "en"),
    ("never seen", None),
]


def test_odd_texts(spark):
    model = learn_languages(spark.createDataFrame(LABELLED, "text string, lang string"))
    texts = [None, "", " 12 ¿—? 🙂", "the children and the river", "DIE KINDER GINGEN ZUM FLUSS", "ж", "the dog " * 300_000, "x"]
    rows = [(k, t, 0.5) for k, t in enumerate(texts)]
    got = {r.id: r for r in identify_languages(spark.createDataFrame(rows, "id long, text string, score double"), model).collect()}
    assert [got[k].lang_pred for k in range(5)] == ["und", "und", "und", "en", "de"]
    assert got[5].lang_pred in ("en", "de")
    assert got[5].score == 0
    assert got[6].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_symbols_have_no_language(spark):
    """The filter is so full that most texts meet it by chance."""
    rng = np.random.default_rng(4)
    model = LanguageFilter.build({k: rng.integers(1 << 32, size=20_000, dtype=np.uint32) for k in ("de", "en")}, "en")
    texts = ["".join(chr(c) for c in rng.integers(0x1F600, 0x1F640, 20)) for _ in range(100)]
    got = identify_languages(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert {(r.lang_pred, r.score) for r in got} == {("und", 0.0)}


def test_without_labels_or_rows(spark):
    model = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(spark.createDataFrame([], "text string"), model).collect() == []
    assert identify_languages(spark.createDataFrame([("abc",)], "text string"), model).first().lang_pred == "und"


def test_filter_names_all_holders_and_corrects_chance():
    rng = np.random.default_rng(3)
    grams = {f"l{k:02}": rng.integers(1 << 32, size=4000, dtype=np.uint32) for k in range(70)}
    model = LanguageFilter.build(grams, "l00")
    mixed = np.concatenate([grams["l01"][:1000], grams["l69"][:3000]])
    shares = model.shares(np.array([0, 1000, 4000, 4000]), mixed)
    assert shares[0, 1] == 1
    assert shares[1, 69] == 1
    others = np.delete(shares[1], 69)
    assert others.mean() < 0.005
    assert (shares[2] == 0).all()


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in language_predictions(spark, folder).collect() if r.held_out and lang[r.doc_id]]
    assert len(rows) > 150
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in rows]) > 0.97
