"""Language identification: held-out accuracy on made-up languages, and odd rows."""

import random

from pyspark.sql import functions as F

from fundlens.llm.language import gram_buckets, identify_languages, split_texts, train_language_model
from tests.llm.rows import documents

SYLLABLES = {"aa": "ka lo mi ten sur", "bb": "sch ung ver ein ach", "cc": "éau oux ien tre ça"}


def test_languages_that_training_never_saw_by_text(spark):
    rng = random.Random(5)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(300)]
    texts = [" ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(rng.choice([4, 60, 900])))
             for lang in langs]
    odd = [None, "", " \n 12 ***", texts[0].upper() + "!!"]
    docs = documents(spark, texts + odd, langs=[*langs, None, "aa", "bb", langs[0]], extra="score")
    model = train_language_model(docs.where("doc_id % 4 <> 2").select(F.col("doc_id").alias("key"), "text", "lang"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == langs[i] for i in range(2, 300, 4))
    assert [(found[300 + i].lang_pred, found[300 + i].score) for i in range(3)] == [("und", 0.0)] * 3
    assert found[303].lang_pred == langs[0] and all(0 <= r.score <= 1 for r in found.values())


def test_long_texts_are_read_in_parts_and_rare_languages_learned(spark):
    rng = random.Random(6)

    def text(lang: str, words: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(words))

    langs = ["aa"] * 400 + ["cc"] * 12
    docs = documents(spark, [text(lang, 30) for lang in langs], langs=langs)
    model = train_language_model(docs.select(F.col("doc_id").alias("key"), "text", "lang"), max_documents=60)
    assert model.predict([text("cc", 40), text("aa", 40)])[0] == ["cc", "aa"]
    long = [text("aa", 60_000) + text("cc", 200), None, "x" * 700_000, text("cc", 5)]
    parts = [(n, p) for numbers, run in split_texts(long) for n, p in zip(numbers, run)]
    assert ["".join(p or "" for n, p in parts if n == i) for i in range(4)] == [t or "" for t in long]
    assert max(len(p or "") for _, p in parts) <= 250_000
    label, score = model.predict(long)
    assert (label[0], label[1], label[3]) == ("aa", "und", "cc")
    whole, _ = gram_buckets(long[:1])
    halves = sum(len(gram_buckets(run)[0]) for _, run in split_texts(long[:1]))
    assert abs(len(whole) - halves) < 20


def test_nothing_to_learn_from(spark):
    empty = documents(spark, [])
    model = train_language_model(empty.select(F.col("doc_id").alias("key"), "text", "lang"))
    assert identify_languages(empty, model).count() == 0
    assert identify_languages(documents(spark, ["abc"]), model).first()["lang_pred"] == "und"
