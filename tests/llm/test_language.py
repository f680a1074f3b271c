import random

from tillflow.llm import language

# Invented languages: words are drawn from syllables of their own, a few are shared.
SYLLABLES = {"aa": "ka lo mi tu re sa", "bb": "scht ung ein pf ber mi", "cc": "ción ña lla rro que sa"}


def _docs(spark, count, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(rng.randint(3, 60))]
        rows.append((i, " ".join(words), lang, 0.5))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_held_out_accuracy(spark):
    model = language.fit(_docs(spark, 400, 1))
    got = language.predict(_docs(spark, 400, 2), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_kernel_equals_shared_ngrams():
    import pyarrow as pa

    texts = ["abcab", "bca", ""]
    features = language.normalise(language.presence(pa.array(texts)))
    grams = [[{t.encode()[i : i + n] for i in range(len(t) - n + 1)} for n in language.LENGTHS] for t in texts]
    for i in range(3):
        for j in range(3):
            want = sum(len(a & b) / max(1, len(a) * len(b)) ** 0.5 for a, b in zip(grams[i], grams[j])) / 4
            assert abs(float(features[i] @ features[j]) - want) < 1e-5


def test_copies_of_a_text_teach_once(spark):
    docs = _docs(spark, 60, 4)
    once, often = language.fit(docs), language.fit(docs.union(docs).union(docs))
    assert (once.weights == often.weights).all()


def test_odd_rows(spark):
    docs = _docs(spark, 100, 3)
    model = language.fit(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 .. 😀 ² ½ ①"), (None, "ka lo mi"), (4, "ka lo mi"), (4, "ka lo mi")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.lang_pred) for r in language.predict(odd, model).collect())
    assert got == [("1", "und"), ("2", "und"), ("3", "und"), ("4", "aa"), ("4", "aa"), ("None", "aa")]
    assert language.fit(docs.where("false")) is None
    assert {r.lang_pred for r in language.predict(odd, None).collect()} == {"und"}


def test_many_short_and_one_long_text(spark):
    model = language.fit(_docs(spark, 100, 3))
    texts = [(i, "ka lo mi") for i in range(5000)] + [(-1, "scht ung ein " * 200_000)]
    got = language.predict(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), model)
    assert {(r.lang_pred, r["count"]) for r in got.groupBy("lang_pred").count().collect()} == {("aa", 5000), ("bb", 1)}
