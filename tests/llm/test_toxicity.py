import math
import random

import pyarrow as pa

from tillflow.llm import toxicity

PLAIN = [f"{a}{b}" for a in ("sun", "river", "field", "stone", "cloud") for b in ("ny", "side", "work", "path", "ing", "er")]
# Made-up abuse of two kinds; a toxic text holds words of one kind.
ABUSE = [("grolbin", "zwackler", "mufflig"), ("trumfel", "quastik")]


def _docs(spark, count, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words, bad = rng.choices(PLAIN, k=rng.randint(20, 200)), i % 5 == 0
        for _ in range(2 + len(words) // 25 if bad else 0):
            words[rng.randrange(len(words))] = rng.choice(ABUSE[i % 3 == 0])
        rows.append((i, " ".join(words), int(bad), 0.0))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, p_kind_1 double")


def test_held_out_accuracy_of_the_chain(spark):
    docs = _docs(spark, 800, 1)
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    held = _docs(spark, 400, 2)
    truth = {r.doc_id: r.toxic for r in held.collect()}
    got = toxicity.predict(held, model).collect()
    assert len(got) == 400 and sum(r.toxic == bool(truth[r.doc_id]) for r in got) >= 0.98 * 400
    for kind, name in zip(ABUSE, ("p_kind_1", "p_kind_2")):
        assert sum((r[name] > 0.5) == any(word in r.text for word in kind) for r in got) >= 0.97 * 400


def test_probabilities_equal_a_plain_computation(spark):
    docs = _docs(spark, 200, 4)
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    for row in toxicity.predict(docs, model).limit(20).collect():
        bins, earlier = toxicity._bins(pa.array([row.text]))[0], []
        for name, link in model.links.items():
            logit = sum(link.bins[b] for b in bins) / math.sqrt(len(bins)) + link.offset
            logit += sum(weight * p for weight, p in zip(link.earlier, earlier))
            earlier.append(1 / (1 + math.exp(-logit)))
            assert abs(row[f"p_{name}"] - earlier[-1]) < 1e-6
        assert row.toxic == (earlier[-1] >= model.threshold)


def test_repeated_rows_teach_once(spark):
    docs = _docs(spark, 200, 3)
    labels = docs.select("doc_id", "toxic")
    once, often = toxicity.fit(docs, labels), toxicity.fit(docs.union(docs), labels.union(labels))
    assert all((once.links[name].bins == often.links[name].bins).all() for name in once.links)


def test_odd_rows(spark):
    docs = _docs(spark, 200, 1)
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "12 ?!")], "doc_id long, text string")
    got = toxicity.predict(odd, model).collect()
    assert len(got) == 4 and not any(r.toxic or r.p_toxic for r in got)
    assert toxicity.fit(docs, docs.where("toxic = 0").select("doc_id", "toxic")) is None
    assert toxicity.predict(docs.where("false"), None).count() == 0
