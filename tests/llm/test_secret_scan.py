import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tillflow.llm import secret_scan

# All credentials here are made up for the tests.
KEY = "AKIA" + "Z7Q2" * 4


def _invented_docs(spark, count=600, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        digest = hashlib.sha1(f"{seed}-{i}".encode()).hexdigest()
        plain = f"flight-{rng.randint(10, 99)}-to-the-coast at {rng.randint(1, 9)}.{rng.randint(10, 99)}.2020-{rng.randint(1, 12)}"
        rows.append((i, f'words {plain} more words token = "{digest}" end' if i % 2 else f"words {plain} and calm talk"))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_known_forms():
    text = f"é API_Key: 'abcdefghijkl' token=short {KEY} AKIA123 0123456789abcdef password = x.y.z_0123456789abcdef"
    got = [(kind, text[start:end]) for start, end, kind in secret_scan.find_known(text)]
    assert got == [
        ("assign", "API_Key: 'abcdefghijkl"), ("access", KEY), ("hex", "0123456789abcdef"),
        ("assign", "password = x.y.z_0123456789abcdef"), ("hex", "0123456789abcdef"),
    ]


def test_network_finds_held_out_secrets_and_leaves_plain_tokens(spark):
    network = secret_scan.fit(_invented_docs(spark))
    held = _invented_docs(spark, 300, seed=2).select("text").collect()
    pairs = [(t.text, s) for t in held for s in secret_scan.find_candidates(t.text)]
    labels = np.array([any(s < e2 and s2 < e for s2, e2, _ in secret_scan.find_known(t)) for t, (s, e) in pairs])
    flagged = network.score(np.array([secret_scan.encode(t, *s) for t, s in pairs])) >= network.threshold
    assert flagged[labels].mean() >= 0.98 and flagged[~labels].mean() <= 0.02


def test_secrets_without_digits_and_late_in_a_path(spark):
    rng = random.Random(4)
    key = lambda: "".join(rng.choice("QWXZKJVqwxzkjv") for _ in range(24))
    plain = ["internationally", "well-documented", "//chat.invented.example/services/general/meetings", "responsibilities", "and/or/otherwise"]
    rows = [(i, f'some {plain[i % 5]} words token = "{key()}" end' if i % 2 else f"some {plain[i % 5]} and calm talk") for i in range(600)]
    network = secret_scan.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    path = "//chat.invented.example/services/general/meetings/"
    texts = [f"see {key()} there", f"see {path}{key()} there", f"see {path}{key()}/{path} there", f"see {path} there", "see internationally there"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in secret_scan.scan(docs, network).collect()}
    assert found == {i: [text.split()[1]] if i < 3 else [] for i, text in enumerate(texts)}


def test_rare_hosts_and_addresses_are_no_secrets(spark):
    rng = random.Random(6)
    place = lambda i: f"{i % 200 + 10}.{rng.randint(100, 255)}.{rng.randint(100, 255)}.{rng.randint(10, 99)}" if i % 2 else f"mail{i}.invented.example"
    word = lambda: "".join(rng.choice(["on", "the", "ti", "ra", "men", "lo", "su"]) for _ in range(8))
    digest = lambda i: hashlib.sha1(f"rare-{i}".encode()).hexdigest()
    rows = [(i, f'{word()} {word()} {word()} {place(i) if i % 40 < 2 else "none"} ' + (f'token = "{digest(i)}"' if i % 4 == 0 else "")) for i in range(2000)]
    network = secret_scan.fit(spark.createDataFrame(rows, "doc_id long, text string"), sample=1000)
    score = lambda tokens: network.score(np.array([secret_scan.encode(f"see {t} there", 4, 4 + len(t)) for t in tokens])) >= network.threshold
    assert score([place(i) for i in range(5000, 5200)]).mean() <= 0.01
    assert score([digest(i)[:30] for i in range(5000, 5200)]).mean() >= 0.98


def test_odd_rows_and_redaction(spark):
    rows = [(1, None, 5), (2, "", 5), (None, f"my {KEY}, ok", None), (4, f"my {KEY}, ok", 6), (4, f"my {KEY}, ok", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in secret_scan.scan(docs).collect()]
    span = [("access", 3, 3 + len(KEY))]
    assert sorted(got, key=str) == sorted([(1, []), (2, []), (None, span), (4, span), (4, span)], key=str)
    clean = secret_scan.redact(docs)
    assert clean.columns == docs.columns
    assert sorted(r.text or "" for r in clean.collect()) == ["", "", *["my [secret], ok"] * 3]
    assert secret_scan.scan(docs.where(F.lit(False))).count() == 0


def test_threshold_counts_every_finding(spark):
    # Made-up logits: of 100,000 secrets 2 % lie low, all in rows that come last.
    judged = spark.range(200_000).selectExpr("int(id % 2) AS label", "CASE WHEN id % 2 = 0 THEN -5D WHEN id < 196000 THEN 5D ELSE 1D END AS logit")
    network = secret_scan.Network.start(1)
    network.calibrate(judged, 0.99)
    assert np.isclose(network.threshold, network._calibrated(-2.0))
