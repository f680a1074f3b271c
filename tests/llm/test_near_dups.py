import random

import pyarrow as pa

from tillflow.llm import graph, near_dups

WORDS = [f"{a}{b}" for a in "bcdfghklmn" for b in ("an", "el", "or", "ut", "im", "oss", "ar")]


def _changed(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS) + "x"
    return words


def test_components_equal_a_search(spark):
    rng = random.Random(1)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(60)] + [(7, 7)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[max(find(a), find(b))] = min(find(a), find(b))
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert got == {x: find(x) for x in linked}
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_similarity_is_the_ordered_overlap():
    one = " ".join(WORDS)
    swapped = " ".join(WORDS[35:] + WORDS[:35])
    labels, bounds = near_dups.shingles(pa.array([one, one, swapped, "a b", "b a", None]))
    text = [labels[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    assert near_dups.similarity(text[0], text[1], 0.8) == 1
    assert near_dups.similarity(text[0], text[2], 0.1) < 0.5  # the same shingles in another order
    assert len(text[3]) == len(text[4]) == 1 and text[3][0] != text[4][0] and not len(text[5])


def _groups(texts):
    """First text of each text's group, from all pairs."""
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((parent[i], parent[j]))
                parent = [a if p == b else p for p in parent]
    return parent


def test_groups_match_brute_force(spark):
    # Invented texts: originals, copies with few and with many changed words, and exact copies.
    rng = random.Random(2)
    texts = []
    for _ in range(60):
        base = rng.choices(WORDS, k=rng.randint(80, 300))
        texts += [base, _changed(base, len(base) // 150, rng), _changed(base, len(base) // 8, rng), base]
    docs = spark.createDataFrame([(i, " ".join(t), 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    parent = _groups(texts)
    rows = near_dups.group(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(parent))
    assert {r.doc_id for r in rows if r.kept} == set(parent)
    kept = near_dups.drop_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(parent))


def test_large_family_matches_brute_force(spark, monkeypatch):
    # Invented texts: many edited copies of one base, some too far from the most connected one.
    monkeypatch.setattr(near_dups, "BLOCK", 20)
    rng = random.Random(3)
    base = rng.choices(WORDS, k=60)
    texts = []
    for _ in range(100):
        far = _changed(base, rng.randint(1, 3), rng)
        texts += [far, _changed(far, 1, rng)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dups.group(docs).collect()} == dict(enumerate(_groups(texts)))


def test_short_texts_match_those_with_a_word_less(spark):
    # Invented texts of 9 and 10 words, each also without its first and its last word.
    rng = random.Random(5)
    texts = [t for n in [9, 10] * 40 for w in [rng.sample(WORDS, n)] for t in (w, w[1:], w[:-1])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dups.group(docs).collect()} == {i: i - i % 3 for i in range(len(texts))}


def test_odd_rows(spark):
    long = " ".join(WORDS)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "hi"), (4, "hi"), (4, "ho"), (None, long), (None, long), (9, long + " end"), (None, "hi")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_dups.drop_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.text or "") for r in kept), key=str) == sorted([(1, ""), (3, " \n"), (4, "hi"), (4, "ho"), (9, long + " end")], key=str)
    assert near_dups.group(docs.where("false")).count() == 0
