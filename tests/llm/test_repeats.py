import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillflow.llm import jobs, repeats
from tillflow.llm.words import read_words


def _by_hand(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        kept.append([x for j, x in enumerate(w) if j not in gone])
    return words, kept


def _texts(seed):
    """Invented texts that share passages about as long as a window, with copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(4000)}"
    passages = [[word() for _ in range(rng.choice([20, 34, 35, 36, 60, 120]))] for _ in range(25)]
    texts = []
    for _ in range(300):
        parts = [[word() for _ in range(rng.randrange(1, 60))]]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(passages), [word() for _ in range(rng.randrange(0, 30))]]
        texts.append(rng.choice([" ", "\n", "  "]).join(" ".join(p) for p in parts))
    return texts + texts[:5] + [None, "", " ", "short text", "short text", "again " * 80, "éé ü\x1c " * 50]


@pytest.mark.parametrize("limit", [repeats.PREFIX_LIMIT, 2])
def test_removed_words_equal_brute_force(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(repeats, "PREFIX_LIMIT", limit)
    texts = _texts(limit)
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.repeated_passages(spark, str(tmp_path)).collect()}
    for i, (words, kept) in enumerate(zip(*_by_hand(texts, 35))):
        digest = hashlib.sha256(b" ".join(kept)).hexdigest()
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(words), len(words) - len(kept), digest), i
    assert len(got) == len(texts)


def test_suffix_tree_gives_the_longest_repeats():
    rng = np.random.default_rng(1)
    for sizes in ([400], [1, 30, 2, 70, 30], [5] * 9):
        words = rng.integers(0, 3, sum(sizes)).astype(np.uint64)
        if len(sizes) == 5:
            words[-30:] = words[1:31]
        ends = np.cumsum(sizes)
        suffixes = [tuple(words[i:end]) for start, end in zip(ends - sizes, ends) for i in range(start, end)]
        longest = [
            max(next((n for n, (a, b) in enumerate(zip(s, other)) if a != b), min(len(s), len(other))) for j, other in enumerate(suffixes) if j != i)
            for i, s in enumerate(suffixes)
        ]
        for shortest in (2, 4, 8):
            wanted = [(i, n) for i, n in enumerate(longest) if n >= shortest and (i == 0 or n >= longest[i - 1])]
            assert list(zip(*map(np.ndarray.tolist, repeats.maximal_repeats(words, np.array(sizes), shortest)))) == wanted


def test_anchors_of_huge_texts_equal_those_of_others(monkeypatch):
    words = read_words(pa.array(_texts(5)))
    usual = repeats._anchors(words, 35)
    # Few bits for places stand for a text of very many words.
    monkeypatch.setattr(repeats, "PLACE_BITS", np.uint64(13))
    assert len(words.hashes) > 1 << 13
    assert all((a == b).all() for a, b in zip(usual, repeats._anchors(words, 35)))


def test_rows_and_columns_stay(spark):
    rows = [(None, "x " * 40, "a"), (None, "x " * 40, "a"), (1, "one two", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert sorted(map(str, repeats.drop_repeats(docs).collect())) == sorted(
        ["Row(doc_id=None, text='', kept='a')"] * 2 + ["Row(doc_id=1, text='one two', kept='b')"]
    )
    assert repeats.drop_repeats(docs.where("false")).count() == 0
