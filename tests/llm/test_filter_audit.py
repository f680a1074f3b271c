"""The filter audit agrees with filters applied one after the other in plain Python."""

import re
from itertools import permutations

import numpy as np

from tillflow.llm import filter_audit
from tillflow.llm.filter_audit import audit, bit_counts

# Texts made up for the test, each failing other filters.
LONG = " ".join(f"w{i}" for i in range(250))
TEXTS = [
    None, "", "short one", "LOUD " * 10, LONG, LONG, LONG + " $", "a b " * 150, "a b " * 150, "ÄÖ漢 " * 220,
    LONG.upper(), "x y " * 200, "q & a " * 120, LONG + "\n" * 50, "word " * 400_000, LONG,
]


def _rows():
    return [(i, text, (None, "de", "en")[i % 3], "web") for i, text in enumerate(TEXTS)]


def _failed(rows):
    found = {}
    for doc_id, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other < doc_id and (held or "") == text for other, held, _, _ in rows),
        }
        found[doc_id] = {name for name, fails in tests.items() if fails}
    return found


def test_matches_filters_applied_in_turn(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string")
    labels = spark.createDataFrame([(4, 1, 0), (5, 1, None), (7, 0, 1), (7, 0, 1), (3, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic, failed = {4, 5}, {7, 3}, _failed(rows)
    want, removals = {}, {}
    for part in ("", "de", "en"):
        members = [r[0] for r in rows if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in failed[d]]
                before, left = left, [d for d in left if name not in failed[d]]
                removals[part, name] = removals.get((part, name), 0) + len(gone)
                want[part, order, step] = [
                    len(left), len(gone), sum(name in failed[d] for d in members if d not in before),
                    sum(failed[d] == {name} for d in members), len(good & set(gone)), len(toxic & set(gone)),
                ]
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit(docs, labels).collect()}
    assert got == {key: [*row, removals[key[0], key[1][key[2] - 1]]] for key, row in want.items()}


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_documents_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (1, "a", "x"), (1, "a", "x"), (2, "a", "x")], "doc_id long, text string, lang string")
    copies = filter_audit.failures(docs).where("failed >= 16").collect()
    assert [r.doc_id for r in copies] == [2]


def test_bit_counts():
    words = np.random.default_rng(1).integers(0, 1 << 32, 10_007, np.uint64).astype(np.uint32)
    assert bit_counts(words).tolist() == [int((words >> np.uint32(k) & 1).sum()) for k in range(32)]
    assert bit_counts(words[:0]).tolist() == [0] * 32
