import re
from collections import Counter

from tillflow.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _by_hand(text):
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    letters = [c for c in text if c.isalpha()]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered), "n_lines": len(lines),
        "n_letters": len(letters), "n_capitals": sum(c.isupper() for c in letters), "n_distinct_words": len(set(words)),
    }


# Invented texts with odd characters, repeats, blank lines and no words at all.
TEXTS = [
    None, "", " \n\t\v", "a b c a b c a b", "Ünïcode joined wörds 😀 | x\nsame line\n\nsame line\n same line", "a\x1cb\x85c d",
    "one two three four " * 40, "plain sentence with many different words here " + " ".join(f"word{i}x" for i in range(80)),
    "HEY!! " * 3 + " ".join(f"SHOUT{chr(65 + i % 26)}{chr(65 + i // 26)}" for i in range(90)), "a b c", "a b c", "x y",
]


def test_measures_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, failed int").coalesce(1)
    got = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert {name: got[i][name] for name in quality_rules.MEASURES} == _by_hand(text or "")


def test_policies_and_ablation_read_the_bits(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    entries = quality_rules.ledger(docs)
    bits = {r.doc_id: r.failed for r in entries.collect()}
    assert [i for i, b in bits.items() if b == 0] == [7]
    rejected = {r.doc_id for r in entries.where(quality_rules.fails("base")).collect()}
    assert rejected == {i for i, b in bits.items() if b & 3}
    for row in quality_rules.ablation(entries, "prose-1").collect():
        bit = 1 << list(quality_rules.RULES).index(row["rule"])
        assert row.failing == sum(b & bit > 0 for b in bits.values())
        assert row.only_this == sum(b == bit for b in bits.values())


def test_no_documents(spark):
    assert quality_rules.ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
