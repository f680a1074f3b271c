"""Judge documents by rules whose outcomes are kept as a ledger of failure bits.

``ledger`` measures every document once and stores one bit for each rule that it
fails. Policies name the rules that count; applying another policy, or asking what
each rule alone removes, reads the ledger and never the texts again.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import Words, map_texts, mix, read_words

SYMBOLS = "#*$%&|<>"
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_distinct_words",
)
#: Rule: the condition on the measures under which a document fails it. The order gives the bits.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "capitals": "3 * n_capitals > n_letters",
    "repeated_lines": "10 * n_dup_lines > 6 * n_lines",
    "few_letters": "2 * n_letters < word_chars",
    "word_length": "word_chars > 15 * n_words",
    "few_distinct_words": "n_distinct_words * n_distinct_words < n_words",
}
#: Policy version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "prose-1": tuple(RULES),
}


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """Bits of every code point: 1 in a word, 2 listed symbol, 4 letter, 8 capital."""
    table = np.ones(0x110000, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[[ord(c) for c in SYMBOLS]] |= 2
    for code in range(0x20000):
        kind = unicodedata.category(chr(code))
        table[code] |= (kind[0] == "L") * 4 + (kind == "Lu") * 8
    return table


def _within(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def _repeated(words: Words, length: int) -> np.ndarray:
    """Words inside a window of ``length`` words that its text holds twice or more."""
    windows, fits = words.sequences(length)
    at = np.flatnonzero(fits)
    keys = windows[at] ^ mix(words.text_of[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(fits) + length, bool)
    for shift in range(length):
        covered[at[twice] + shift] = True
    return covered[: len(fits)]


def _distinct(words: Words) -> np.ndarray:
    keys = np.unique(words.hashes ^ mix(words.text_of.astype(np.uint64)), return_index=True)[1]
    return np.bincount(words.text_of[keys], minlength=len(words.counts))


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text; a null text measures 0 throughout."""
    strings = [text or "" for text in texts.to_pylist()]
    words = read_words(texts)
    kinds = _character_classes()[np.frombuffer("".join(strings).encode("utf-32-le", "replace"), np.uint32)]
    ends = np.cumsum([0] + [len(text) for text in strings])
    lines = [[line for line in text.split("\n") if line.strip(" \t\r\v\f")] for text in strings]
    return {
        "n_words": words.counts,
        "word_chars": _within(kinds & 1 > 0, ends),
        "n_symbols": _within(kinds & 2 > 0, ends),
        "n_dup_lines": np.array([len(found) - len(set(found)) for found in lines], np.int64),
        "n_repeat_words": _within(_repeated(words, 3), words.bounds),
        "n_lines": np.array([len(found) for found in lines], np.int64),
        "n_letters": _within(kinds & 4 > 0, ends),
        "n_capitals": _within(kinds & 8 > 0, ends),
        "n_distinct_words": _distinct(words),
    }


def ledger(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, all measures, and
    ``failed`` with bit i set if the i-th rule fails. A null or empty text measures 0
    and so fails for its few words; repeated rows get equal rows; other columns are
    ignored; no rows give no rows."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = measure_texts(batch.column("text"))
        columns = [batch.column("doc_id"), *(pa.array(found[name], pa.int64()) for name in MEASURES)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *MEASURES])

    schema = ", ".join(f"{name} long" for name in ("doc_id", *MEASURES))
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(rules.values())]
    measured = map_texts(docs.select(F.col("doc_id").cast("long"), "text"), "text", measure, schema)
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def policy_mask(policy: str, rules: dict[str, str] = RULES) -> int:
    """The bits of the rules that ``policy`` counts."""
    return sum(1 << list(rules).index(name) for name in POLICIES[policy])


def fails(policy: str, rules: dict[str, str] = RULES) -> Column:
    """Whether a ledger row fails any rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules))) != 0


def ablation(entries: DataFrame, policy: str, rules: dict[str, str] = RULES) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and documents that only it
    rejects, which dropping the rule would keep. One pass over the ledger."""
    counted = F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules)))
    by_set = entries.groupBy(counted.alias("failed")).count()
    rule = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << list(rules).index(n)).cast("long").alias("bit")) for n in POLICIES[policy]]))
    return (
        by_set.select("failed", "count", rule.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
    )
