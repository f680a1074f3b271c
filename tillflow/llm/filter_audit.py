"""How five text filters act together: survivors of every subset of them, and of every order.

Every document becomes a 32-bit word with one bit for each subset of the filters, set where
the document passes all filters of the subset. Adding up each bit over all documents gives
the survivors of every subset at once, for each part of the corpus and each label. What a
filter removes at any place of any order is a difference of two such counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import map_texts, read_words, text_bytes

FEW_WORDS, REPETITIVE, CAPITALS, SYMBOLS, COPY = FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT, SYMBOL_SET = 200, 50, 3, b"#$%&*|"
# For every set of failed filters, the subsets that a document failing just these survives.
SURVIVED = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)

RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _bit(name: str) -> int:
    return 1 << FILTERS.index(name)


def _text_failures(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Failed filters among those that look at one text alone."""
    texts = batch.column("text")
    words, (data, at) = read_words(texts), text_bytes(texts)
    order = np.lexsort((words.hashes, words.text_of))
    hashes, owner = words.hashes[order], words.text_of[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    distinct = np.bincount(owner[new], minlength=batch.num_rows)

    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return np.diff(sums[at])

    points, capitals = count((data & 0xC0) != 0x80), count((data - np.uint8(65)) < 26)
    failed = (
        (words.counts < LEAST_WORDS) * _bit(FEW_WORDS)
        | (100 * distinct < LEAST_DISTINCT_PERCENT * words.counts) * _bit(REPETITIVE)
        | (100 * capitals > MOST_CAPITALS_PERCENT * points) * _bit(CAPITALS)
        | (count(np.isin(data, np.frombuffer(SYMBOL_SET, np.uint8))) > 0) * _bit(SYMBOLS)
    )
    columns = [batch.column("doc_id"), batch.column("part"), batch.column("digest"), pa.array(failed, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "digest", "failed"])


def failures(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text, lang): doc_id, part and the bits of the filters it fails.

    A null text is empty, a null lang the part ''. A text fails the copy filter where a
    smaller doc_id holds the same text; documents without a doc_id are no copies.
    """
    text = F.coalesce("text", F.lit(""))
    source = docs.select(
        "doc_id", text.alias("text"), F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    judged = map_texts(source, "text", _text_failures, f"doc_id {kind}, part string, digest binary, failed int")
    # Only the first document of each text comes back, so a frequent text is no frequent join key.
    firsts = source.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), _bit(COPY)).otherwise(0)
    return judged.join(firsts, ["doc_id", "digest"], "left").select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Three words of equal weight are added without carrying along the word: one word keeps the
    odd bits, one of double weight takes the carries. Bits are counted one by one only in the
    two words or fewer that are left of each weight.
    """
    totals, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            differ = a ^ b
            carries.append((a & b) | (differ & c))
            words = np.concatenate([differ ^ c, words[3 * third :]])
        totals += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return totals


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset in one partition, for each part and pair of labels."""
    counts: dict[tuple[str, bool, bool], np.ndarray] = {}
    for batch in batches:
        part = batch.column("part").dictionary_encode()
        labels = [np.asarray(batch.column(name).fill_null(False)) for name in ("good", "toxic")]
        group = np.asarray(part.indices) * 4 + labels[0] * 2 + labels[1]
        words = SURVIVED[np.asarray(batch.column("failed"))]
        for number in np.unique(group):
            key = (part.dictionary[int(number) // 4].as_py(), bool(number & 2), bool(number & 1))
            counts[key] = counts.get(key, 0) + bit_counts(words[group == number])
    for (part, good, toxic), found in counts.items():
        columns = [[part] * SUBSETS, range(SUBSETS), found, found * good, found * toxic]
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), k) for c, k in zip(columns, kinds)], ["part", "subset", "documents", "good", "toxic"]
        )


def survivors(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that pass every subset of the filters: part, subset (bits), documents, good, toxic.

    ``failed`` comes from ``failures``; ``labels`` (doc_id, quality, toxic) may lack documents. A
    document with several labels counts as good or toxic if one of them says so.
    """
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    marked = failed.join(marks, "doc_id", "left").select("part", "failed", "good", "toxic")
    partial = marked.mapInArrow(_count_partition, "part string, subset int, documents long, good long, toxic long")
    return partial.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])


def _orders(counts: pd.DataFrame) -> pd.DataFrame:
    """Every order and step of one part, from its 32 survivor counts."""
    held = counts.sort_values("subset")
    documents, good, toxic = (held[c].to_numpy() for c in ("documents", "good", "toxic"))
    whole = SUBSETS - 1
    shapley = dict.fromkeys(FILTERS, 0)
    for name in FILTERS:
        for before in range(SUBSETS):
            if not before & _bit(name):
                size = before.bit_count()
                ways = factorial(size) * factorial(len(FILTERS) - 1 - size)
                shapley[name] += ways * int(documents[before] - documents[before | _bit(name)])
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit, after = _bit(name), before | _bit(name)
            removed = documents[before] - documents[after]
            rows.append((
                held["part"].iloc[0], "".join(order), step, documents[after], removed, documents[0] - documents[bit] - removed,
                documents[whole ^ bit] - documents[whole], good[before] - good[after], toxic[before] - toxic[after], shapley[name],
            ))
            before = after
    return pd.DataFrame(rows, columns=[field.split()[0] for field in RESULT.split(", ")])


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, for each part of the corpus.

    One row per part (lang, '' for null), filter_order and step: documents kept after the step,
    removed by it, redundant (failing its filter but removed before), unique_fails (failing no
    other filter), good_lost and toxic_lost (removed here with that label), and shapley, the
    filter's removals added up over all orders. Each part has all 600 rows; an empty table has
    none. Repeated documents count each for itself; other columns are ignored.
    """
    counts = survivors(failures(docs), labels)
    return counts.groupBy("part").applyInPandas(_orders, RESULT)
