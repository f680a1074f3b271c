"""Predict the language of texts with string kernels.

Two texts are alike by the n-grams of bytes that both hold, for n from 1 to 4, each
spectrum normalised on its own (a blended presence kernel). A few training texts are
landmarks: the Nystroem method turns kernel values against them into features, and
kernel ridge regression fits one score per language. Landmarks and weights multiply
into one matrix over hashed n-grams, so scoring is a matrix product per batch.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import map_texts, text_bytes

LENGTHS = (1, 2, 3, 4)
BINS = 4096  # hashed n-grams of each length
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"
# Each text takes some 150 KB while it is scored, however short it is.
SLICE_ROWS = 500
_FACTORS = (1, 0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)


def has_letter(text: str | None) -> bool:
    """Whether ``text`` holds a letter; digits in other shapes, as in ``²`` or ``½``, are none."""
    return any(found.group().isalpha() for found in LETTER.finditer(text or ""))


def presence(texts: pa.Array) -> np.ndarray:
    """Which hashed n-grams every text holds: one row of 0 and 1 for each text."""
    lowered = pa.array([(text or "").lower() for text in texts.to_pylist()], pa.large_string())
    data, at = text_bytes(lowered)
    held = np.zeros((len(lowered), len(LENGTHS), BINS), np.uint8)
    owner = np.repeat(np.arange(len(lowered), dtype=np.int64), np.diff(at))
    codes = np.zeros(len(data), np.uint32)
    for k, length in enumerate(LENGTHS):
        grams = len(data) - length + 1
        if grams <= 0:
            break
        codes = codes[:grams] * np.uint32(_FACTORS[1]) + data[length - 1 :].astype(np.uint32) + np.uint32(1)
        mixed = codes ^ (codes >> np.uint32(15))
        bins = (mixed * np.uint32(_FACTORS[2])) >> np.uint32(20)
        inside = owner[:grams] == owner[length - 1 :]
        held.reshape(-1)[((owner[:grams] * len(LENGTHS) + k) * BINS + bins)[inside]] = 1
    return held


def normalise(held: np.ndarray) -> np.ndarray:
    """Feature rows whose inner products are the blended kernel, between 0 and 1."""
    counts = np.maximum(held.sum(2, keepdims=True, dtype=np.float32), 1)
    return (held / np.sqrt(counts * len(LENGTHS))).reshape(len(held), -1).astype(np.float32, copy=False)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # hashed n-grams by languages
    offsets: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Regression score of every text and language."""
        return normalise(presence(texts)) @ self.weights + self.offsets


def _unpacked(bits: np.ndarray) -> np.ndarray:
    return normalise(np.unpackbits(bits, axis=1).reshape(len(bits), len(LENGTHS), BINS))


def train(bits: np.ndarray, labels: list[str], landmarks: int = 300, ridge: float = 1e-3, seed: int = 11) -> Model:
    """Kernel ridge regression on ``landmarks`` Nystroem features, one target for each label.

    ``bits`` has the packed n-gram bits of one text a row; they are unpacked a few hundred rows at a time.
    """
    languages = sorted(set(labels))
    targets = np.array([[label == name for name in languages] for label in labels], float)
    marks = _unpacked(bits[np.random.default_rng(seed).permutation(len(bits))[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = np.concatenate([_unpacked(bits[i : i + SLICE_ROWS]) @ marks.T @ root for i in range(0, len(bits), SLICE_ROWS)])
    centre, mean = mapped.mean(0), targets.mean(0)
    system = (mapped - centre).T @ (mapped - centre) + ridge * len(bits) * np.eye(mapped.shape[1])
    solved = np.linalg.solve(system, (mapped - centre).T @ (targets - mean))
    return Model(languages, (marks.T @ (root @ solved)).astype(np.float32), (mean - centre @ solved).astype(np.float32))


def fit(docs: DataFrame, per_language: int = 800, seed: int = 11, in_all: int = 40_000) -> Model | None:
    """Learn from ``docs`` (doc_id, text, lang) with about ``per_language`` distinct texts of
    each language, and about ``in_all`` at most, chosen by a hash of text; the driver receives
    their n-gram bits only, 2 KB a text.
    Rows without a text or language teach nothing; without any there is no model."""
    known = docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    counts = {r.lang: r.texts for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    if not counts:
        return None
    per_language = min(per_language, in_all / len(counts))
    share = F.element_at(F.create_map(*[F.lit(x) for n, c in counts.items() for x in (n, per_language / c)]), F.col("lang"))
    chosen = known.where(F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / float(1 << 53) < share).distinct()

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.packbits(presence(batch.column("text")).reshape(batch.num_rows, -1), axis=1)
        return pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(map(bytes, bits), pa.binary())], ["lang", "bits"])

    rows = sorted(map(tuple, map_texts(chosen, "text", features, "lang string, bits binary", SLICE_ROWS).collect()))
    if not rows:
        return None
    return train(np.array([np.frombuffer(bits, np.uint8) for _, bits in rows]), [lang for lang, _ in rows])


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with columns lang_pred and score appended, from ``text`` alone.

    lang_pred is a learned language, or ``und`` with score 0 where the text is null or
    has no letter, or nothing was learned. score is the winning regression score, cut to
    0 to 1. All rows stay; columns named like the new ones are replaced.
    """
    kept = docs.drop("lang_pred", "score")

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if model is not None:
            found = model.scores(texts)
            best = found.argmax(1)
            for i, text in enumerate(texts.to_pylist()):
                if has_letter(text):
                    names[i], scores[i] = model.languages[best[i]], min(1.0, max(0.0, float(found[i, best[i]])))
        columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
        return pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return map_texts(kept, "text", label, schema, SLICE_ROWS)
