"""Predict toxicity categories one after the other with a classifier chain.

Each category has a logistic model over hashed words and word beginnings. Models later
in the chain also see the probabilities of the earlier categories. In training those
come from models that did not see the document (out-of-fold), so that the later models
learn how far the earlier ones can be trusted on new texts.

Labels only say whether a text is toxic. The kinds of toxicity before that last category
come from the labelled toxic texts themselves, grouped by the telling words that they share.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import map_texts, read_words

BINS = 1 << 17
BEGINNING = 6
KINDS = 2
#: Chain order: kinds of toxic texts, the most frequent first, then the label itself.
CATEGORIES = (*(f"kind_{i + 1}" for i in range(KINDS)), "toxic")
FOLDS = 4


def _bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature bins of all texts, one after the other, and the bounds between texts."""
    lowered = pa.array([(text or "").lower() for text in texts.to_pylist()], pa.large_string())
    words = read_words(lowered, letters_only=True)
    whole = words.hashes % np.uint64(BINS // 2)
    start = words.beginnings(BEGINNING) % np.uint64(BINS // 2) + np.uint64(BINS // 2)
    return np.stack([whole, start], 1).reshape(-1).astype(np.int32), words.bounds * 2


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Link:
    """One category's model: weights of bins, of the earlier probabilities, and an offset."""

    bins: np.ndarray
    earlier: np.ndarray
    offset: float


@dataclass
class Chain:
    links: dict[str, Link] = field(default_factory=dict)
    threshold: float = 0.5

    def probabilities(self, bins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One column for each category, in chain order."""
        scale = 1 / np.sqrt(np.maximum(np.diff(bounds), 1))
        found = np.zeros((len(scale), 0))
        for link in self.links.values():
            logits = _sums(link.bins[bins], bounds) * scale + found @ link.earlier + link.offset
            found = np.column_stack([found, _sigmoid(logits)])
        return found


def _train(counts: np.ndarray, earlier: np.ndarray, labels: np.ndarray, steps: int = 150, ridge: float = 1e-4):
    """Logistic regression by Nesterov's method, columns scaled to equal spread."""
    data = np.column_stack([counts, earlier])
    spread = data.std(0) + 0.02
    data = (data / spread).astype(np.float32)
    weights, last, offset = np.zeros(data.shape[1], np.float32), np.zeros(data.shape[1], np.float32), 0.0
    rate = 4 / max(1e-6, float((data**2).sum(1).mean()) + 1)
    for step in range(steps):
        ahead = weights + step / (step + 3) * (weights - last)
        error = (_sigmoid(data @ ahead + offset) - labels).astype(np.float32)
        last, weights = weights, ahead - rate * (data.T @ error / len(labels) + ridge * ahead)
        offset -= 0.5 * float(error.mean())
    return weights / spread, offset


def _informative(counts: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """The bins whose share of texts differs most between the labels."""
    held = [np.bincount(np.concatenate([np.unique(c) for c, y in zip(counts, labels) if y == side] or [[]]).astype(int), minlength=BINS) for side in (0, 1)]
    shares = [h / max(1, (labels == side).sum()) for side, h in enumerate(held)]
    lift = (shares[1] - shares[0]) / np.sqrt((held[0] + held[1] + 1) / len(labels))
    return np.argsort(-np.abs(lift), kind="stable")[:most]


def kinds(rows: list[np.ndarray], toxic: np.ndarray, most: int = 50, rounds: int = 20) -> np.ndarray:
    """The kind of every text from 0 to ``KINDS`` - 1, found by k-means on directions; -1 for texts
    that are not toxic or hold none of the ``most`` telling bins."""
    telling = _informative(rows, toxic, most)
    held = np.array([np.isin(telling, row) for row in rows], float)
    # Bins that are common in other texts, too, tell no kind of toxicity.
    held = held * (held[toxic == 1].mean(0) > 2 * held[toxic == 0].mean(0)) * toxic[:, None]
    at = np.flatnonzero(held.any(1))
    found = np.full(len(rows), -1)
    if not len(at):
        return found
    texts = held[at] / np.linalg.norm(held[at], axis=1, keepdims=True)
    centres = texts[[np.argmax(texts @ texts.sum(0))]]
    while len(centres) < KINDS:
        centres = np.vstack([centres, texts[np.argmin((texts @ centres.T).max(1))]])
    for _ in range(rounds):
        nearest = np.argmax(texts @ centres.T, 1)
        sums = np.array([texts[nearest == kind].sum(0) for kind in range(KINDS)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    by_size = np.argsort(-np.bincount(nearest, minlength=KINDS), kind="stable")
    found[at] = np.argsort(by_size)[nearest]
    return found


def train(rows: list[np.ndarray], labels: dict[str, np.ndarray], most: int = 1500, seed: int = 5) -> Chain:
    """Fit the chain on the bins of each text; ``labels`` are in chain order."""
    fold = np.random.default_rng(seed).permutation(len(rows)) % FOLDS
    chain, earlier = Chain(), np.zeros((len(rows), 0))
    for name, wanted in labels.items():
        def fitted(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
            chosen = _informative([rows[i] for i in at], wanted[at], most)
            place = np.full(BINS, -1)
            place[chosen] = np.arange(len(chosen))
            counts = np.zeros((len(rows), len(chosen)), np.float32)
            for i, row in enumerate(rows):
                known = place[row]
                np.add.at(counts[i], known[known >= 0], 1 / np.sqrt(max(1, len(row))))
            weights, offset = _train(counts[at], earlier[at], wanted[at])
            return chosen, counts, weights, offset

        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            _, counts, weights, offset = fitted(np.flatnonzero(fold != k))
            out = fold == k
            unseen[out] = _sigmoid(np.column_stack([counts, earlier])[out] @ weights + offset)
        chosen, _, weights, offset = fitted(np.arange(len(rows)))
        bins = np.zeros(BINS)
        bins[chosen] = weights[: len(chosen)]
        chain.links[name] = Link(bins, weights[len(chosen) :], offset)
        earlier = np.column_stack([earlier, unseen])
    steps = np.linspace(0.2, 0.95, 76)
    hits = [2 * (wanted[unseen >= t]).sum() / max(1, wanted.sum() + (unseen >= t).sum()) for t in steps]
    chain.threshold = float(np.median(steps[np.array(hits) >= max(hits) - 1e-9]))
    return chain


def fit(docs: DataFrame, labels: DataFrame, sample: int = 2000, seed: int = 5) -> Chain | None:
    """Learn from at most ``sample`` toxic and ``sample`` other documents of ``labels``
    (doc_id, toxic), chosen by a hash of doc_id. The driver receives their feature bins. An id
    that several labels hold is toxic if one says so; of several texts the first in order counts.
    Without documents of both labels there is no model."""
    known = (
        labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("label"))
    )
    order = F.xxhash64(F.lit(seed), "doc_id")
    picked = [known.where(F.col("label") == side).orderBy(order, "doc_id").limit(sample) for side in (0, 1)]
    chosen = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    chosen = chosen.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        bins, bounds = _bins(batch.column("text"))
        rows = pa.array([bins[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("label"), rows], ["doc_id", "label", "bins"])

    rows = sorted(map(tuple, map_texts(chosen, "text", features, "doc_id long, label int, bins binary").collect()))
    toxic = np.array([label for _, label, _ in rows], float)
    if len(set(toxic)) < 2:
        return None
    found = [np.frombuffer(bins, np.int32) for _, _, bins in rows]
    kind = kinds(found, toxic)
    return train(found, {name: (kind == i).astype(float) for i, name in enumerate(CATEGORIES[:-1])} | {CATEGORIES[-1]: toxic})


def predict(docs: DataFrame, model: Chain | None) -> DataFrame:
    """``docs`` with the probability of each category (p_kind_1, ..., p_toxic) and ``toxic`` appended.

    A null, empty or wordless text, and any text when there is no model, has
    probabilities 0 and is not toxic. All rows stay; columns named like the new ones are
    replaced.
    """
    names = [f"p_{name}" for name in CATEGORIES]
    kept = docs.drop(*names, "toxic")

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.zeros((batch.num_rows, len(names)))
        if model is not None:
            bins, bounds = _bins(batch.column("text"))
            found = model.probabilities(bins, bounds) * (np.diff(bounds) > 0)[:, None]
        toxic = found[:, -1] >= (model.threshold if model else 1)
        columns = [*batch.columns, *(pa.array(found[:, i]) for i in range(len(names))), pa.array(toxic)]
        return pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *names, "toxic"])

    schema = kept.withColumns({name: F.lit(0.0) for name in names} | {"toxic": F.lit(False)}).schema
    return map_texts(kept, "text", judge, schema)
