"""Find credentials in texts: known forms by pattern, others by a character network.

Patterns find assignments to names such as ``token``, cloud access keys and long hex
strings. Every other long token is a candidate that a small convolutional network
judges by its characters and the text around it, in overlapping windows: the highest
score counts, so a secret is found anywhere in a long path or joined token. The network
learns from the labelled findings of the corpus: pattern matches against tokens that
match none. Its logits are calibrated on held-out findings, and the threshold still finds
the wished share of them.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import map_texts
from tillflow.settings import run_folder
from tillflow.sources.sinks import publish

# Known credential forms, with the shortest value that counts.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "other")
SHORTEST = 12
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_.=-]{{{SHORTEST},}}")

BEFORE, INSIDE, AFTER = 16, 40, 8
STEP = INSIDE // 2  # between windows of a long candidate
WIDTH = BEFORE + INSIDE + AFTER
SYMBOLS = " \n\"'=:+/_.-@()[]{}<>,;!?#$%&*|"
SPAN = "struct<kind:string,start:long,end:long>"


def _code_table() -> np.ndarray:
    """Small numbers for characters: digits, hex letters, other letters, symbols; 1 for all else."""
    table = np.ones(128, np.int64)
    for i, c in enumerate("0123456789"):
        table[ord(c)] = 2 + i
    for i in range(26):
        table[97 + i], table[65 + i] = 12 + i, 38 + i
    for i, c in enumerate(SYMBOLS):
        table[ord(c)] = 64 + i
    return table


CODES = _code_table()
N_CODES = int(CODES.max()) + 1


def find_known(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the known forms in code points, by start, then kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_candidates(text: str) -> list[tuple[int, int]]:
    """Spans of long tokens."""
    return [m.span() for m in CANDIDATE.finditer(text)]


def windows(start: int, end: int) -> list[tuple[int, int]]:
    """Overlapping parts of a span that the network can see whole; the last ends with the span."""
    last = max(start, end - INSIDE)
    return [(at, min(end, at + INSIDE)) for at in (*range(start, last, STEP), last)]


def encode(text: str, start: int, end: int) -> np.ndarray:
    """Character codes of a span and the text around it, at fixed places; 0 is nothing."""
    def codes(part: str) -> np.ndarray:
        return CODES[np.minimum(np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32), 127)]

    row = np.zeros(WIDTH, np.int64)
    before, inside, after = text[max(0, start - BEFORE) : start], text[start : min(end, start + INSIDE)], text[end : end + AFTER]
    row[BEFORE - len(before) : BEFORE] = codes(before)
    row[BEFORE : BEFORE + len(inside)] = codes(inside)
    row[BEFORE + INSIDE : BEFORE + INSIDE + len(after)] = codes(after)
    return row


@dataclass
class Network:
    """Embedding, one convolution, the greatest answer of each filter, a linear layer."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0
    SPAN = 5

    @classmethod
    def start(cls, seed: int, depth: int = 8, n_filters: int = 24) -> Network:
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 0.5, (N_CODES, depth)), rng.normal(0, 0.3, (cls.SPAN * depth, n_filters)), np.zeros(n_filters),
            rng.normal(0, 0.3, n_filters),
        )

    def _forward(self, rows: np.ndarray):
        windows = np.lib.stride_tricks.sliding_window_view(rows, self.SPAN, axis=1)
        seen = self.embed[windows].reshape(*windows.shape[:2], -1)
        answers = seen @ self.filters + self.bias
        best = answers.argmax(1)
        top = np.maximum(np.take_along_axis(answers, best[:, None], 1)[:, 0], 0)
        return windows, seen, best, top, top @ self.out + self.out_bias

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(rows[i : i + 512])[4] for i in range(0, len(rows), 512)]) if len(rows) else np.zeros(0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability of a secret for each encoded span."""
        return self._calibrated(self.logits(rows))

    def _calibrated(self, logits):
        return 1 / (1 + np.exp(-np.clip(self.slope * logits + self.shift, -30, 30)))

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int, seed: int) -> None:
        """Adam on the logistic loss, in small batches."""
        rng, step = np.random.default_rng(seed), 0
        names = ("embed", "filters", "bias", "out")
        moments = {n: [np.zeros_like(getattr(self, n)), np.zeros_like(getattr(self, n))] for n in names}
        weight = np.where(labels > 0, len(labels) / (2 * max(labels.sum(), 1)), len(labels) / (2 * max((1 - labels).sum(), 1)))
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 64)):
                windows, seen, best, top, logits = self._forward(rows[at])
                error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[at]) * weight[at] / len(at)
                back = error[:, None] * self.out * (top > 0)
                picked = np.take_along_axis(seen, best[:, :, None], 1)
                slopes = {
                    "out": top.T @ error, "bias": back.sum(0), "filters": np.einsum("bf,bfd->df", back, picked),
                    "embed": np.zeros_like(self.embed),
                }
                inward = (back[:, :, None] * self.filters.T).reshape(*best.shape, self.SPAN, -1)
                np.add.at(slopes["embed"], np.take_along_axis(windows, best[:, :, None], 1), inward)
                step += 1
                for n in names:
                    m, v = moments[n]
                    m += 0.1 * (slopes[n] - m)
                    v += 0.001 * (slopes[n] ** 2 - v)
                    getattr(self, n)[...] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                self.out_bias -= 0.05 * error.sum()

    def calibrate(self, judged: DataFrame, recall: float) -> None:
        """Fit slope and shift of the logits, then the threshold: halfway from the highest one
        with ``recall`` down to the next plain token.

        ``judged`` has the label and logit of every finding that counts. Spark counts them in steps of
        0.01 for slope and shift; the threshold comes from the logits themselves.
        """
        steps = judged.groupBy("label", F.round("logit", 2).alias("logit")).count().orderBy("label", "logit").collect()
        labels, logits, counts = np.array([tuple(r) for r in steps], float).reshape(-1, 3).T
        for _ in range(300):
            error = (self._calibrated(logits) - labels) * counts / max(counts.sum(), 1)
            self.slope = max(1e-3, self.slope - 0.1 * float((error * logits).sum()))
            self.shift -= 0.1 * float(error.sum())
        edge = judged.where("label = 1").select(F.percentile_approx("logit", 1 - recall, 10_000)).first()[0]
        if edge is not None:
            below = judged.where((F.col("label") == 0) & (F.col("logit") < edge)).select(F.max("logit")).first()[0]
            self.threshold = float(self._calibrated((edge + (edge if below is None else below)) / 2))


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Encoded windows of the candidates in ``docs``: label 1 for those that show a known
    form, 0 for those without any part of one. Windows with a small part are left out."""

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, labels = [], []
        for text in batch.column("text").to_pylist():
            known = find_known(text or "")
            for start, end in find_candidates(text or ""):
                near = [(s, e) for s, e, _ in known if s < end and start < e]
                for first, last in windows(start, end):
                    shown = max((min(e, last) - max(s, first) for s, e in near), default=0)
                    if shown <= 0 or shown >= SHORTEST:
                        codes.append(encode(text, first, last).astype(np.uint8).tobytes())
                        labels.append(int(shown > 0))
        return pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(labels, pa.int32())], ["codes", "label"])

    return map_texts(docs.select("text"), "text", find, "codes binary, label int")


def _among_plain(secrets: np.ndarray, plain: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Encoded secrets in the text around some plain token each; half of them joined to its first characters."""
    rows = plain[rng.integers(len(plain), size=len(secrets))]
    for row, secret in zip(rows[:, BEFORE : BEFORE + INSIDE], secrets[:, BEFORE : BEFORE + INSIDE]):
        lead = row[row > 0][: rng.integers(INSIDE - SHORTEST + 1) * rng.integers(2)]
        joined = np.append(lead, secret[secret > 0])[:INSIDE]
        row[:] = np.pad(joined, (0, INSIDE - len(joined)))
    return rows


def _most_suspect(plain: DataFrame, network: Network, count: int) -> list:
    """The ``count`` plain findings that ``network`` takes for secrets most."""

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, WIDTH).astype(np.int64)
        return batch.append_column("score", pa.array(network.score(rows)))

    return map_texts(plain, "codes", judge, "codes binary, label int, score double").orderBy(F.desc("score"), "codes").limit(count).collect()


def _judged(findings: DataFrame, network: Network, plain: np.ndarray) -> DataFrame:
    """Label and logit of all ``findings``, each secret put among one of the ``plain`` tokens that its own characters choose."""

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, labels = batch.column("codes").to_pylist(), batch.column("label")
        rows = np.frombuffer(b"".join(codes), np.uint8).reshape(-1, WIDTH).astype(np.int64)
        for i in np.flatnonzero(labels.to_numpy(zero_copy_only=False)):
            rows[i] = _among_plain(rows[i : i + 1], plain, np.random.default_rng(zlib.crc32(codes[i])))[0]
        return pa.RecordBatch.from_arrays([labels, pa.array(network.logits(rows))], ["label", "logit"])

    return map_texts(findings, "codes", judge, "label int, logit double")


def fit(docs: DataFrame, sample: int = 3000, recall: float = 0.99, seed: int = 3) -> Network:
    """Train the network on at most ``sample`` findings of either label, chosen by a hash of the finding.

    Known forms often follow a name such as ``token``, but the network is only asked about
    tokens that none announces. So every second secret it learns from is put in the place of
    some plain token or joined to it, and its own characters must suffice. Host names, addresses
    and odd words are too rare for such a sample, so the network then judges all plain findings
    and learns again with the ``sample`` that it suspects most. A quarter of all findings, also
    chosen by a hash, is never learnt from: all of it calibrates the network and sets the threshold,
    with all secrets placed like this. Without findings of both labels the threshold stays
    at 1 and no span is added.
    """
    folder = run_folder(docs.sparkSession, "findings")
    held = F.pmod(F.xxhash64(F.lit(seed + 1), "codes"), F.lit(4)) == 0
    found = publish(labelled_findings(docs).distinct().withColumn("held", held), f"{folder}/found")
    taught, order = found.where("not held").drop("held"), F.xxhash64(F.lit(seed), "codes")
    rows = [r for label in (0, 1) for r in taught.where(F.col("label") == label).orderBy(order, "codes").limit(sample).collect()]
    network = Network.start(seed)
    if len({r.label for r in rows}) < 2:
        return network
    for again in (False, True):
        if again:
            seen = {r.codes for r in rows}
            rows += [r for r in _most_suspect(taught.where("label = 0"), network, sample) if r.codes not in seen]
        codes = np.array([np.frombuffer(r.codes, np.uint8) for r in rows], np.int64)
        labels = np.array([r.label for r in rows], float)
        mixed, secrets = codes.copy(), np.flatnonzero(labels)[::2]
        mixed[secrets] = _among_plain(codes[secrets], codes[labels == 0], np.random.default_rng(seed))
        network.train(mixed, labels, epochs=1 + 100_000 // len(rows), seed=seed)
    judged = _judged(found.where("held").drop("held"), network, codes[labels == 0].astype(np.uint8))
    network.calibrate(publish(judged, f"{folder}/judged"), recall)
    return network


def _scan_texts(texts: list[str], network: Network) -> list[list[tuple[int, int, str]]]:
    """Spans of each text, by start, then kind: known forms, then what the network adds."""
    spans = [find_known(text) for text in texts]
    asked = [
        (i, start, end)
        for i, text in enumerate(texts)
        for start, end in find_candidates(text)
        if not any(s < end and start < e for s, e, _ in spans[i])
    ]
    if asked:
        parts = [windows(start, end) for _, start, end in asked]
        every = network.score(np.array([encode(texts[i], *part) for (i, _, _), mine in zip(asked, parts) for part in mine]))
        scores = np.maximum.reduceat(every, np.cumsum([0] + [len(mine) for mine in parts[:-1]]))
        for (i, start, end), score in zip(asked, scores):
            if score >= network.threshold and network.threshold < 1:
                spans[i].append((start, end, "other"))
    return [sorted(found, key=lambda s: (s[0], KINDS.index(s[2]))) for found in spans]


def scan(docs: DataFrame, network: Network | None = None) -> DataFrame:
    """The secrets of every row of ``docs`` (doc_id, text): doc_id and spans, an array of
    kind, start and end (code points, end exclusive) by start, then kind.

    A null or empty text has no spans; repeated rows get equal spans; other columns are
    ignored; no rows give no rows.
    """
    judge = network or fit(docs)

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _scan_texts([text or "" for text in batch.column("text").to_pylist()], judge)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        spans = [[{"kind": k, "start": s, "end": e} for s, e, k in mine] for mine in found]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), "text", find, f"doc_id long, spans array<{SPAN}>")


def redact(docs: DataFrame, network: Network | None = None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay."""
    judge = network or fit(docs)
    place = docs.columns.index("text")

    def replace(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        for i, found in enumerate(_scan_texts([text or "" for text in texts], judge)):
            parts, done = [], 0
            for start, end, _ in found:
                if start >= done:
                    parts += [texts[i][done:start], mark]
                done = max(done, end)
            if found:
                texts[i] = "".join([*parts, texts[i][done:]])
        return batch.set_column(place, "text", pa.array(texts, batch.schema.field("text").type))

    return map_texts(docs, "text", replace, docs.schema)
