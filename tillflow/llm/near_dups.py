"""Group near-duplicate documents with Order MinHash and alignment.

Shingles of five words are labelled with their occurrence number, so that each is
unique in its text. A sketch takes the few shingles with the smallest hashes and keeps
them in text order: two texts share it if they share those shingles in one order.
Texts that share a sketch are candidates. Each is first aligned with the bucket's most
connected text, its leader, which joins most of a family at linear cost. Texts that this
leaves outside the leader's group are then compared with all others of their buckets, in
blocks. Linked texts form groups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.graph import components
from tillflow.llm.words import map_texts, mix, read_words, slices, text_key
from tillflow.settings import run_folder
from tillflow.sources.sinks import publish

SHINGLE = 5
SKETCHES, PICKED = 32, 5
BLOCK = 256  # texts aligned with one copy of their bucket's leader, or compared with as many others
BLOCK_SHINGLES = 500_000  # shingles of a block of texts that others are compared with
_FACTORS = mix(np.arange(1, SKETCHES + 1)) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled shingles of all texts in text order, and the bounds between
    texts. A text shorter than a shingle has one, of all its words; without words none."""
    words = read_words(texts)
    grams, fits = words.sequences(SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    first = words.bounds[short]
    for start, count in zip(first, words.counts[short]):
        grams[start] = mix(np.array([np.bitwise_xor.reduce(mix(words.hashes[start : start + count] + np.arange(count, dtype=np.uint64)))]))[0]
    fits[first] = True
    at = np.flatnonzero(fits)
    owner = words.text_of[at]
    keys = grams[at] ^ mix(owner.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    opens = np.ones(len(at), bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    places = np.arange(len(at))
    occurrence = np.empty(len(at), np.uint64)
    occurrence[order] = places - np.maximum.accumulate(np.where(opens, places, 0))
    return mix(grams[at] + occurrence), np.searchsorted(owner, np.arange(len(texts) + 1))


def _combine(picked: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One number for each row of shingles in their order."""
    total = start
    for column in picked.T:
        total = mix(total + column)
    return total


def sketch(labels: np.ndarray) -> np.ndarray:
    """The Order MinHash sketches of one text's labelled shingles.

    Texts of few shingles also have a sketch of all shingles but one, for each of them: a
    text without its first or last word is similar, but may pick no shingles in common.
    """
    if not len(labels):
        return np.zeros(0, np.int64)
    if len(labels) <= PICKED:
        chosen = np.broadcast_to(np.arange(len(labels)), (SKETCHES, len(labels)))
    else:
        chosen = np.sort(np.argpartition(labels * _FACTORS[:, None], PICKED - 1, axis=1)[:, :PICKED], axis=1)
    found = _combine(labels[chosen], np.arange(SKETCHES, dtype=np.uint64))
    if PICKED <= len(labels) <= PICKED + 1:
        shorter = np.array([np.delete(labels, i) for i in range(len(labels))])
        found = np.unique(np.append(found, _combine(shorter, np.zeros(len(labels), np.uint64))))
    return found.view(np.int64)


def similarity(one: np.ndarray, other: np.ndarray, least: float) -> float:
    """Shingles that an alignment of two texts matches, as a share of all their shingles.

    Only matches inside the band that ``least`` leaves room for count.
    """
    small, large = sorted((len(one), len(other)))
    if not small or small < least * large:
        return 0.0
    _, here, there = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    near = np.abs(here - there) <= (1 / least - 1) * small + 1
    path = there[near][np.argsort(here[near])]
    if len(path) > 1 and (np.diff(path) < 0).any():
        ends: list[int] = []
        for place in path.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        matched = len(ends)
    else:
        matched = len(path)
    return matched / (small + large - matched)


def _sketches(docs: DataFrame) -> DataFrame:
    """node, length (shingles) and sketches of every distinct text with words."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        labels, bounds = shingles(batch.column("text"))
        found = [sketch(labels[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        offsets = np.cumsum([0] + [len(f) for f in found]).astype(np.int32)
        values = pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))
        columns = [batch.column("node"), pa.array(np.diff(bounds), pa.int64()), pa.ListArray.from_arrays(offsets, values)]
        return pa.RecordBatch.from_arrays(columns, ["node", "length", "sketches"])

    keyed = docs.select(text_key(docs).alias("node"), "text")
    return map_texts(keyed, "text", run, "node long, length long, sketches array<long>").dropDuplicates(["node"])


def _buckets(sketches: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Texts of every bucket of several (bucket, node, length), and its leader, which shares most buckets."""
    entries = sketches.select("node", "length", F.explode("sketches").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    entries = publish(entries.join(shared, "bucket"), f"{folder}/entries")
    ties = entries.groupBy("node").agg(F.sum("size").alias("ties"))
    leaders = entries.join(ties, "node").groupBy("bucket").agg(F.max(F.struct("ties", "node"))["node"].alias("leader"))
    return entries.drop("size"), publish(leaders, f"{folder}/leaders")


def _with_texts(wanted: DataFrame, docs: DataFrame, owners: DataFrame) -> DataFrame:
    """``wanted`` with the text of each node, read from one of its documents."""
    texts = docs.select("doc_id", text_key(docs).alias("key"), "text")
    owned = wanted.join(owners.select("node", F.col("doc_id").alias("owner")), "node")
    return owned.join(texts, (F.col("node") == F.col("key")) & F.col("owner").eqNullSafe(F.col("doc_id"))).select(*wanted.columns, "text")


def _links(docs: DataFrame, owners: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` whose texts align well enough: a, b."""
    members = pairs.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    asked = pairs.join(members, "leader").select("leader", F.pmod(F.xxhash64("node"), "blocks").alias("block"), "node")
    leading = members.select("leader", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("leader").alias("node"))
    rows = (
        _with_texts(asked.union(leading), docs, owners)
        .select("leader", "block", (F.col("node") != F.col("leader")).alias("member"), "node", "text")
        .repartition("leader", "block")
        .sortWithinPartitions("leader", "block", "member")
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, model = None, np.zeros(0, np.uint64)
        for batch in batches:
            for piece in slices(batch, "text"):
                labels, bounds = shingles(piece.column("text"))
                found = []
                for i, (leader, node) in enumerate(zip(piece.column("leader").to_pylist(), piece.column("node").to_pylist())):
                    mine = labels[bounds[i] : bounds[i + 1]]
                    if node == leader:
                        current, model = leader, mine.copy()
                    elif leader == current and similarity(model, mine, least) >= least:
                        found.append((leader, node))
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return rows.mapInArrow(align, "a long, b long")


@dataclass
class _Text:
    node: int
    component: int
    apart: bool  # from the group of the bucket's leader
    sketches: frozenset[int]
    labels: np.ndarray


class _Block:
    """Texts of one bucket, by their shingles."""

    def __init__(self, texts: list[_Text]) -> None:
        self.texts = texts
        self.lengths = np.array([len(t.labels) for t in texts])
        labels = np.concatenate([t.labels for t in texts])
        order = np.argsort(labels)
        self.labels, self.owner = labels[order], np.repeat(np.arange(len(texts)), self.lengths)[order]

    def links(self, text: _Text, bucket: int, least: float) -> Iterator[int]:
        """One similar text of each other group. A pair is only tried in the first bucket that it shares."""
        first, last = (np.searchsorted(self.labels, text.labels, side) for side in ("left", "right"))
        counts = last - first
        places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(self.owner[places], minlength=len(self.texts))
        joined = {text.component}
        for i in np.flatnonzero(shared / (self.lengths + len(text.labels) - shared) >= least):
            other = self.texts[i]
            if other.component in joined or (other.apart and other.node < text.node) or min(text.sketches & other.sketches) != bucket:
                continue
            if similarity(text.labels, other.labels, least) >= least:
                joined.add(other.component)
                yield other.node


def _open_buckets(entries: DataFrame, leaders: DataFrame, linked: DataFrame, folder: str) -> DataFrame:
    """Texts of the buckets that hold several groups, without their leaders: bucket, node,
    component, apart (from the leader's group), and the number of blocks to compare.

    Of buckets with the same texts only the first stays.
    """
    heads = leaders.join(linked.select(F.col("node").alias("leader"), F.col("component").alias("head")), "leader", "left")
    component = F.coalesce("component", "node")
    members = publish(
        entries.join(linked, "node", "left").join(heads, "bucket").where("node <> leader")
        .select("bucket", "node", "length", component.alias("component"), (component != F.coalesce("head", "leader")).alias("apart")),
        f"{folder}/members",
    )
    several = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("texts"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("same_texts"),
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("length") / BLOCK_SHINGLES)).alias("stored_blocks"),
        F.ceil(F.count_if("apart") / BLOCK).alias("query_blocks"),
    ).where("low < high")
    first = several.groupBy("texts", "same_texts").agg(F.min(F.struct("bucket", "stored_blocks", "query_blocks")).alias("first"))
    return members.join(first.select("first.*"), "bucket")


def _late_links(docs: DataFrame, owners: DataFrame, sketches: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Links of the texts apart from their leader's group with all others of their buckets: a, b."""
    hashed = F.xxhash64("node")
    every = lambda column: F.explode(F.sequence(F.lit(0).cast("long"), F.col(column) - 1))
    kept = ("node", "component", "apart")
    stored = members.select("bucket", F.pmod(hashed, "stored_blocks").alias("stored_block"), every("query_blocks").alias("query_block"), F.lit(0).alias("query"), *kept)
    queries = members.where("apart").select("bucket", every("stored_blocks").alias("stored_block"), F.pmod(hashed, "query_blocks").alias("query_block"), F.lit(1).alias("query"), *kept)
    group = ("bucket", "stored_block", "query_block")
    rows = _with_texts(stored.union(queries).join(sketches.select("node", "sketches"), "node"), docs, owners)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, texts, block = None, [], None
        for batch in batches:
            for piece in slices(batch, "text"):
                labels, bounds = shingles(piece.column("text"))
                columns = [piece.column(c).to_pylist() for c in (*group, "query", *kept, "sketches")]
                found = []
                for i, (*key, query, node, component, apart, own) in enumerate(zip(*columns)):
                    text = _Text(node, component, apart, frozenset(own), labels[bounds[i] : bounds[i + 1]].copy())
                    if key != current:
                        current, texts, block = key, [], None
                    if not query:
                        texts.append(text)
                    elif texts:
                        block = block or _Block(texts)
                        found += [(node, other) for other in block.links(text, key[0], least)]
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return rows.repartition(*group).sortWithinPartitions(*group, "query").mapInArrow(compare, "a long, b long")


def group(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row for each distinct (doc_id, text) of ``docs``: doc_id, node (of its text),
    class_id (smallest doc_id of its group), kept (the one that stands for the group)
    and copies (equal rows).

    Groups join equal texts, and texts that an alignment gives a similarity of ``least``
    or more. Null and empty texts are equal; texts without words only match equal ones.
    A null doc_id counts as the largest. No rows give no rows; other columns are ignored.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    rows = publish(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(docs).alias("node")).groupBy("doc_id", "node").agg(F.count("*").alias("copies")),
        f"{folder}/rows",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id"))["doc_id"]
    owners = rows.groupBy("node").agg(first.alias("doc_id"))
    sketches = publish(_sketches(docs), f"{folder}/sketches")
    entries, leaders = _buckets(sketches, folder)
    pairs = publish(entries.join(leaders, "bucket").where("node <> leader").select("leader", "node").distinct(), f"{folder}/pairs")
    linked = publish(components(publish(_links(docs, owners, pairs, least), f"{folder}/links")), f"{folder}/linked")
    members = publish(_open_buckets(entries, leaders, linked, folder), f"{folder}/open")
    late = publish(_late_links(docs, owners, sketches, members, least), f"{folder}/late")
    linked = components(late.union(linked.select("node", "component")))
    classes = owners.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    keepers = classes.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "node")).alias("keeper")
    )
    judged = classes.join(keepers, "component").select("node", F.col("keeper.doc_id").alias("class_id"), F.col("keeper.node").alias("kept_node"))
    kept = (F.col("node") == F.col("kept_node")) & F.col("doc_id").eqNullSafe(F.col("class_id"))
    return rows.join(judged, "node").select("doc_id", "node", "class_id", kept.alias("kept"), "copies")


def drop_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stand for their group, one for each, with all their columns."""
    kept = group(docs, least).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("node").alias("kept_text"), "copies")
    keyed = docs.select(F.struct("*").alias("doc"), docs["doc_id"].alias("own_id"), text_key(docs).alias("own_text"))
    rows = keyed.join(kept, (F.col("own_text") == F.col("kept_text")) & F.col("own_id").eqNullSafe(F.col("kept_id")))
    repeated = rows.where("copies > 1").dropDuplicates(["own_id", "own_text"])
    return rows.where("copies = 1").union(repeated).select("doc.*")
