"""Remove passages that occur more than once, with suffix trees split by prefix.

A passage counts as repeated if a window of so many words starts at two places of the
corpus. In a suffix tree of all word positions these are the leaves below inner nodes
at least that deep. The tree is never built whole:

1. Every window has an anchor, the word group with the smallest hash inside it. Equal
   windows have equal anchors, so windows whose anchor occurs once are leaves, and only
   anchors, one for some dozen words, are counted over the whole corpus.
2. The prefix of a window up to its anchor, of varying length, says which subtree holds
   it. Subtrees whose prefixes end in the same anchor share their text and stay together.
   Those with few anchors are built in memory, many of them per task; their deep inner
   nodes are the maximal repeats.
3. An anchor with too many places for one task is split by the longest prefix, the whole
   window. Such a prefix is an inner node itself, so counting its places is enough. Short
   runs of windows that are equal as a whole are counted as one.

Equal texts are handled once: all their windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import Words, map_texts, mix, read_words, text_key
from tillflow.settings import run_folder
from tillflow.sources.sinks import publish

WINDOW = 35
GROUP = 8  # words of an anchor
PREFIX_LIMIT = 2000  # places of an anchor whose subtree is built in memory
TREE_PREFIXES = 8000  # anchor places in the subtrees of one task's table
SLOTS = 64  # that one anchor's places are spread over
PLACE_BITS = np.uint64(26)


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: first window, number of windows, hash of the anchor."""
    hashes, _ = words.sequences(GROUP)
    places = np.arange(len(hashes), dtype=np.uint64)
    order, bits = hashes >> PLACE_BITS, PLACE_BITS
    if len(hashes) >> int(PLACE_BITS):
        # The order of hashes, not their values, leaves room for the places of a huge text.
        order, bits = np.unique(order, return_inverse=True)[1].astype(np.uint64), np.uint64(32)
    lowest = (order << bits) | places
    span, groups = 1, window - GROUP + 1
    while span * 2 <= groups:
        lowest = np.minimum(lowest, np.append(lowest[span:], np.full(min(span, len(lowest)), ~np.uint64(0))))
        span *= 2
    rest = groups - span
    if rest:
        lowest = np.minimum(lowest, np.append(lowest[rest:], np.full(min(rest, len(lowest)), ~np.uint64(0))))
    at = np.flatnonzero(np.arange(len(hashes)) + window <= np.repeat(words.bounds[1:], words.counts))
    anchor = (lowest[at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    opens = np.flatnonzero(np.diff(anchor, prepend=-1) != 0)
    return at[opens], np.diff(np.append(opens, len(at))), hashes[anchor[opens]].view(np.int64)


def _anchor_table(docs: DataFrame, window: int) -> DataFrame:
    """One row for each distinct text: node, n_words and its runs of windows."""
    names = ("anchors", "starts", "sizes")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = read_words(batch.column("text"))
        starts, sizes, anchors = _anchors(words, window)
        offsets = pa.array(np.searchsorted(starts, words.bounds), pa.int32())
        local = starts - words.bounds[words.text_of[starts]]
        columns = [pa.ListArray.from_arrays(offsets, pa.array(v, t)) for v, t in ((anchors, pa.int64()), (local, pa.int32()), (sizes, pa.int32()))]
        return pa.RecordBatch.from_arrays([batch.column("node"), pa.array(words.counts, pa.int64()), *columns], ["node", "n_words", *names])

    keyed = docs.select(text_key(docs).alias("node"), "text")
    schema = "node long, n_words long, anchors array<long>, starts array<int>, sizes array<int>"
    return map_texts(keyed, "text", run, schema).dropDuplicates(["node"])


def _suspects(docs: DataFrame, texts: DataFrame, owners: DataFrame) -> DataFrame:
    """Texts with an anchor that occurs elsewhere: node, text and those runs, with the anchor's places."""
    runs = texts.select("node", F.explode(F.arrays_zip("anchors", "starts", "sizes")).alias("run")).select(
        "node", F.col("run.anchors").alias("anchor"), F.col("run.starts").alias("start"), F.col("run.sizes").alias("size")
    )
    # Places of a frequent anchor are spread over slots, each of which learns the count of all.
    runs = runs.withColumn("slot", F.pmod("node", F.lit(SLOTS)))
    by_slot = runs.groupBy("anchor", "slot").agg(F.count("*").alias("places"))
    places = by_slot.groupBy("anchor").agg(F.sum("places").alias("places"), F.collect_list("slot").alias("slots")).where("places > 1")
    of_text = runs.join(places.select("anchor", "places", F.explode("slots").alias("slot")), ["anchor", "slot"]).groupBy("node").agg(F.collect_list(F.struct("anchor", "start", "size", "places")).alias("runs"))
    own = docs.select(text_key(docs).alias("node"), F.col("doc_id").cast("long").alias("own_id"), "text")
    wanted = of_text.join(owners.select("node", "doc_id"), "node")
    return own.join(wanted, (own["node"] == wanted["node"]) & own["own_id"].eqNullSafe(wanted["doc_id"])).select(own["node"], "text", "runs")


def _split(suspects: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Windows of rare anchors as word hashes of each run; of frequent anchors as their whole prefix."""
    frequent = F.filter("runs", lambda r: r["places"] > PREFIX_LIMIT)
    rare = F.filter("runs", lambda r: r["places"] <= PREFIX_LIMIT)

    def of_runs(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, pa.StructArray]:
        words, runs = read_words(batch.column("text")), batch.column("runs")
        owner = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(zero_copy_only=False))
        found = runs.flatten()
        return words, owner, found.field("start").to_numpy() + words.bounds[owner], found

    def branches(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, owner, first, found = of_runs(batch)
        ends = first + found.field("size").to_numpy() + window - 1
        parts = [words.hashes[a:b].tobytes() for a, b in zip(first, ends)]
        columns = [found.field("anchor"), batch.column("node").take(pa.array(owner)), found.field("start"), pa.array(parts, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "node", "start", "words"])

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, owner, first, found = of_runs(batch)
        sizes = found.field("size").to_numpy()
        run = np.repeat(np.arange(len(sizes)), sizes)
        at = first[run] + np.arange(len(run)) - (np.cumsum(sizes) - sizes)[run]
        prefixes = words.sequences(window)[0][at]
        # Text decides where a run is cut, so that equal passages give equal pieces.
        opens = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (prefixes % np.uint64(8) == 0))
        ends = np.append(opens[1:], len(run))[: len(opens)]
        pieces = mix(mix(prefixes[opens] + (ends - opens).astype(np.uint64)) + prefixes[ends - 1])
        offsets = pa.array(np.append(opens, len(run)), pa.int32())
        columns = [
            pa.array(pieces.view(np.int64)), batch.column("node").take(pa.array(owner[run[opens]])),
            pa.array(at[opens] - words.bounds[owner[run[opens]]], pa.int32()), pa.ListArray.from_arrays(offsets, pa.array(prefixes.view(np.int64))),
        ]
        return pa.RecordBatch.from_arrays(columns, ["piece", "node", "start", "prefixes"])

    few = map_texts(suspects.select("node", "text", rare.alias("runs")).where("size(runs) > 0"), "text", branches, "anchor long, node long, start int, words binary")
    many = map_texts(suspects.select("node", "text", frequent.alias("runs")).where("size(runs) > 0"), "text", whole, "piece long, node long, start int, prefixes array<long>")
    return few, many


def suffix_tree(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix tree of several word sequences that follow each other in ``words``.

    ``sizes`` has the words of each. Returns the leaves, positions in the order of their
    suffixes, and for each leaf the depth in words of the inner node where it parts from the
    leaf before it. Suffixes end with their sequence.
    """
    bounds = np.cumsum(sizes)
    # An end mark of its own after each sequence: no two suffixes are equal, none runs on.
    text = np.insert(np.unique(words, return_inverse=True)[1], bounds, len(words) + np.arange(len(sizes)))
    levels, reach = [text.astype(np.uint64)], 1
    while reach <= sizes.max(initial=0):
        names = levels[-1]
        after = np.append(names[reach:], np.zeros(min(reach, len(names)), np.uint64))
        levels.append(np.unique((names << np.uint64(32)) | after, return_inverse=True)[1].astype(np.uint64))
        reach *= 2
    leaves = np.argsort(levels[-1])
    leaves = leaves[text[leaves] < len(words)]
    depth = np.zeros(len(leaves), np.int64)
    for level in range(len(levels) - 2, -1, -1):
        names = levels[level]
        depth[1:] += (names[leaves[1:] + depth[1:]] == names[leaves[:-1] + depth[1:]]).astype(np.int64) << level
    return leaves - np.searchsorted(bounds + np.arange(len(sizes)), leaves), depth


def maximal_repeats(words: np.ndarray, sizes: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lengths of repeats of ``shortest`` words or more in the sequences of ``words``.

    The deepest inner node above a leaf is the longest repeat that starts there. Those that
    only continue the repeat of the word before are left out.
    """
    leaves, depth = suffix_tree(words, sizes)
    longest = np.zeros(len(words) + 1, np.int64)
    longest[leaves] = np.maximum(depth, np.append(depth[1:], 0)[: len(depth)])
    at = np.flatnonzero((longest >= shortest) & (longest >= np.roll(longest, 1)))
    return at, longest[at]


def _tree(table: pa.Table, window: int) -> pa.Table:
    """Maximal repeats of all subtrees in ``table``: node, start and size (windows)."""
    table = table.combine_chunks()
    parts = table.column("words").to_pylist()
    sizes = np.array([len(part) // 8 for part in parts])
    at, lengths = maximal_repeats(np.frombuffer(b"".join(parts), np.uint64), sizes, window)
    ends = np.cumsum(sizes)
    owner = np.searchsorted(ends, at, "right")
    nodes, starts = table.column("node").to_numpy(), table.column("start").to_numpy()
    columns = [
        pa.array(nodes[owner], pa.int64()), pa.array(starts[owner] + at - (ends - sizes)[owner], pa.int32()), pa.array(lengths - window + 1, pa.int32()),
    ]
    return pa.Table.from_arrays(columns, ["node", "start", "size"])


def _frequent(many: DataFrame) -> DataFrame:
    """Repeated windows among those split by their whole prefix: node and runs of start and size.

    A text that says one thing over and over gives one row for all places of a piece.
    """
    own = many.groupBy("piece", "node").agg(
        F.collect_list(F.struct("start", F.size("prefixes").alias("size"))).alias("runs"), F.first("prefixes").alias("prefixes")
    )
    first = F.first(F.struct("node", F.col("runs")[0]["start"].alias("start"), "prefixes"))
    pieces = own.groupBy("piece").agg(F.sum(F.size("runs")).alias("places"), first.alias("one"))
    windows = pieces.select("places", "one.node", "one.start", F.posexplode("one.prefixes").alias("step", "prefix"))
    nodes = windows.groupBy("prefix").agg(F.sum("places").alias("leaves")).where("leaves > 1").select("prefix")
    run = F.struct((F.col("start") + F.col("step")).alias("start"), F.lit(1).alias("size"))
    single = windows.where("places = 1").join(nodes, "prefix").groupBy("node").agg(F.collect_list(run).alias("runs"))
    equal = own.join(pieces.where("places > 1").select("piece"), "piece")
    return equal.select("node", "runs").union(single)


def cleaned_texts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What is left of every distinct text of ``docs`` (doc_id, text) that holds a
    repeated window: node (its ``text_key``), n_removed (words) and kept (the other words,
    joined by spaces).

    Each word inside a window of ``window`` words whose sequence also starts anywhere
    else goes, at every place, the first included. Null and shorter texts have no window;
    a text that several rows hold goes whole. Texts without repeats have no row; no rows
    give no rows; other columns are ignored.
    """
    if window < GROUP:
        raise ValueError(f"a window has {GROUP} words at least")
    folder = run_folder(docs.sparkSession, "repeats")
    texts = publish(_anchor_table(docs, window), f"{folder}/anchors")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").cast("long").alias("doc_id")))
    owners = publish(
        docs.select("doc_id", text_key(docs).alias("node")).groupBy("node").agg(first["doc_id"].alias("doc_id"), F.count("*").alias("copies")),
        f"{folder}/owners",
    )
    suspects = publish(_suspects(docs, texts, owners), f"{folder}/suspects")
    few, many = _split(suspects, window)
    total = suspects.agg(F.sum(F.size("runs"))).first()[0] or 0
    subtree = F.pmod(F.xxhash64("anchor"), F.lit(total // TREE_PREFIXES + 1)).alias("subtree")
    built = few.select(subtree, "node", "start", "words").groupBy("subtree").applyInArrow(lambda table: _tree(table, window), "node long, start int, size int")
    of_trees = built.groupBy("node").agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    runs = of_trees.union(_frequent(many)).groupBy("node").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    once = owners.where("copies = 1").select("node")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("runs")):
                words = text.encode().split()
                edges = np.zeros(len(words) + 1, np.int64)
                start, size = (found.values.field(name).to_numpy() for name in ("start", "size"))
                np.add.at(edges, start, 1)
                np.add.at(edges, start + size + window - 1, -1)
                stays = np.cumsum(edges)[:-1] == 0
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(w for w, s in zip(words, stays.tolist()) if s).decode())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["node", "n_removed", "kept"])

    partly = suspects.select("node", "text").join(runs, "node").join(once, "node").mapInArrow(clean, "node long, n_removed long, kept string")
    wholly = texts.where(F.col("n_words") >= window).join(owners.where("copies > 1"), "node").select("node", F.col("n_words").alias("n_removed"), F.lit("").alias("kept"))
    return partly.union(wholly)


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without repeated passages; texts that lose none stay as they are."""
    cleaned = cleaned_texts(docs, window).select(F.col("node").alias("cleaned_key"), F.col("kept").alias("cleaned_text"))
    rows = docs.select(F.struct("*").alias("doc"), text_key(docs).alias("own_key"))
    joined = rows.join(cleaned, F.col("own_key") == F.col("cleaned_key"), "left")
    return joined.select(F.col("doc").withField("text", F.coalesce("cleaned_text", "doc.text")).alias("doc")).select("doc.*")
