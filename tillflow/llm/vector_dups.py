"""Link near-duplicate embeddings through a product-quantised inverted index.

Unit vectors lie in the list of their nearest coarse centroid, with their residual
coded by one small codebook per group of dimensions. A query looks into every list whose
border with its own list is near enough for a neighbour to lie behind it. There, table
lookups give the distance to each coded vector, which its known coding error turns into a
lower bound; what the bound can't rule out is compared exactly.

Two neighbours may differ by the whole allowed distance in any direction, also straight
across a border: embeddings often vary in few directions only. So every list whose border
is within that distance is looked into, and no link is lost. Where vectors spread evenly
these are most lists, so several lists lie on one shelf, and a query is sent once to each
shelf instead of once to each list.

Codebooks are fitted on a bounded sample; every vector is indexed and asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.graph import components
from tillflow.settings import run_folder
from tillflow.sources.sinks import publish

PARTS, CODES = 8, 64  # groups of dimensions, and codes for each
LIST_SIZE = 250  # vectors of a list, on average, while the sample has enough for every list
LEAST_SAMPLE = 40  # sampled vectors for each list
STORED_BLOCK, QUERY_BLOCK = 8192, 8192  # most vectors of a shelf, and queries that meet it in one task, on average
LEAST_BLOCKS = 8  # shelves, and blocks of queries, that also few vectors are dealt to
ROUNDING = 1e-6


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def cluster(points: np.ndarray, count: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Centres of a k-means clustering; at most one for each point."""
    centres = points[np.random.default_rng(seed).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Index:
    """Coarse centroids and the codebooks of their residuals, for unit vectors of one width."""

    lists: np.ndarray
    books: np.ndarray  # parts, codes, dimensions of a part
    reach: float  # distance that the least cosine allows

    @classmethod
    def fit(cls, units: np.ndarray, n_lists: int, least: float) -> Index:
        lists = cluster(units, n_lists)
        rest = units - lists[_squares(units, lists).argmin(1)]
        books = [cluster(part, CODES) for part in np.split(rest, PARTS, axis=1)]
        return cls(lists, np.array(books), float(np.sqrt(2 - 2 * least)) + ROUNDING)

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """List, residual codes and coding error of each vector, and which lists its neighbours can be in."""
        squares = _squares(units, self.lists)
        own = squares.argmin(1)
        rest = np.split(units - self.lists[own], PARTS, axis=1)
        codes = np.stack([_squares(part, book).argmin(1) for part, book in zip(rest, self.books)], 1)
        error = np.sqrt(sum(((part - book[code]) ** 2).sum(1) for part, book, code in zip(rest, self.books, codes.T)))
        apart = np.sqrt(_squares(self.lists, self.lists))[own]
        near = squares - squares[np.arange(len(own)), own][:, None] <= 2 * apart * self.reach + ROUNDING
        return own, codes.astype(np.uint8), error, near

    def candidates(self, queries: np.ndarray, of_list: int, codes: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Which coded vectors of a list each query can't rule out."""
        parts = np.split(queries - self.lists[of_list], PARTS, axis=1)
        total = np.zeros((len(codes), len(queries)), np.float32)
        for part, book, code in zip(parts, self.books, codes.T):
            total += _squares(book, part).astype(np.float32)[code]
        return (total <= ((self.reach + errors) ** 2 + 1e-4).astype(np.float32)[:, None]).T


def shelves(sizes: np.ndarray, most: int) -> np.ndarray:
    """Which shelves (columns) hold each list (rows), for lists of these sizes. Small lists
    share a shelf of at most ``most`` vectors; a larger list has several of its own."""
    held: list[tuple[int, int]] = []
    shelf, room = -1, 0
    for size in sizes.tolist():
        if size > room:
            parts = -(-size // most)
            held.append((shelf + 1, shelf + parts + 1))
            shelf, room = shelf + parts, most - size if parts == 1 else 0
        else:
            held.append((max(shelf, 0), max(shelf, 0) + 1))
            room -= size
    numbers = np.arange(max(shelf, 0) + 1)
    return np.array([(first <= numbers) & (numbers < end) for first, end in held])


def _units(rows: list[bytes], width: int) -> np.ndarray:
    vectors = np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), width)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _unpacked(near: pa.Array, n_lists: int) -> np.ndarray:
    """Which lists (columns) each row's neighbours can be in, from one bit for each list."""
    bits = np.frombuffer(b"".join(near.to_pylist()), np.uint8).reshape(len(near), -1)
    return np.unpackbits(bits, axis=1, count=n_lists).astype(bool)


def _distinct(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Usable vectors once each (node, vector as binary doubles, copies), and their width."""
    usable = vectors.where("node is not null").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // PARTS) * PARTS

    def pad(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.pad(np.array(v, float), (0, width - len(v))).tobytes() for v in batch.column("embedding").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary()), batch.column("copies")], ["node", "vector", "copies"])

    return usable.mapInArrow(pad, "node long, vector binary, copies long"), width


def _compare(index: Index, width: int, least: float):
    """Task function over rows sorted by group, stored vectors first: partial link counts and links that keep groups joined."""

    def joined(nodes: np.ndarray, others: np.ndarray, linked: np.ndarray) -> Iterator[tuple[int, int]]:
        """A link to the smallest node of its local component for every linked node."""
        rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        linked, nodes, others = linked[np.ix_(rows, columns)], nodes[rows], others[columns]
        most = np.iinfo(np.int64).max
        ones, twos = nodes.copy(), others.copy()
        while len(rows):
            new_ones = np.minimum(ones, np.where(linked, twos, most).min(1))
            new_twos = np.minimum(twos, np.where(linked, new_ones[:, None], most).min(0))
            if (new_ones == ones).all() and (new_twos == twos).all():
                break
            ones, twos = new_ones, new_twos
        yield from zip(nodes.tolist(), ones.tolist())
        yield from zip(others.tolist(), twos.tolist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, stored = None, {}
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("shelf", "query_block", "query", "list")], 1)
            cuts = np.flatnonzero(np.any(np.diff(keys, axis=0) != 0, axis=1)) + 1
            out: list[tuple[int, int, int]] = []
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                part = batch.slice(start, end - start)
                nodes, units = part.column("node").to_numpy(), _units(part.column("vector").to_pylist(), width)
                *key, query, of_list = keys[start].tolist()
                if group != key:
                    group, stored = key, {}
                if not query:
                    codes = np.frombuffer(b"".join(part.column("codes").to_pylist()), np.uint8).reshape(-1, PARTS)
                    found = [nodes, units, part.column("copies").to_numpy(), codes, part.column("error").to_numpy()]
                    stored[of_list] = [np.concatenate(x) for x in zip(stored[of_list], found)] if of_list in stored else found
                    continue
                near = _unpacked(part.column("near"), len(index.lists))
                for of_list, (others, vectors, copies, codes, errors) in stored.items():
                    asking = np.flatnonzero(near[:, of_list])
                    for at in range(0, len(asking), 512):
                        asked, own = units[asking[at : at + 512]], nodes[asking[at : at + 512]]
                        maybe = index.candidates(asked, of_list, codes, errors) & (own[:, None] != others)
                        rows, columns = np.nonzero(maybe)
                        linked = np.zeros(maybe.shape, bool)
                        for k in range(0, len(rows), 50_000):
                            r, c = rows[k : k + 50_000], columns[k : k + 50_000]
                            linked[r, c] = np.einsum("ij,ij->i", asked[r], vectors[c]) >= least
                        if linked.any():
                            out += [(int(n), int(n), int(c)) for n, c in zip(own, linked @ copies) if c]
                            out += [(a, b, 0) for a, b in joined(own, others, linked) if a != b]
            yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.int64()) for k in range(3)], ["a", "b", "links"])

    return run


def link(vectors: DataFrame, least: float = 0.9, sample: int = 20_000) -> DataFrame:
    """The links of every row of ``vectors`` (vec_id, embedding) by cosine of ``least`` or more.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest vec_id
    reachable by links) and kept (whether the row has that id). Vectors that are null,
    empty or zero, or hold a null or non-finite component, link with nothing; a shorter
    vector counts as filled up with zeros. Equal vectors are linked. The index is fitted
    on ``sample`` vectors chosen by hash. No rows give no rows; other columns are ignored.
    """
    folder = run_folder(vectors.sparkSession, "vector-links")
    parts = F.col("embedding").cast("array<double>")
    bad = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    zero = ~F.exists(parts, lambda x: x != 0)
    node = F.when(F.col("embedding").isNotNull() & ~bad & ~zero, F.xxhash64(parts))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), node.alias("node"), parts.alias("embedding"))
    distinct, width = _distinct(rows)
    distinct = publish(distinct, f"{folder}/distinct")
    count = distinct.count()
    alone = F.col("vec_id").alias("component_id")
    single = rows.where("node is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), alone, F.lit(True).alias("kept"))
    if not count:
        return single
    chosen = [r[0] for r in distinct.select("vector").orderBy(F.xxhash64(F.lit(1), "node"), "node").limit(sample).collect()]
    n_lists = min(-(-count // LIST_SIZE), max(1, len(chosen) // LEAST_SAMPLE))
    index = Index.fit(_units(chosen, width), n_lists, least)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                own, codes, error, near = index.encode(_units(part.column("vector").to_pylist(), width))
                bits = pa.array([n.tobytes() for n in np.packbits(near, axis=1)], pa.binary())
                columns = [*part.columns, pa.array(own, pa.int32()), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error), bits]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "list", "codes", "error", "near"])

    schema = "node long, vector binary, copies long, list int, codes binary, error double, near binary"
    placed = publish(distinct.mapInArrow(place, schema), f"{folder}/index")
    sizes = np.zeros(len(index.lists), np.int64)
    for of_list, size in placed.groupBy("list").count().collect():
        sizes[of_list] = size
    holds = shelves(sizes, min(STORED_BLOCK, -(-count // LEAST_BLOCKS)))
    first, parts_of = holds.argmax(1), holds.sum(1)

    def shelve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_list = batch.column("list").to_numpy()
            shelf = first[of_list] + batch.column("node").to_numpy() % parts_of[of_list]
            reached = _unpacked(batch.column("near"), len(holds)).astype(np.float32) @ holds.astype(np.float32) > 0
            columns = [pa.array(shelf, pa.int32()), pa.array([np.flatnonzero(r) for r in reached], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "shelf", "reached"])

    shelved = placed.mapInArrow(shelve, f"{schema}, shelf int, reached array<int>")
    query_blocks = max(LEAST_BLOCKS, -(-count // QUERY_BLOCK))
    own = shelved.select(
        "shelf", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"), F.lit(0).alias("query"), "list",
        "node", "vector", "copies", "codes", "error", F.lit(None).cast("binary").alias("near"),
    )
    queries = shelved.select(
        F.explode("reached").alias("shelf"), F.pmod(F.xxhash64("node"), F.lit(query_blocks)).cast("int").alias("query_block"), F.lit(1).alias("query"), F.lit(-1).alias("list"),
        "node", "vector", F.lit(0).cast("long").alias("copies"), F.lit(None).cast("binary").alias("codes"), F.lit(0.0).alias("error"), "near",
    )
    group = ("shelf", "query_block")
    compared = publish(
        own.union(queries).repartition(*group).sortWithinPartitions(*group, "query", "list").mapInArrow(_compare(index, width, least), "a long, b long, links long"),
        f"{folder}/compared",
    )
    links = compared.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = components(compared.where("a <> b").select("a", "b"))
    classes = rows.where("node is not null").select("vec_id", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = classes.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (
        classes.join(smallest, "component")
        .join(distinct.select("node", "copies"), "node")
        .join(links, "node", "left")
        .select(
            "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"), "component_id",
            F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
        .union(single)
    )
