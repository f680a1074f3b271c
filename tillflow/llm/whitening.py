"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows Y of a table are never squared into a covariance. Right vectors v and left
vectors u are found in turn from the products Yv and Y'u, each new one made orthogonal to all
before it. In their terms Y is a small bidiagonal matrix, whose singular values and vectors
give the components and deviations. Left vectors are as long as the table; they are kept as
combinations of Y's columns and rebuilt row by row, so that one pass over the table makes
both products and nothing longer than a row reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.settings import run_folder
from tillflow.sources.sinks import publish

SCALE, SHIFT = 1024, 100_000
# Left-over of a component, relative to the largest deviation, at which it counts as found.
TOLERANCE = 1e-14


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Whole-number vectors of a batch, one row each."""
    held = batch.column("x").cast(pa.large_binary())
    _, offsets, data = held.buffers()
    at = np.frombuffer(offsets, np.int64)[held.offset : held.offset + len(held) + 1]
    return np.frombuffer(data, "<i8", (at[-1] - at[0]) // 8, at[0]).reshape(len(held), -1)


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """vec_id and x = floor(1024 c) + 100000 for every entry c, as little-endian 64-bit binary.

    Vectors that are null or empty, hold a null or non-finite entry, or have another length than
    most vectors are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("embedding")
            sizes = np.asarray(held.value_lengths().fill_null(0)).astype(np.int64)
            flat = held.flatten().cast(pa.float64())
            values = flat.fill_null(np.nan).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            usable = (sizes > 0) & (bad[ends] == bad[ends - sizes])
            x = (np.floor(np.where(np.isfinite(values), values, 0) * SCALE) + SHIFT).astype("<i8")
            rows = [x[end - size : end].tobytes() for end, size in zip(ends[usable], sizes[usable])]
            ids = batch.column("vec_id").filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays([ids, pa.array(rows, pa.binary())], ["vec_id", "x"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = vectors.select("vec_id", "embedding").mapInArrow(convert, f"vec_id {kind}, x binary")
    stored = publish(found, run_folder(vectors.sparkSession, "whole_vectors"))
    lengths = stored.groupBy(F.octet_length("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return stored.where(F.octet_length("x") == lengths["length"]) if lengths else stored


def totals(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``measure`` over all batches of ``rows``; every batch gives a short vector of one length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    found = rows.select("x").mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in found.orderBy("at").collect()])


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def decompose(rows: DataFrame, mean: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of the centred rows and their right vectors, as columns.

    Where a start vector can't reach further directions, as with equal deviations, a new one
    orthogonal to all before goes on. Fewer than ``components`` come back if the rows have fewer.
    """
    width = len(mean)
    random = np.random.default_rng(7)
    right, left, returned = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    small, border = np.zeros((0, 0)), 0.0
    vector = random.standard_normal(width)
    vector /= np.linalg.norm(vector)
    while True:
        count = right.shape[1]
        direction = vector - border * left[:, -1] if count else vector

        def products(x: np.ndarray, direction=direction, left=left) -> np.ndarray:
            centred = x - mean
            image = centred @ direction
            return np.concatenate([[image @ image], (centred @ left).T @ image, centred.T @ image])

        found = totals(rows, products)
        overlap, back = found[1 : count + 1], found[count + 1 :]
        length = np.sqrt(max(found[0] - overlap @ overlap, 0.0))
        largest = max(np.linalg.norm(small, 2) if count else 0.0, length)
        right = np.column_stack([right, vector])
        grown = np.zeros((count + 1, count + 1))
        grown[:count, :count] = small
        if count:
            grown[count - 1, count] = border
        reached = length > TOLERANCE * largest
        grown[count, count] = length if reached else 0.0
        small = grown
        scale = 1 / length if reached else 0.0
        left = np.column_stack([left, (direction - left @ overlap) * scale])
        returned = np.column_stack([returned, (back - returned @ overlap) * scale])
        rest = _orthogonal(returned[:, -1] - small[-1, -1] * vector, right)
        border = float(np.linalg.norm(rest))
        if border <= TOLERANCE * largest:
            border, rest = 0.0, _orthogonal(random.standard_normal(width), right)
        outer, deviations, inner = np.linalg.svd(small)
        open_ends = border * np.abs(outer[-1, :components])
        complete = count + 1 == width
        if complete or (count + 1 > components and border and open_ends.max() <= TOLERANCE * deviations[0]):
            kept = deviations[:components] > 1e-10 * max(deviations[0], 1e-300)
            return deviations[:components][kept], (right @ inner.T)[:, :components][:, kept]
        vector = rest / np.linalg.norm(rest)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Coordinates of every vector along the main components, each with unit variance.

    ``vectors`` has vec_id and embedding. Entries become whole numbers first (``whole_numbers``,
    which also says what is left out). One row per vector and component: vec_id, component (from
    1, by falling variance), n (vectors in the fit), deviation (squared distance of the vector
    from the mean, times n squared, exact; null where a 64-bit number can't hold it), whitened,
    explained (the component's share of all variance) and identity_error (largest difference of
    the covariance of whitened from the identity). Components without variance are left out,
    so equal vectors, one vector alone or an empty table give no rows. Repeated rows count and stay.
    """
    rows = whole_numbers(vectors)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    first = totals(rows, lambda x: np.concatenate([[len(x)], x.sum(0)]), "long")
    nothing = vectors.sparkSession.createDataFrame([], schema)
    if not len(first):
        return nothing
    n, sums = int(first[0]), first[1:].astype(np.int64)
    mean = sums / n
    variance = totals(rows, lambda x: ((x - mean) ** 2).sum(0)).sum() / n
    if not variance:
        return nothing
    lengths, directions = decompose(rows, mean, components)
    deviations = lengths / np.sqrt(n)
    project, explained = directions / deviations, deviations**2 / variance
    size = len(deviations)

    def moments(x: np.ndarray) -> np.ndarray:
        z = (x - mean) @ project
        return np.concatenate([z.sum(0), (z.T @ z).ravel()]) / n

    found = totals(rows, moments)
    covariance = found[size:].reshape(size, size) - np.outer(found[:size], found[:size])
    error = float(np.abs(covariance - np.eye(size)).max())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            apart = n * x - sums
            exact = (apart.astype(float) ** 2).sum(1) < 2.0**62
            distance = pa.array(np.where(exact, (apart * apart).sum(1), 0), mask=~exact)
            each = np.repeat(np.arange(len(x)), size)
            columns = [
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n)),
                distance.take(pa.array(each)),
                pa.array(((x - mean) @ project).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in schema.split(", ")])

    return rows.mapInArrow(write, schema)
