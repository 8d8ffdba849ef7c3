"""Whitening of embeddings: uncorrelated components of variance one.

Spark adds up sums and centred products of all vectors; what reaches the driver is
one square matrix, whose size depends on the vectors' length alone.  It is split by
spectral divide and conquer: the polar factor of the covariance less a shift has
eigenvalues 1 and -1, which gives a projector to the components above the shift and
one to those below.  Both parts are split again until single components are left.
The components are then sent to all tasks, which project every vector on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlsmith.session import settled

EPSILON = float(np.finfo(float).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by the dynamically weighted Halley iteration."""
    x, eye = a / np.linalg.norm(a), np.eye(len(a))
    least = EPSILON
    for _ in range(12):
        d = np.cbrt(4 * (1 - least**2) / least**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - least**2) / (least**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[: len(a)] @ basis[len(a) :].T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        least = min(1.0, least * (p + q * least**2) / (1 + r * least**2))
        if moved < 1e-8 and least > 1 - 1e-8:
            break
    return x


def _halves(a: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the parts with greater and smaller eigenvalues; none if all are equal up to ``limit``."""
    middle, spread = np.trace(a) / len(a), np.linalg.norm(a - np.trace(a) / len(a) * np.eye(len(a)))
    if spread <= limit:
        return None
    draw, best = np.random.default_rng(len(a)), None
    # The mean lies between the extreme eigenvalues; the median of the diagonal divides more evenly.
    for shift in (float(np.median(np.diag(a))), middle, *(middle + spread / len(a) * draw.uniform(-0.5, 0.5, 8))):
        projector = (polar_factor(a - shift * np.eye(len(a))) + np.eye(len(a))) / 2
        above = round(float(np.trace(projector)))
        if not 0 < above < len(a):
            continue
        basis = np.linalg.qr(projector @ draw.normal(size=(len(a), above)))[0]
        basis = np.linalg.qr(projector @ basis, mode="complete")[0]
        upper, lower = basis[:, :above], basis[:, above:]
        leak = np.linalg.norm(upper.T @ a @ lower)
        if best is None or leak < best[0]:
            best = leak, upper, lower
        if leak <= limit:
            break
    return best and best[1:]


def components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues, falling, and their unit eigenvectors as columns."""
    limit = 8 * EPSILON * np.linalg.norm(covariance)
    found: list[np.ndarray] = []
    open_parts = [np.eye(len(covariance))]
    while open_parts and sum(b.shape[1] for b in found) < most:
        basis = open_parts.pop()
        part = basis.T @ covariance @ basis
        halves = _halves((part + part.T) / 2, limit) if basis.shape[1] > 1 else None
        if halves is None:
            found.append(basis)
        else:
            open_parts += [basis @ halves[1], basis @ halves[0]]
    vectors = np.hstack(found) if found else np.empty((len(covariance), 0))
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")[:most]
    return values[order], vectors[:, order]


def usable(vector: Column) -> Column:
    """True for vectors with entries, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def in_steps(vector: Column, steps: int = 64, below_zero: int = 1_000_000) -> Column:
    """Entries counted in steps of 1 / ``steps``, from ``below_zero`` steps under zero.

    Sums of whole numbers are exact, so they don't depend on how rows are spread over tasks.
    """
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + F.lit(below_zero).cast("long"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all vectors of a task."""
    total, n = 0, 0
    for batch in batches:
        if batch.num_rows:
            total, n = total + _matrix(batch).sum(0), n + batch.num_rows
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total])], ["n", "total"])


def _products(mean: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch) - mean
                total += centred.T @ centred
        yield _lines(np.arange(len(mean)), total)

    return run


def _lines(line: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(line, pa.int32()), pa.array(list(values), pa.list_(pa.float64()))], ["line", "vector"])


def _lines_added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the matrix lines that meet in a task; it holds each line once."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        if batch.num_rows:
            for line, values in zip(batch.column("line").to_pylist(), _matrix(batch)):
                totals[line] = totals.get(line, 0) + values
    if totals:
        yield _lines(np.array(list(totals)), np.array(list(totals.values())))


def sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each dimension, exact for whole numbers."""
    kind = rows.schema["vector"].dataType.simpleString()
    parts = settled(rows.select("vector").mapInArrow(_added, f"n long, total {kind}"), "sums")
    n = parts.agg(F.sum("n")).first()[0] or 0
    totals = parts.select(F.posexplode("total").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).orderBy("at").collect()
    return n, np.array([r.x for r in totals])


def covariance(rows: DataFrame, n: int, total: np.ndarray) -> np.ndarray:
    """Covariance of all vectors with divisor ``n``, centred before multiplying."""
    parts = rows.select("vector").mapInArrow(_products(total / n), "line int, vector array<double>")
    lines = parts.repartition("line").mapInArrow(_lines_added, "line int, vector array<double>").collect()
    found = np.array([r.vector for r in sorted(lines, key=lambda r: r.line)])
    return (found + found.T) / (2 * n)


class Whitening(NamedTuple):
    """What all vectors have in common: ``explained`` is each component's share of the variance."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray


def fitted(rows: DataFrame, most: int = 32) -> Whitening | None:
    """Up to ``most`` components of all ``vector`` rows; none without rows.

    Directions in which the vectors don't vary have no component.
    """
    n, total = sums(rows)
    if not n:
        return None
    spread = covariance(rows, n, total)
    values, vectors = components(spread, most)
    varied = values > len(total) * EPSILON * max(values[0], np.abs(total / n).max() ** 2 * EPSILON)
    return Whitening(n, total, values[varied], vectors[:, varied], values[varied] / max(np.trace(spread), EPSILON))


def _projected(fit: Whitening):
    scale = fit.vectors / np.sqrt(fit.values)
    greatest = np.iinfo(np.int64).max

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                apart = fit.n * x - fit.total
                too_far = (apart.astype(float) ** 2).sum(1) > 0.999 * greatest
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array((apart**2).sum(1), mask=too_far), pa.array(list((x - fit.total / fit.n) @ scale), pa.list_(pa.float64()))],
                    ["id", "deviation", "vector"],
                )

    return run


def whitened(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", most: int = 32) -> DataFrame:
    """One row per usable vector and component, with the whitened coordinate.

    Columns: id, ``component`` (from 1, by falling variance), ``n`` vectors in all,
    ``deviation`` (squared distance of n times the vector from the sum of all; null
    beyond 64 bits), ``whitened``, ``explained`` and ``identity_error``, which is how
    far the covariance of the result is from that of uncorrelated components.

    Left out are vectors that are null or empty or have entries that are null or not
    finite, and those whose length is not the most frequent one (the shorter, on a
    tie).  Repeated rows count as often as they come.  An empty table, or vectors that
    are all equal, give no rows.
    """
    vector = F.col(f"`{vector_column}`")
    rows = embeddings.select(F.col(f"`{id_column}`").alias("id"), vector.alias("vector")).where(usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (length.length if length else 0)).select("id", in_steps(F.col("vector")).alias("vector"))
    fit, kind = fitted(rows, most), rows.schema["id"].dataType.simpleString()
    if fit is None or not len(fit.values):
        return embeddings.sparkSession.createDataFrame([], f"`{id_column}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    results = settled(rows.mapInArrow(_projected(fit), f"id {kind}, deviation long, vector array<double>"), "whitened")
    error = float(np.abs(covariance(results, *sums(results)) - np.eye(len(fit.values))).max())
    explained = F.array(*map(F.lit, fit.explained.tolist()))
    return results.select("id", "deviation", F.posexplode("vector").alias("at", "whitened")).select(
        F.col("id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
