"""Whitening of embeddings onto the directions in which they vary most.

The covariance matrix is never formed.  A block of trial directions goes through passes over
the centred vectors, each of which multiplies the block by the covariance.  A Chebyshev
recurrence over such passes damps the directions of small variance; QR and a Rayleigh-Ritz
step then turn the block towards single eigenvectors, until their residuals certify them.
The driver holds no more than the block, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.llm.frames import rows_of, stored

COMPONENTS = 32
#: Directions carried besides those wanted; the more there are, the fewer passes it takes.
GUARD = 16
DEGREE = 14
TOLERANCE = 1e-13
MAX_ROUNDS = 60
_BLOCK = 2048
_MERGERS = 16


def sound(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))


def _chebyshev(multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, top: float, edge: float, degree: int) -> np.ndarray:
    """`block` times a Chebyshev polynomial that stays small for eigenvalues from 0 to `edge`, scaled to 1 near `top`."""
    half = edge / 2
    first = half / (top - half)
    scale = first
    before, now = block, (product - half * block) * (scale / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (multiply(now) - half * now) * (2 * after / half) - scale * after * before
        scale = after
    return now


def leading_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int = COMPONENTS, guard: int = GUARD, degree: int = DEGREE, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    `multiply` gives the matrix times a block of columns.  Each pair's residual is at most
    `tolerance` times the largest eigenvalue.  Directions without variance are left out.
    """
    block, _ = np.linalg.qr(np.random.default_rng(11).standard_normal((size, min(size, wanted + guard))))
    for _ in range(MAX_ROUNDS):
        product = multiply(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * values, axis=0)[:wanted].max(initial=0)
        if residual <= tolerance * max(values[0], 0):
            found = np.flatnonzero(values[:wanted] > 1e-12 * values[0])
            return values[found], block[:, found]
        edge = max(values[-1], 1e-6 * values[0])
        block, _ = np.linalg.qr(_chebyshev(multiply, block, product, values[0], edge, degree))
    raise ArithmeticError(f"eigenvectors not certified after {MAX_ROUNDS} rounds: residual {residual / values[0]:.1e} of the largest eigenvalue")


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], columns: int) -> np.ndarray:
    """The sum of `part` over all blocks of centred vectors: added up in each task, then in a few, then here."""

    def add(batches):
        total = None
        for batch in batches:
            for (data,) in rows_of(batch):
                total = part(np.frombuffer(data).reshape(-1, columns)) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    def merge(batches):
        parts = [np.frombuffer(data) for batch in batches for (data,) in rows_of(batch)]
        if parts:
            yield pa.RecordBatch.from_pydict({"sums": [np.sum(parts, axis=0).tobytes()]})

    partial = blocks.mapInArrow(add, "sums binary")
    if blocks.rdd.getNumPartitions() > 4 * _MERGERS:
        partial = partial.repartition(_MERGERS).mapInArrow(merge, "sums binary")
    return np.sum([np.frombuffer(row["sums"]) for row in partial.collect()], axis=0)


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """Every vector of whole numbers in up to `components` uncorrelated directions of variance 1.

    Returns a row per vector and component, numbered from 1 by falling variance: vec_id,
    component, n (vectors used), deviation (the sum over entries of (n * entry - total)**2,
    exact; null if beyond a long), whitened, explained (the component's share of the total
    variance) and identity_error (how far the covariance of `whitened` is from the identity
    matrix, at most).

    Null vectors must be left out before.  A shorter vector ends in zeros, repeated rows all
    count, and a row without an id is kept.  Where all vectors are equal, or there are none,
    nothing varies and the result is empty.
    """
    source = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    n = source.count()
    sums = source.select(F.posexplode("vector").alias("place", "entry")).groupBy("place").agg(F.sum("entry").alias("total")).orderBy("place").collect()
    columns, totals = len(sums), np.array([row["total"] for row in sums], np.int64)
    # Whole numbers near the mean go first, exactly; what is left of the mean is below one.
    middle = totals // max(n, 1)
    rest = totals - n * middle
    mean = rest / max(n, 1)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not columns:
        return source.sparkSession.createDataFrame([], schema)

    def matrices(batches):
        """The ids and the vectors, less `middle`, in blocks."""
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(start, _BLOCK)
                lists = part.column(1)
                lengths = np.diff(lists.offsets.to_numpy())
                entries = lists.flatten().to_numpy()
                whole = np.zeros((part.num_rows, columns), np.int64)
                whole[np.arange(columns) < lengths[:, None]] = entries
                yield part.column(0), whole - middle

    def centred(batches):
        for _, whole in matrices(batches):
            x = whole - mean
            yield pa.RecordBatch.from_pydict({"rows": [x.tobytes()], "spread": [float((x * x).sum())]})

    blocks = stored(source.mapInArrow(centred, "rows binary, spread double"))
    variance = blocks.agg(F.sum("spread")).first()[0] / n
    blocks = blocks.select("rows").persist(StorageLevel.MEMORY_AND_DISK)

    def multiply(directions: np.ndarray) -> np.ndarray:
        return _summed(blocks, lambda x: x.T @ (x @ directions), columns).reshape(directions.shape) / n

    values, directions = leading_eigenpairs(multiply, columns, components)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max(initial=0)) if len(values) else 0.0
    blocks.unpersist()
    if not len(values):
        return source.sparkSession.createDataFrame([], schema)
    explained = values / variance

    def project(batches):
        for ids, whole in matrices(batches):
            # Sums of longs wrap around, so they are exact wherever the true sum fits.
            apart = n * whole - rest
            deviation = pa.array((apart * apart).sum(1), mask=((n * (whole - mean)) ** 2).sum(1) >= 2.0**63)
            rows, k = len(whole), len(values)
            each = np.repeat(np.arange(rows), k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": ids.take(pa.array(each)), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), rows), "n": np.full(rows * k, n),
                "deviation": deviation.take(pa.array(each)), "whitened": ((whole - mean) @ scaled).ravel(),
                "explained": np.tile(explained, rows), "identity_error": np.full(rows * k, error),
            })

    return source.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All sound embeddings in 32 uncorrelated directions, with entries in whole 64ths."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").where(sound(F.col("embedding")))
    return whiten(vectors.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("vector")))
