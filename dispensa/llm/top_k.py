"""Exact search for the vectors of the highest inner product, with pivots that rule most out.

Every vector's distances to a few pivot vectors are computed once.  By the triangle
inequality they bound its distance to a query from below, and so their inner product from
above.  Candidates are scored in the order of that bound, until no bound reaches the
scores found.  Queries meet candidates in blocks, one pair of blocks at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensa.llm.frames import batches_of, rows_of, sorted_groups
from dispensa.session import materialize

N_PIVOTS = 24
PIVOT_SAMPLE = 512
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 2048
_STEP = 256


def whole_units(vector: Column, units: int = 256) -> Column:
    """Each component in whole units, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * units))


def spread_pivots(sample: np.ndarray, n: int = N_PIVOTS) -> np.ndarray:
    """Up to `n` vectors of the sample, each as far as possible from those before it."""
    if not len(sample):
        return sample
    chosen, nearest = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(n, len(sample)):
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


def best_in_block(query: np.ndarray, to_pivots: np.ndarray, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray, norms: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The `k` highest (score, vec_id) of a block, ties to smaller ids.

    `table` holds the distances of the block's vectors to the pivots.
    """
    apart = np.abs(table - to_pivots).max(1)
    bounds = (float(query @ query) + norms - apart**2) / 2
    bounds += 1e-9 * (np.abs(bounds) + norms) + 1e-6
    order = np.argsort(-bounds)
    best: list[tuple[int, int]] = []
    for start in range(0, len(order), _STEP):
        at = order[start : start + _STEP]
        if len(best) == k and -best[-1][0] > bounds[at[0]]:
            break
        scores = vectors[at] @ query
        best = sorted([*best, *zip((-scores).tolist(), ids[at].tolist())])[:k]
    return [(-score, vec_id) for score, vec_id in best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The `k` vectors of the highest inner product for each query: (query_id, rank, vec_id, score).

    Components count in whole 256ths, so scores are exact integers.  A query isn't its own
    candidate; ties go to smaller ids.  Vectors that are null, or hold a null or non-finite
    component, and rows without an id take no part; rows that repeat an id count once; a
    shorter vector ends in zeros.  Components must stay below 2**20 for exact scores.
    """
    vector = F.col(vector_column)
    sound = vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    sound = F.col(id_column).isNotNull() & sound
    units = vectors.where(sound).select(F.col(id_column).alias("vec_id"), whole_units(vector).alias("units"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    size, n, n_queries = units.agg(F.max(F.size("units")), F.count("*"), F.count_if("is_query")).first()
    sample = units.select("units").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()

    def matrix(rows) -> np.ndarray:
        out = np.zeros((len(rows), size or 0), np.int64)
        for place, row in zip(out, rows):
            place[: len(row)] = row
        return out

    pivots = spread_pivots(matrix([row["units"] for row in sample]).astype(float))
    measured_schema = pa.schema([("vec_id", pa.int64()), ("is_query", pa.bool_()), ("vector", pa.binary()), ("to_pivots", pa.binary())])

    def measure(batches):
        def rows():
            for batch in batches:
                for vec_id, units, is_query in rows_of(batch):
                    (vector,) = matrix([units])
                    yield vec_id, is_query, vector.tobytes(), np.linalg.norm(pivots - vector, axis=1).tobytes()

        yield from batches_of(rows(), measured_schema)

    measured = materialize(units.mapInArrow(measure, "vec_id long, is_query boolean, vector binary, to_pivots binary"))
    n_blocks, n_query_blocks = max(1, math.ceil(n / CANDIDATE_BLOCK)), max(1, math.ceil(n_queries / QUERY_BLOCK))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = measured.select(block(n_blocks).alias("block"), every(n_query_blocks).alias("query_block"), F.lit(False).alias("asks"), "vec_id", "vector", "to_pivots")
    queries = measured.where("is_query").select(every(n_blocks).alias("block"), block(n_query_blocks).alias("query_block"), F.lit(True).alias("asks"), "vec_id", "vector", "to_pivots")
    scored_schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(batches):
        def rows():
            for _, group in sorted_groups(batches, 2):
                asking, held = {}, {}
                for _, _, asks, vec_id, vector, to_pivots in group:
                    (asking if asks else held)[vec_id] = np.frombuffer(vector, np.int64), np.frombuffer(to_pivots)
                if not held:
                    continue
                ids, stacked, table = np.array(list(held)), np.array([v for v, _ in held.values()]), np.array([p for _, p in held.values()])
                norms = (stacked.astype(float) ** 2).sum(1)
                for query_id, (query, to_pivots) in asking.items():
                    found = best_in_block(query, to_pivots, ids, stacked, table, norms, k + 1)
                    yield from [(query_id, vec_id, score) for score, vec_id in found if vec_id != query_id][:k]

        yield from batches_of(rows(), scored_schema)

    pairs = candidates.union(queries).repartition("block", "query_block").sortWithinPartitions("block", "query_block")
    scored = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
