"""Near duplicates by SimHash: texts whose fingerprints differ in at most a few bits.

The comparison is exact.  Different fingerprints are laid out in tiles by the number of bits
set in each part of them.  Two fingerprints that differ in few bits have almost the same
counts, so tiles whose counts are further apart are skipped; the others are compared with
exclusive-or and bit counts, one pair of bounded blocks at a time.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dispensa.llm.components import connected_components
from dispensa.llm.frames import batches_of, stored
from dispensa.session import materialize

SHINGLE = 3
RADIUS = 2
BLOCK = 2048
#: Parts of a fingerprint whose bits are counted apart, and up to how many fingerprints they serve.
PARTS = ((2, 2_000_000), (4, 200_000_000), (8, float("inf")))
_BASE = 64
_ROWS = 64
_HASHES = 1 << 15


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A to Z in lower case.  A bit is set
    if more than half of the hashes of all word `shingle`-grams have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = zip(*(words[k:] for k in range(size)))
    n = len(words) - size + 1
    hashes = np.fromiter((xxh64_intdigest(b" ".join(gram), 42) for gram in grams), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, _HASHES):
        bits = np.unpackbits(hashes[start : start + _HASHES].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def tile_of(fingerprint: Column, parts: int) -> Column:
    """The counts of set bits in each part, as digits of one number."""
    width = 64 // parts
    mask = (1 << width) - 1
    counts = (F.bit_count(F.shiftrightunsigned(fingerprint, k * width).bitwiseAND(F.lit(mask))).cast("long") * _BASE**k for k in range(parts))
    return sum(counts, F.lit(0).cast("long"))


def _steps(parts: int, radius: int) -> list[int]:
    """From a tile to those tiles in reach that come after it, and 0 for itself."""
    near = (steps for steps in product(range(-radius, radius + 1), repeat=parts) if sum(map(abs, steps)) <= radius)
    return sorted(step for steps in near if (step := sum(s * _BASE**k for k, s in enumerate(steps))) >= 0)


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The labels after linking members `a` and `b`; a class has the label of its first member."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        heads = np.arange(len(labels))
        np.minimum.at(heads, high, low)
        while not np.array_equal(heads, heads[heads]):
            heads = heads[heads]
        labels = heads[labels]
    return labels


def linking_edges(left: np.ndarray, right: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that connect whatever is connected by links between the two blocks.

    There are fewer of them than fingerprints, however many links a large group has.
    """
    members = np.concatenate([left, right])
    labels = np.arange(len(members))
    for start in range(0, len(left), _ROWS):
        rows = left[start : start + _ROWS]
        a, b = np.nonzero(np.bitwise_count(rows[:, None] ^ right) <= radius)
        labels = _joined(labels, a + start, b + len(left))
    heads = members[labels]
    moved = heads != members
    return heads[moved], members[moved]


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS, parts: int | None = None) -> DataFrame:
    """(a, b) pairs that connect all of the distinct `fingerprint` values within `radius` bits of each other."""
    if parts is None:
        n = fingerprints.count()
        parts = next(k for k, limit in PARTS if n <= limit)
    tiled = fingerprints.select("fingerprint", tile_of(F.col("fingerprint"), parts).alias("tile"))
    tiles = materialize(tiled.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks")))
    numbered = tiled.join(tiles, "tile").withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("n_blocks")).cast("int"))
    blocks = stored(numbered.groupBy("tile", "block").agg(F.collect_list("fingerprint").alias("members")))

    other = tiles.select(F.col("tile").alias("other_tile"), F.col("n_blocks").alias("other_blocks"))
    steps = F.explode(F.array(*(F.lit(step).cast("long") for step in _steps(parts, radius)))).alias("step")
    near = tiles.select("tile", "n_blocks", steps).withColumn("other_tile", F.col("tile") + F.col("step")).join(other, "other_tile")
    pairs = near.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    first = F.when(F.col("step") == 0, F.col("block")).otherwise(0)
    pairs = pairs.withColumn("other_block", F.explode(F.sequence(first, F.col("other_blocks") - 1))).select("tile", "block", "other_tile", "other_block")
    others = blocks.select(F.col("tile").alias("other_tile"), F.col("block").alias("other_block"), F.col("members").alias("other_members"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches):
        def rows():
            for batch in batches:
                for left, right in zip(batch.column(0), batch.column(1)):
                    left, right = (side.values.to_numpy().view(np.uint64) for side in (left, right))
                    a, b = linking_edges(left, right, radius)
                    yield from zip(a.view(np.int64).tolist(), b.view(np.int64).tolist())

        yield from batches_of(rows(), schema)

    met = pairs.join(blocks, ["tile", "block"]).join(others, ["other_tile", "other_block"])
    return met.select("members", "other_members").mapInArrow(compare, "a long, b long")


def similar_by_fingerprint(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", radius: int = RADIUS) -> DataFrame:
    """Each document's fingerprint and class: (doc_id, fingerprint, component_id).

    A class holds all documents that links between fingerprints of at most `radius` differing
    bits connect, and has the smallest id among them.  Null and blank texts have the
    fingerprint 0 and are linked like any other.  Rows that repeat an id each get a row; rows
    without an id too, and their class has no id if none of its rows has one.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def fingerprint(batches):
        for batch in batches:
            prints = [simhash(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], schema=schema)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    marked = stored(texts.mapInArrow(fingerprint, "doc_id long, fingerprint long"))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    classes = connected_components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    known = classes.join(distinct, "fingerprint")
    names = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = known.join(names, "component").select("fingerprint", "component_id")
    alone = distinct.join(classes, "fingerprint", "left_anti").select("fingerprint", F.col("first_id").alias("component_id"))
    return marked.join(linked.union(alone), "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints, as 16 hexadecimal digits, and classes of all documents of the corpus."""
    found = similar_by_fingerprint(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
