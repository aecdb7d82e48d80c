"""Join of texts whose sets of word 5-grams have a Jaccard similarity of at least 0.8.

MinHash banding finds the candidates, with bands and rows chosen for a target recall; the
full n-gram sets decide.  Texts with the same words are one class, which is compared once.
Texts that meet in a band are compared in blocks inside a task, and only each text's number
of links leaves it, so neither the shuffles nor the result hold the pairs of a large group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from dispensa.llm.components import connected_components
from dispensa.llm.frames import batches_of, rows_of, sorted_groups
from dispensa.llm.words import ngram_hashes, word_hashes
from dispensa.session import materialize

SIMILARITY = 0.8
RECALL = 0.999
#: Members of a group that one task compares with as many others.
BLOCK = 512
_CELLS = 1 << 22


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = 4) -> tuple[int, int]:
    """Bands and rows a band with which a pair at `similarity` meets with probability `recall`."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)), rows


class MinHash:
    """Band hashes of an n-gram set."""

    def __init__(self, bands: int, rows: int):
        random = np.random.default_rng(7)
        self.bands, self.rows = bands, rows
        self.factors = random.integers(0, 2**64, (bands * rows, 1), np.uint64) | np.uint64(1)
        self.offsets = random.integers(0, 2**64, (bands * rows, 1), np.uint64)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        least = np.full(self.bands * self.rows, np.iinfo(np.uint64).max, np.uint64)
        for k in range(0, len(grams), 4096):
            least = np.minimum(least, (self.factors * grams[k : k + 4096] + self.offsets).min(1))
        by_band = least.reshape(self.bands, self.rows)
        mixed = np.arange(self.bands, dtype=np.uint64)
        for k in range(self.rows):
            mixed = (mixed ^ by_band[:, k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        return mixed.view(np.int64)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of how many elements each two of the sets share; a set has no element twice."""
    elements, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(elements, kind="stable")
    elements, owners = elements[order], owners[order]
    number = np.cumsum(np.r_[False, elements[1:] != elements[:-1]]) if len(elements) else np.zeros(0, np.int64)
    common = np.bincount(number)[number] > 1 if len(number) else np.zeros(0, bool)
    owners, (_, number) = owners[common], np.unique(number[common], return_inverse=True)
    shared, width = np.zeros((len(sets), len(sets)), np.float32), max(1, _CELLS // len(sets))
    for start in range(0, int(number.max(initial=-1)) + 1, width):
        part = slice(*np.searchsorted(number, [start, start + width]))
        table = np.zeros((len(sets), width), np.float32)
        table[owners[part], number[part] - start] = 1
        shared += table @ table.T
    return shared


def _linked(bucket: int, blocks: np.ndarray | None, buckets: list[np.ndarray], grams: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which members of a bucket are similar; with `blocks`, only pairs of different blocks count.

    A pair that also meets in a bucket of a smaller number is left to that one.
    """
    sizes = np.array([len(g) for g in grams], np.float32)
    shared = shared_counts(grams)
    linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
    linked &= shared_counts([b[b < bucket] for b in buckets]) == 0
    if blocks is not None:
        linked &= blocks[:, None] != blocks
    np.fill_diagonal(linked, False)
    return linked


def _lowest(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's connected group."""
    first = np.arange(len(linked))
    while True:
        lower = np.minimum(first, np.where(linked, first, len(linked)).min(1))
        if (lower == first).all():
            return first
        first = lower


def similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Near-duplicate classes: (doc_id, class_id, n_links), one row per document.

    `n_links` counts the other documents whose n-gram sets are at least `similarity` alike,
    copies included; `class_id` is the smallest id among the documents that links connect.
    Texts of one to four words are one n-gram.  Texts that are null or without words have no
    links and are classes of their own.  Rows without an id are left out; of rows that repeat
    an id one stands for all.
    """
    minhash = MinHash(*choose_bands(similarity, recall))
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    signature_schema = pa.schema([("doc_id", pa.int64()), ("words", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sign(batches):
        def rows():
            for batch in batches:
                for doc_id, text in rows_of(batch):
                    words = word_hashes(text)
                    yield (doc_id, xxh3_128_digest(words.tobytes()), minhash(ngram_hashes(words))) if len(words) else (doc_id, None, None)

        yield from batches_of(rows(), signature_schema)

    signed = materialize(texts.mapInArrow(sign, "doc_id long, words binary, bands array<long>").dropDuplicates(["doc_id"]))
    copies = signed.where("words IS NOT NULL").groupBy("words").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
    firsts = signed.select("doc_id", "bands").join(copies.drop("words"), F.col("doc_id") == F.col("first_id")).drop("doc_id")

    # Buckets with the same members would compare the same pairs: one of them is enough.
    placed = materialize(firsts.select("first_id", "n_copies", F.explode("bands").alias("bucket")))
    member = F.xxhash64("first_id")
    buckets = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(member).alias("x"), F.bit_xor(F.xxhash64(member)).alias("y")).where("n > 1")
    buckets = buckets.groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("n_blocks"))
    met = placed.join(buckets, "bucket").groupBy("first_id").agg(F.first("n_copies").alias("n_copies"), F.collect_list(F.struct("bucket", "n_blocks")).alias("met"))
    candidates = texts.join(met, F.col("doc_id") == F.col("first_id")).dropDuplicates(["doc_id"])
    links = materialize(_links(candidates.select("first_id", "n_copies", "met", "text"), similarity))

    groups = connected_components(links.selectExpr("first_id AS a", "lowest_id AS b"))
    near = links.groupBy("first_id").agg(F.sum("n_links").alias("n_near"))
    known = copies.join(near, "first_id", "left").join(groups, F.col("first_id") == F.col("node"), "left")
    known = known.select("words", F.coalesce("component", "first_id").alias("class_id"), (F.coalesce("n_near", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"))
    return signed.select("doc_id", "words").join(known, "words", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _links(texts: DataFrame, similarity: float) -> DataFrame:
    """(first_id, n_links, lowest_id) for each text and each block of texts that it was compared with."""
    schema = pa.schema([("bucket", pa.int64()), ("i", pa.int32()), ("j", pa.int32()), ("first_id", pa.int64()), ("block", pa.int32()), ("n_copies", pa.int64()), ("buckets", pa.list_(pa.int64())), ("grams", pa.binary())])

    def deal(batches):
        def rows():
            for batch in batches:
                for first_id, n_copies, met, text in rows_of(batch):
                    grams = np.unique(ngram_hashes(word_hashes(text))).tobytes()
                    buckets = [place["bucket"] for place in met]
                    for place in met:
                        own = hash((first_id, place["bucket"])) % place["n_blocks"]
                        for other in range(place["n_blocks"]):
                            yield place["bucket"], min(own, other), max(own, other), first_id, own, n_copies, buckets, grams

        yield from batches_of(rows(), schema, 500)

    def compare(batches):
        def rows():
            for (bucket, i, j), group in sorted_groups(batches, 3):
                _, _, _, ids, blocks, copies, buckets, grams = zip(*group)
                linked = _linked(bucket, np.array(blocks) if i < j else None, [np.array(b) for b in buckets], [np.frombuffer(g, np.uint64) for g in grams], similarity)
                n_links, lowest = linked @ np.array(copies), _lowest(linked)
                for k in np.flatnonzero(n_links):
                    yield ids[k], int(n_links[k]), ids[lowest[k]]

        yield from batches_of(rows(), pa.schema([("first_id", pa.int64()), ("n_links", pa.int64()), ("lowest_id", pa.int64())]))

    dealt = texts.mapInArrow(deal, "bucket long, i int, j int, first_id long, block int, n_copies long, buckets array<long>, grams binary")
    together = dealt.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
    return together.mapInArrow(compare, "first_id long, n_links long, lowest_id long")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document of the corpus."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
