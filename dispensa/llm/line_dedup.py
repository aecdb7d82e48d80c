"""Removal of lines that several documents share, keeping each line's first occurrence.

Two Bloom filters find the lines that may repeat.  Only those are shuffled, as 128-bit
digests, to confirm the repeat and to choose the document that keeps the line.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from dispensa.llm.frames import batches_of, rows_of, unused_name
from dispensa.llm.repeats import BitFilter, seen_filters
from dispensa.session import materialize

MIN_CHARS = 10
FILTER_BITS = 1 << 27
_BLANKS = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> list[bytes]:
    """Each line's key: ASCII white space stripped at both ends, A to Z in lower case."""
    return [line.strip(_BLANKS).lower() for line in (text or "").encode().split(b"\n")]


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)


def _long_keys(text: str | None, min_chars: int) -> list[bytes]:
    return [key for key in set(line_keys(text)) if _long_enough(key, min_chars)]


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = MIN_CHARS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The line digests that each document loses: (doc_id, digests).

    A line counts once per document.  Documents without an id take no part.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    _, twice = seen_filters(texts.select("text"), lambda text: _hashes(_long_keys(text, min_chars)), filter_bits)
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary())])

    def suspects(batches):
        seen = BitFilter(filter_bits, twice.value)

        def rows():
            for batch in batches:
                for doc_id, text in rows_of(batch):
                    keys = _long_keys(text, min_chars)
                    for k in np.flatnonzero(seen.holds(_hashes(keys))):
                        yield doc_id, xxh3_128_digest(keys[k])

        yield from batches_of(rows(), schema)

    suspected = materialize(texts.mapInArrow(suspects, "doc_id long, digest binary"))
    first = suspected.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    lost = suspected.join(materialize(first), "digest").where("doc_id <> first_id")
    return lost.groupBy("doc_id").agg(F.collect_set("digest").alias("digests"))


def dedup_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = MIN_CHARS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """All documents with their text less the lines that an earlier document holds.

    Adds `n_lines` (before dropping) and `n_dropped`; an added name that the table already
    has gets an underscore.  The smallest id that holds a line keeps all its copies of it.
    Lines shorter than `min_chars` characters always stay.  A null text stays null and
    counts as one empty line; rows without an id keep all their lines; rows that repeat an
    id are one document.
    """
    lost = repeated_lines(docs, id_column, text_column, min_chars, filter_bits)
    lost_id, digests = unused_name(docs, "lost_id"), unused_name(docs, "lost_digests")
    lost = lost.select(F.col("doc_id").alias(lost_id), F.col("digests").alias(digests))
    kept, n_lines, n_dropped = (unused_name(docs, name) for name in ("kept_lines", "n_lines", "n_dropped"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, digests):
            if drop is None or text is None:
                rows.append((text, text.count("\n") + 1 if text else 1, 0))
                continue
            drop, lines = set(drop), text.split("\n")
            stay = [line for line, key in zip(lines, line_keys(text)) if not (_long_enough(key, min_chars) and xxh3_128_digest(key) in drop)]
            rows.append(("\n".join(stay), len(lines), len(lines) - len(stay)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(lost, docs[id_column] == lost[lost_id], "left").withColumn(kept, without(F.col(text_column), F.col(digests)))
    columns = [F.col(f"{kept}.text").alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, F.col(f"{kept}.n_lines").alias(n_lines), F.col(f"{kept}.n_dropped").alias(n_dropped))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of the remaining text for every document of the corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    clean = dedup_lines(docs)
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
