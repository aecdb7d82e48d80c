"""Removal of passages that several documents share, wherever they stand in a text.

Texts are cut into chunks of a few words where a gear rolling hash of the last words says
so.  The cuts depend on the content alone, so a shared passage falls into the same
chunks in every document, whatever was inserted before it.  Three chunks in a row have one
digest, about twelve words, since shorter word sequences recur by chance in a large corpus.
Digests that repeat, one after the other, form a passage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensa.llm.frames import rows_of, stored, unused_name
from dispensa.llm.repeats import BitFilter, seen_filters
from dispensa.llm.words import BLANK, bytes_of, ngram_hashes, polynomial_hashes, word_hashes, word_starts

#: Words that a passage has at least.
MIN_WORDS = 50
#: Words of it that whole chunks cover at least; all but about one passage of 50 words in a thousand have more.
MIN_COVERED = 20
#: Words in a chunk at most.
MAX_CHUNK = 16
#: Chunks in one digest.
SPAN = 3
FILTER_BITS = 1 << 28
CUT_MASK = np.uint64(3)


def chunks(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (bytes of the UTF-8 text), number of words, words since the last cut by content, and digest of each chunk.

    The gear hash doubles with each word and adds the word's own hash.  A chunk ends where
    the last two bits are zero, after four words on average; these bits depend on two words
    alone, so the cuts are the same again soon after any change.  A chunk also ends after
    `MAX_CHUNK` words, which matters where the same few words go on and on.
    """
    data = bytes_of(text)
    starts, words = word_starts(data), word_hashes(text)
    if not len(starts):
        return starts, starts, starts, starts, words
    gear = words + (np.r_[np.uint64(0), words[:-1]] << np.uint64(1))
    first = np.flatnonzero(np.r_[True, (gear[:-1] & CUT_MASK) == 0])
    cuts = first
    pieces = -(-np.diff(first, append=len(starts)) // MAX_CHUNK)
    first = np.repeat(first, pieces) + MAX_CHUNK * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    ends = np.flatnonzero(~BLANK[data] & np.r_[BLANK[data[1:]], True]) + 1
    after = np.r_[first[1:], len(starts)]
    return starts[first], ends[after - 1], after - first, after - np.repeat(cuts, pieces), polynomial_hashes(words, first)


def spans(text: str | None) -> dict[str, np.ndarray]:
    """Every `SPAN` chunks in a row: where they start and end, the places of the first and last word, and the digest.

    `before` and `after` are the words by which a passage may go on in the next chunks, though
    those differ between documents; at either end of the text there are none.  The cut after
    a passage's first word depends on the word before, so all words since the last cut, and one
    more, may belong to it.
    """
    starts, ends, words, since_cut, digests = chunks(text)
    n = max(0, len(starts) - SPAN + 1)
    past = np.cumsum(words)
    further = words - 1
    further[-1:] += 1  # the text ends here, and so may the passage
    further = np.append(further, 0)
    return {
        "start": starts[:n],
        "end": ends[len(ends) - n :],
        "word": (past - words)[:n],
        "last_word": past[len(past) - n :],
        "before": np.minimum(np.concatenate(([0], since_cut + 1))[:n], (past - words)[:n]),
        "after": further[len(further) - n :],
        "digest": ngram_hashes(digests, SPAN) if n else digests[:0],
    }


def _in_long_runs(held: np.ndarray, found: dict[str, np.ndarray], min_covered: int) -> np.ndarray:
    """The places of `held` spans whose unbroken run covers at least `min_covered` words."""
    at = np.flatnonzero(held)
    if not len(at):
        return at
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    last = np.append(first[1:], len(at)) - 1
    covered = found["last_word"][at[last]] - found["word"][at[first]]
    return at[np.repeat(covered >= min_covered, last - first + 1)]


def _edges(words: np.ndarray, at: np.ndarray, found: dict[str, np.ndarray]) -> tuple[pa.Array, pa.Array]:
    """Hashes of the words around each run of spans, nearest first: those before its first span and after its last; null elsewhere."""
    apart = np.diff(at) > 1
    sides = []
    for edge, start, step, room in ((np.r_[True, apart], found["word"] - 1, -1, found["before"]), (np.r_[apart, True], found["last_word"], 1, found["after"])):
        near = [words[np.arange(n) * step + first] if on else None for on, first, n in zip(edge, start[at], room[at])]
        sides.append(pa.array(near, pa.list_(pa.int32())))
    return tuple(sides)


def _alike(own: str, other: str) -> Column:
    """How many words the two lists share from their start; null if either is null."""
    apart = F.array_position(F.zip_with(own, other, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(apart == 0, F.size(own)).otherwise(apart - 1)


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Passages that a document of a smaller id holds too: (doc_id, start, end, n_words, first_id).

    `start` and `end` are places in the UTF-8 text.  A passage is reported as far as whole
    chunks cover it, so a few words at either end may be missing, and `n_words` counts the
    covered ones.  Shared passages of `min_words` words or more are found, but for about one in a
    thousand of 50 words and three in a hundred of 30, which lack three whole chunks.  Shorter ones aren't reported where two places share them; where
    more do, the chunks around them only bound their length, so a few may be.  `first_id` is the first
    document that holds the passage's beginning.  Empty and null texts and rows without an id
    have no passages; rows that repeat an id are one document.
    """
    min_covered = MIN_COVERED * min_words // MIN_WORDS
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    _, twice = seen_filters(texts.select("text"), lambda text: np.unique(spans(text)["digest"]), filter_bits)
    places = ("start", "end", "word", "last_word", "before", "after")
    schema = pa.schema([("doc_id", pa.int64()), ("span", pa.int32()), *((name, pa.int32()) for name in places), ("digest", pa.int64()), ("words_before", pa.list_(pa.int32())), ("words_after", pa.list_(pa.int32()))])

    def suspects(batches):
        seen = BitFilter(filter_bits, twice.value)
        for batch in batches:
            for doc_id, text in rows_of(batch):
                found = spans(text)
                at = _in_long_runs(seen.holds(found["digest"]), found, min_covered)
                if len(at):
                    columns = (np.full(len(at), doc_id), at, *(found[name][at] for name in places), found["digest"][at].view(np.int64), *_edges(word_hashes(text).astype(np.uint32).view(np.int32), at, found))
                    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    suspected = stored(texts.mapInArrow(suspects, "doc_id long, span int, " + ", ".join(f"{name} int" for name in places) + ", digest long, words_before array<int>, words_after array<int>"))
    # Where just two places hold a digest, their words tell how far the passage goes on.
    room = [F.when(F.count("*") == 2, F.min_by(f"words_{side}", "doc_id")).alias(f"first_{side}") for side in ("before", "after")]
    first = suspected.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), *room).where("first_id < last_id")
    repeated = suspected.join(stored(first.drop("last_id")), "digest").where("doc_id <> first_id").dropDuplicates(["doc_id", "span"])
    for side in ("before", "after"):
        repeated = repeated.withColumn(side, F.coalesce(_alike(f"words_{side}", f"first_{side}"), side))
    run = F.col("span") - F.row_number().over(Window.partitionBy("doc_id").orderBy("span"))
    passages = repeated.withColumn("run", run).groupBy("doc_id", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        (F.max("last_word") - F.min("word")).alias("n_words"),
        (F.min_by("before", "span") + F.max_by("after", "span")).alias("around"),
        F.min_by("first_id", "span").alias("first_id"),
    )
    long_enough = (F.col("n_words") >= min_covered) & (F.col("n_words") + F.col("around") >= min_words)
    return passages.where(long_enough).select("doc_id", "start", "end", "n_words", "first_id")


def dedup_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """All documents with the repeated passages cut out of their texts; other columns stay."""
    spans_name, cut_id = unused_name(docs, "cut_spans"), unused_name(docs, "cut_id")
    found = repeated_passages(docs, id_column, text_column, min_words, filter_bits)
    found = found.groupBy(F.col("doc_id").alias(cut_id)).agg(F.sort_array(F.collect_list(F.array("start", "end"))).alias(spans_name))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def rest(text, spans):
            if text is None or spans is None:
                return text
            data, at, parts = text.encode(), 0, []
            for start, end in spans:
                parts.append(data[at:start])
                at = end
            return b"".join([*parts, data[at:]]).decode()

        return pd.Series([rest(*row) for row in zip(texts, spans)], dtype=object)

    joined = docs.join(found, docs[id_column] == found[cut_id], "left")
    return joined.withColumn(text_column, cut(F.col(text_column), F.col(spans_name))).select(*docs.columns)


def repeated_passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the corpus that an earlier document holds too."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
