"""Exact token counts of a corpus, and what any context limit would leave of it.

Documents are encoded whole and counted by their number of tokens.  Sums over the lengths
from each length upwards then answer totals, quantiles and truncated totals.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensa.llm.frames import batches_of
from dispensa.session import materialize

#: How the byte-pair vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ONE_PIECE = r"(?s).+"
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Lengths that are summed in one window partition.
SPAN = 4096


@lru_cache(maxsize=4)
def encoder(vocabulary: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary file: a base64 token and its rank per line."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def n_tokens(text: str, vocabulary: bytes) -> int:
    """The text's number of tokens.

    `SPLIT` makes one piece of a run of white space, less its last character if a word follows.
    The tokenizer fails on a very long run, so such runs are encoded as that piece alone.
    """
    tokens, at = 0, 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += len(encoder(vocabulary).encode_ordinary(text[at : run.start()]))
        tokens += len(encoder(vocabulary, ONE_PIECE).encode_ordinary(text[run.start() : end]))
        at = end
    return tokens + len(encoder(vocabulary).encode_ordinary(text[at:]))


def length_histogram(docs: DataFrame, vocabulary: bytes, text_column: str = "text") -> DataFrame:
    """(n_tokens, n_docs): how many documents have each length.  A null text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("n_tokens", pa.int64()), ("n_docs", pa.int64())])

    def count(batches):
        lengths: Counter[int] = Counter()
        for batch in batches:
            lengths.update(n_tokens(text.as_py() or "", shared.value) for text in batch.column(0))
        yield from batches_of(lengths.items(), schema)

    counted = docs.select(text_column).mapInArrow(count, "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def suffix_sums(histogram: DataFrame) -> DataFrame:
    """What the corpus holds from each length upwards, one row per length that occurs.

    Adds to n_tokens and n_docs: `docs_from` and `tokens_from` of the documents at least this
    long, `quantile`, the share of documents at most this long, and `tokens_cut`, the corpus's
    tokens if every text is cut to this length.  Spans of lengths are summed first, so no
    task needs all lengths.  No documents give no rows.
    """
    spans = materialize(histogram.withColumn("span", F.floor(F.col("n_tokens") / SPAN)))
    totals = spans.groupBy("span").agg(F.sum("n_docs").alias("span_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("span_tokens"))
    longer = Window.orderBy(F.col("span").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    totals = totals.select(
        "span",
        *(F.coalesce(F.sum(f"span_{what}").over(longer), F.lit(0)).alias(f"later_{what}") for what in ("docs", "tokens")),
        *(F.sum(f"span_{what}").over(every).alias(f"all_{what}") for what in ("docs", "tokens")),
    )
    from_here = Window.partitionBy("span").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, 0)
    summed = spans.join(totals, "span")
    summed = summed.withColumn("docs_from", F.col("later_docs") + F.sum("n_docs").over(from_here))
    summed = summed.withColumn("tokens_from", F.col("later_tokens") + F.sum(F.col("n_docs") * F.col("n_tokens")).over(from_here))
    quantile = (F.col("all_docs") - F.col("docs_from") + F.col("n_docs")) / F.col("all_docs")
    cut = F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")
    return summed.select("n_tokens", "n_docs", "docs_from", "tokens_from", quantile.alias("quantile"), cut.alias("tokens_cut"))


def tokens_within(sums: DataFrame, limit: int) -> int:
    """The corpus's tokens if every text is cut to `limit` tokens, for any limit."""
    longer = sums.where(F.col("n_tokens") >= limit).agg(F.max("docs_from").alias("docs"), F.max("tokens_from").alias("tokens")).first()
    total = sums.agg(F.max("tokens_from")).first()[0] or 0
    return total - (longer["tokens"] or 0) + limit * (longer["docs"] or 0)


def document_lengths(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The corpus's token counts by length; `tokenizers` is the folder of vocabularies (default: TOKENIZER_DIR)."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        vocabulary = file.read()
    return suffix_sums(length_histogram(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary))
