"""Mixing of sources to target weights, by exact counts of document lengths.

Every source has a budget of words.  Whole passes over the source use up most of it; the
rest is fitted from the source's histogram of document lengths.  A proportional share of
each length comes first, then a bounded knapsack over the lengths that are left closes the
gap.  The plan says how many documents of each length to take once more; a seeded order
chooses which.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensa.llm.frames import unused_name
from dispensa.session import materialize

MAX_REPEATS = 3
WEIGHTS = (1.0, 2.0, 3.0)
#: Words that a knapsack fits at most when documents are given back.
WIDEST = 4_000_000
#: Slices of the seeded order within one length, so that no task ranks all documents of a common length.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space.  Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each source's words to take, from (source, source_size) rows: adds `weight` and `target`.

    Sources in code-point order, null last, take the weights in turn and share the total of
    all sizes.  A target stops at `max_repeats` times its source's size, and what is cut off
    goes to the others by weight.  The level at which shares stop growing comes from one pass
    over the sources in the order in which they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    limits = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1)).withColumn("limit", F.col("source_size") * float(max_repeats))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = rest / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = limits.withColumn("level", level)
    reached = F.max(F.when(F.col("level") <= F.col("limit") / F.col("weight") * (1 + 1e-12), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least("limit", F.col("weight") * reached)).select("source", "source_size", "weight", "target")


def _closest(lengths: np.ndarray, counts: np.ndarray, gap: int) -> np.ndarray:
    """How many of `counts` documents of each length to take so that their words come closest to `gap`."""
    take = np.zeros(len(lengths), np.int64)
    # The reachable sums are the bits of one integer; each bundle keeps those that it was the first to reach.
    width = (1 << (2 * gap + 1)) - 1
    reached, bundles = 1, []
    for k in np.argsort(lengths).tolist():
        length = int(lengths[k])
        left, bundle = min(int(counts[k]), 2 * gap // length), 1
        while left > 0 and not reached >> gap & 1:
            bundle = min(bundle, left)
            new = (reached << bundle * length) & width & ~reached
            bundles.append((k, bundle, length * bundle, new))
            reached |= new
            left, bundle = left - bundle, bundle * 2
    best = next(s for off in range(gap + 1) for s in (gap - off, gap + off) if reached >> s & 1)
    for k, bundle, words, new in reversed(bundles):
        if best and new >> best & 1:
            take[k] += bundle
            best -= words
    return take


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to `budget`.

    `lengths` are distinct and positive.  Proportional shares are rounded so that each
    length makes up for what the longer ones left; a bounded knapsack over the documents not
    taken fits the remaining words.  Where it can't fit them exactly, each length gives back a
    few of its documents, then more of them, for the knapsack to choose anew.  In the end it
    chooses freely, unless it would have to look at sums beyond `WIDEST`.
    """
    take, taken, passed = np.zeros(len(lengths), np.int64), 0, 0
    total = int(lengths @ counts)
    if budget <= 0 or not total:
        return take
    if budget >= total:
        return counts.astype(np.int64)
    for k in np.argsort(-lengths).tolist():
        length, count = int(lengths[k]), int(counts[k])
        passed += length * count
        take[k] = min(count, max(0, (budget * passed // total - taken) // length))
        taken += int(take[k]) * length
    # All sums are multiples of this, so nothing comes closer than the nearest multiple.
    step = int(np.gcd.reduce(lengths))
    least = min(budget % step, -budget % step)
    best, off, given_back = take, budget + 1, 0
    while True:
        kept = np.maximum(take - given_back, 0)
        gap = budget - int(kept @ lengths)
        if given_back and gap > WIDEST:
            return best
        fitted = kept + _closest(lengths, counts - kept, gap)
        if (now := abs(int(fitted @ lengths) - budget)) < off:
            best, off = fitted, now
        if off <= least or not kept.any():
            return best
        given_back = max(1, 4 * given_back)


def _fit_source(histogram: pd.DataFrame) -> pd.DataFrame:
    take = fit_lengths(histogram["size"].to_numpy(), histogram["n_docs"].to_numpy(), int(histogram["budget"].iloc[0]))
    return histogram[["source_no", "size"]].assign(n_extra=take)


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: doc_id, source, size, source_size, target (the source's),
    repeats (0 to `max_repeats`) and taken, the document's words times its repeats.  Equal
    input gives equal output.  Documents without words are never taken; an empty table gives
    an empty mix.  Rows that repeat an id are documents of their own.
    """
    sized = materialize(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")))
    histogram = materialize(sized.groupBy("source", "size").agg(F.count("*").alias("n_docs")))
    totals = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n_docs")).alias("source_size"))
    targets = source_targets(totals, weights, max_repeats).withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    targets = targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0).cast("int"))
    targets = materialize(targets.withColumn("budget", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))

    renamed = targets.withColumnRenamed("source", "of_source")
    open_lengths = histogram.join(renamed, F.col("source").eqNullSafe(F.col("of_source"))).where("size > 0 and budget > 0")
    plan = open_lengths.select("source_no", "size", "n_docs", "budget").groupBy("source_no").applyInPandas(_fit_source, "source_no int, size long, n_extra long")

    placed = sized.join(renamed, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    placed = placed.withColumn("turn", F.xxhash64(F.lit(seed), F.col("doc_id"))).withColumn("slice", F.pmod(F.shiftrightunsigned("turn", 40), F.lit(SLICES)))
    # Documents meet the plan slice by slice: only the counts of slices are gathered by length.
    slices = placed.groupBy("source_no", "size", "slice").agg(F.count("*").alias("n_slice"))
    earlier = Window.partitionBy("source_no", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("n_before", F.coalesce(F.sum("n_slice").over(earlier), F.lit(0))).drop("n_slice")
    slices = slices.join(plan.where("n_extra > 0"), ["source_no", "size"])
    ranked = placed.join(slices, ["source_no", "size", "slice"], "left")
    within = F.row_number().over(Window.partitionBy("source_no", "size", "slice").orderBy("turn", "doc_id"))
    extra = (F.col("n_before") + within <= F.col("n_extra")).cast("int")
    repeats = F.when(F.col("size") > 0, F.col("passes") + F.coalesce(extra, F.lit(0))).otherwise(0)
    return ranked.select("doc_id", "source", "size", "source_size", "target", repeats.alias("repeats"), (repeats * F.col("size")).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes from every document of the corpus, beside its source's target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def with_repeats(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that the mix takes, each with `repeats`, the times it is to be shown.

    Rows that repeat an id, or have none, all get the repeats of the most taken among them.
    """
    repeats = unused_name(docs, "repeats")
    chosen = mix(docs, id_column).where("repeats > 0").groupBy("doc_id").agg(F.max("repeats").alias(repeats))
    taken_id = unused_name(docs, "taken_id")
    chosen = chosen.withColumnRenamed("doc_id", taken_id)
    return docs.join(chosen, docs[id_column].eqNullSafe(chosen[taken_id])).drop(taken_id)
