"""The corpus pipeline: from raw documents to a mix that is ready for training.

Each stage takes the documents that the one before kept and returns those that it keeps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.llm import decontamination, line_dedup, mixing, quality, similarity_join
from dispensa.llm.frames import unused_name
from dispensa.session import output_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds; `n_chars` follows the text."""
    clean = line_dedup.dedup_lines(docs)
    return clean.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents without words, such as copies that lost all their lines, are one group too.
    """
    extra = unused_name(docs, "extra_id")
    blank = docs.where(~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))).select("doc_id")
    first_blank = blank.agg(F.min("doc_id")).first()[0]
    near = similarity_join.similar_texts(docs).where("doc_id <> class_id").select("doc_id")
    extras = near.union(blank.where(F.col("doc_id") > F.lit(first_blank))).select(F.col("doc_id").alias(extra))
    return docs.join(extras, docs["doc_id"] == extras[extra], "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with the times each is to be shown in `repeats`."""
    return mixing.with_repeats(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents.  Each result is written and read again, so a lost executor costs one stage at most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = output_folder(spark, "corpus", uuid.uuid4().hex)
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
