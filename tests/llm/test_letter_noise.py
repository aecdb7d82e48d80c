"""Text whose letters form no words is bad, though its signs, capitals and spaces are those of prose."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispensa.llm import quality


@pytest.mark.parametrize("every,found", [(0, 0.99), (20, 0.99), (10, 0.95)])
def test_random_letters_are_judged_bad(spark, sf001, every, found):
    """Made-up noise: prose with random letters, absent from the corpus or every twentieth or tenth document of it.

    A tenth is as much as can be told from a language of its own, so some of it may pass.
    """
    noise = F.udf(quality.with_random_letters)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text IS NOT NULL").select("doc_id", "text")
    good = docs.join(spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1 AND doc_id % 10 <> 0"), "doc_id").select("text")
    if every:
        docs = docs.withColumn("text", F.when(F.col("doc_id") % every == 0, noise("text")).otherwise(F.col("text")))
    scorer = quality.train(docs)
    long_enough = good.where(F.size(F.split("text", " ")) >= 5).withColumn("noise", noise("text"))
    scored = long_enough.select(quality.quality(F.col("text"), scorer), quality.quality(F.col("noise"), scorer)).collect()
    prose, letters = np.array(scored).T
    assert len(prose) > 100 and (prose >= 0.5).mean() >= 0.99 and (letters < 0.5).mean() >= found


def test_letter_triples_ignore_case_and_other_signs():
    assert list(quality.letter_triples("abC-abc é1zz zzz")) == [28, 28, 26**3 - 1]
    assert not len(quality.letter_triples(None)) and not len(quality.letter_triples("a"))
    everywhere_rare = np.ones(26**3, bool)
    assert quality.rare_share("abcdefghijkl", everywhere_rare) == 1 and quality.rare_share("abc", everywhere_rare) == 0


def test_letters_of_a_small_language_are_not_rare(spark):
    """Made-up words: one text in fifty is in another language."""
    rows = [("the cat sat on the mat with that hat",)] * 49 + [("kivi jouluna kuu yksi kaksi",)]
    rare = quality.rare_triples(spark.createDataFrame(rows, "text string"))
    assert quality.rare_share(rows[-1][0], rare) == 0 and rare.mean() > 0.9
