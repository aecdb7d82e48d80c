"""Mixing, token lengths, quality and vector search against plain versions and held-out labels."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispensa.llm import mixing, quality, token_lengths, top_k

DOCS = "doc_id long, text string, source string"


def shared_out(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Targets by sharing the excess again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, total = {s: k % 3 + 1 for k, s in enumerate(order)}, sum(sizes.values())
    capped: set[str | None] = set()
    while True:
        rest, open_weight = total - sum(3 * sizes[s] for s in capped), sum(weight[s] for s in order if s not in capped)
        target = {s: 3.0 * sizes[s] if s in capped else rest * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    rows = [(k, " ".join(["w"] * int(rng.paretovariate(1))), rng.choice(["a", "a", "a", "b", "B", "é", None, "z"])) for k in range(900)]
    return rows + [(900, None, "a"), (901, "", "empty"), (902, " ", "tiny"), (902, " ", "tiny"), (None, "no id", "z"), (903, "w " * 40_000, "long")]


def test_mix_reaches_its_targets(spark, corpus):
    docs = spark.createDataFrame(corpus, DOCS)
    got = mixing.mix(docs).collect()
    assert len(got) == len(corpus)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] == r["size"] * r["repeats"] <= 3 * r["size"]
    wanted = shared_out(sizes)
    assert {(r["source"], r["source_size"]) for r in got} == set(sizes.items())
    for r in got:
        assert r["target"] == pytest.approx(wanted[r["source"]])
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= (20_000 if source == "long" else 1), source
    assert sorted(map(str, mixing.mix(docs.repartition(5)).collect())) == sorted(map(str, got))


def test_mix_of_nothing_is_empty(spark):
    assert mixing.mix(spark.createDataFrame([], DOCS)).count() == 0
    assert mixing.with_repeats(spark.createDataFrame([(1, None, None)], DOCS)).count() == 0


def test_repeats_keep_all_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 5), (2, "c", "s", 6)], f"{DOCS}, repeats int")
    assert {tuple(r) for r in mixing.with_repeats(docs).collect()} == {(1, "a b", "s", 5, 1), (2, "c", "s", 6, 1)}


def test_fitted_lengths_are_as_close_as_any_choice():
    rng = random.Random(1)
    for _ in range(200):
        lengths = np.array(rng.sample(range(1, 40), 4))
        counts = np.array([rng.randrange(1, 4) for _ in lengths])
        budget = rng.randrange(0, int(lengths @ counts) + 1)
        take = mixing.fit_lengths(lengths, counts, budget)
        assert (0 <= take).all() and (take <= counts).all()
        exact = any(sum(n * l for n, l in zip(some, lengths)) == budget for some in product(*(range(c + 1) for c in counts)))
        assert abs(int(take @ lengths) - budget) <= (0 if exact and budget in (0, int(lengths @ counts)) else lengths.max() / 2)


def test_length_sums_equal_those_of_all_documents(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_lengths.VOCABULARY), "rb") as file:
        vocabulary = file.read()
    rng = random.Random(2)
    texts = [None, "", " ", "<|endoftext|>", "é" * 5000, "word " * 9000] + ["".join(rng.choice("ab c\n'll 12é") for _ in range(rng.randrange(200))) for _ in range(300)]
    encode = token_lengths.encoder(vocabulary).encode_ordinary
    lengths = [len(encode(text or "")) for text in texts]
    sums = token_lengths.suffix_sums(token_lengths.length_histogram(spark.createDataFrame([(t,) for t in texts], "text string"), vocabulary)).cache()
    for r in sums.collect():
        n = r["n_tokens"]
        assert (r["n_docs"], r["docs_from"]) == (Counter(lengths)[n], sum(l >= n for l in lengths))
        assert (r["tokens_from"], r["tokens_cut"]) == (sum(l for l in lengths if l >= n), sum(min(l, n) for l in lengths))
        assert r["quantile"] == pytest.approx(sum(l <= n for l in lengths) / len(lengths))
    assert sums.count() == len(set(lengths))
    for limit in (0, 1, 17, 4096, 10**6):
        assert token_lengths.tokens_within(sums, limit) == sum(min(l, limit) for l in lengths)
    assert token_lengths.suffix_sums(sums.select("n_tokens", "n_docs").where("false")).count() == 0


def test_scorer_agrees_with_labels_it_never_saw(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    weights = quality.train(docs.join(labels, "doc_id", "left_anti").select("text"))
    scored = docs.join(labels, "doc_id").select((quality.quality(F.col("text"), weights) >= 0.5).cast("int").alias("said"), "quality").collect()
    assert np.mean([r["said"] == r["quality"] for r in scored]) >= 0.97
    assert np.mean([r["said"] for r in scored if r["quality"] == 1]) >= 0.99


def test_trust_in_voters_is_recovered():
    rng = np.random.default_rng(0)
    good = rng.random(20_000) < 0.8
    right = np.array([0.95, 0.9, 0.8, 0.95])
    said = np.where(rng.random((len(good), 4)) < right, good[:, None], ~good[:, None]).astype(int)
    said[rng.random(said.shape) < 0.2] = quality.SILENT
    patterns, counts = np.unique(said, axis=0, return_counts=True)
    odds, base = quality.fit_votes(patterns, counts)
    assert np.mean((quality.posterior(said, odds, base) > 0.5) == good) > 0.95
    assert odds[2, quality.GOOD] < odds[0, quality.GOOD] and not odds[:, quality.SILENT].any()


def test_odd_texts_are_judged(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "A", "x"), (3, "A", "x"), (None, "word " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.good_documents(docs.where("false")).count() == 0


@pytest.mark.parametrize("blocks", [(8192, 2048), (40, 3)])
def test_best_matches_equal_those_of_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", blocks[0])
    monkeypatch.setattr(top_k, "QUERY_BLOCK", blocks[1])
    rng = random.Random(6)
    rows = [(k, [round(rng.uniform(-1, 1), 1) for _ in range(4)], 1) for k in range(400)]
    odd = [(400, None, 1), (410, [1.0, None, 0.0, 0.0], 1), (420, [math.nan] * 4, 1), (430, [math.inf, 0.0, 0.0, 0.0], 1), (440, [1.0], 1), (None, [1.0] * 4, 1), (450, [], 1), (0, rows[0][1], 1)]
    got = top_k.top_k(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int"), F.col("vec_id") % 10 == 0)
    units = {k: [math.floor(256 * float(np.float32(x))) for x in v] for k, v, _ in [*rows, odd[4], odd[6]]}
    score = lambda a, b: sum(x * y for x, y in zip(units[a], units[b]))
    expected = {(q, n, c, score(q, c)) for q in units if q % 10 == 0 for n, c in enumerate(sorted((c for c in units if c != q), key=lambda c: (-score(q, c), c))[:5], 1)}
    assert {tuple(r) for r in got.collect()} == expected


def test_few_vectors_have_few_matches(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k.top_k(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_k.top_k(vectors.where("false"), F.col("vec_id") == 0).count() == 0


def test_copies_of_a_text_are_drawn_one_by_one(spark, monkeypatch, tmp_path):
    drawn = []
    monkeypatch.setattr(quality, "fit_scorer", lambda rows, good: drawn.append(len(rows)) or np.zeros(quality.FEATURES + 1, np.float32))
    spark.range(20_000).selectExpr("id AS doc_id", "'The same few words in every document.' AS text").write.parquet(f"{tmp_path}/documents.parquet")
    quality.good_documents(spark.read.parquet(f"{tmp_path}/documents.parquet"))
    quality.judged_documents(spark, str(tmp_path))
    assert len(drawn) == 2 and all(abs(n - quality.TRAINING_DOCS) < 500 for n in drawn)
