"""Quality classifier without hand-made labels.

Simple heuristics vote on every document: good, bad, or no opinion.  Expectation-maximisation
over the counts of all vote patterns estimates how far each heuristic can be trusted, and so
how likely each document is good.  These posterior labels train a linear scorer on hashed
character patterns, which then judges every document.

Whether letters form words is told by the corpus itself, in any language: three letters in
a row that hardly any document has are rare, and prose has few of those.  Since a corpus may
lack such noise, the scorer also learns it from copies of documents with random letters.

Empty and null texts and those without words have no patterns and get the scorer's constant; texts of
fewer than five words are judged by their patterns alone.  Equal texts get equal scores, and
a repeated row counts each time.  An empty table trains a scorer that calls everything 0.5.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.llm.frames import rows_of, unused_name
from dispensa.llm.words import ngram_hashes, word_hashes

BAD, GOOD, SILENT = 0, 1, 2
#: Documents that train the scorer, about; they are drawn by a hash of their ids and texts.
TRAINING_DOCS = 8_000
FEATURES = 1024
#: One training document in so many is shown with random letters, as an example of noise.
NOISE_EVERY = 8
#: Three letters are rare if the corpus has them less often than this share of an even spread.
#: So noise that makes up more than this share of the corpus is taken for one of its languages.
RARE = 0.1
_TRIPLES = 26**3
_LETTER = np.full(256, _TRIPLES, np.int32)
_LETTER[65:91] = _LETTER[97:123] = np.arange(26)
#: Classes of bytes: white space, small letters, capitals, digits, marks of ordinary prose; every other sign is a class of its own.
_SPACE, _SMALL, _CAPITAL, _DIGIT, _MARK, _SIGN = range(6)
_CLASS = np.full(256, _SMALL, np.uint32)
_CLASS[:128] = _SIGN + np.arange(128)
for _class, _characters in ((_SPACE, b" \t\n\x0b\x0c\r"), (_SMALL, bytes(range(97, 123))), (_CAPITAL, bytes(range(65, 91))), (_DIGIT, b"0123456789"), (_MARK, b".,;:'\"?()-")):
    _CLASS[list(_characters)] = _class


class Scorer(NamedTuple):
    """A trained scorer: its weights, the last one constant, and which letter triples its corpus hardly has."""

    weights: np.ndarray
    rare: np.ndarray


def letter_triples(text: str | None) -> np.ndarray:
    """A number for every three letters from A to Z in a row, in either case."""
    letters = _LETTER[np.frombuffer((text or "").encode(), np.uint8)]
    triples = (letters[:-2] * 26 + letters[1:-1]) * 26 + letters[2:]
    return triples[np.maximum(np.maximum(letters[:-2], letters[1:-1]), letters[2:]) < 26]


def rare_triples(texts: DataFrame, rare: float = RARE) -> np.ndarray:
    """Which letter triples are rare over all rows of `texts`, which has one text column."""
    schema = pa.schema([("triple", pa.int32()), ("n", pa.int64())])

    def count(batches):
        total = np.zeros(_TRIPLES, np.int64)
        for batch in batches:
            for (text,) in rows_of(batch):
                total += np.bincount(letter_triples(text), minlength=_TRIPLES)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], schema=schema)

    counts = np.zeros(_TRIPLES)
    for row in texts.mapInArrow(count, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row["triple"]] = row["n"]
    return counts * _TRIPLES < rare * counts.sum()


def rare_share(text: str | None, rare: np.ndarray) -> float:
    """The share of a text's letter triples that are rare; 0 for one with fewer than ten."""
    triples = letter_triples(text)
    return float(rare[triples].mean()) if len(triples) >= 10 else 0.0


def with_random_letters(text: str) -> str:
    """The text with every small letter from a to z replaced by a random one, the same each time."""
    data = np.frombuffer(text.encode(), np.uint8).copy()
    small = (data >= 97) & (data <= 122)
    data[small] = np.random.default_rng(zlib.crc32(data)).integers(97, 123, small.sum())
    return data.tobytes().decode()


def votes(text: str | None, rare: np.ndarray) -> list[int]:
    """Each heuristic's opinion of a text; all are silent on one of fewer than five words."""
    words = word_hashes(text)
    if len(words) < 5:
        return [SILENT] * len(HEURISTICS)
    classes = _CLASS[np.frombuffer(text.encode(), np.uint8)]
    count = np.bincount(np.minimum(classes, _SIGN), minlength=_SIGN + 1)
    letters = max(1, count[_SMALL] + count[_CAPITAL])
    grams = ngram_hashes(words)
    return [*(judge(count, letters, words, grams, classes) for judge in PATTERN_HEURISTICS), _known_letters(rare_share(text, rare))]


def _few_signs(count, letters, words, grams, classes) -> int:
    share = count[_SIGN] / len(words)
    return BAD if share > 0.25 else GOOD if share < 0.1 else SILENT


def _few_capitals(count, letters, words, grams, classes) -> int:
    share = count[_CAPITAL] / letters
    return BAD if share > 0.3 else GOOD if share < 0.1 else SILENT


def _varied_words(count, letters, words, grams, classes) -> int:
    share = np.count_nonzero(words[1:] == words[:-1]) / len(words)
    return BAD if share > 0.3 else GOOD if share < 0.05 else SILENT


def _no_loops(count, letters, words, grams, classes) -> int:
    share = len(np.unique(grams)) / len(grams)
    return BAD if share < 0.6 else GOOD if share > 0.9 else SILENT


def _plain_word_ends(count, letters, words, grams, classes) -> int:
    """In prose few words end with anything but a letter, and then with one mark."""
    ends = classes[:-1][classes[1:] == _SPACE]
    share = np.count_nonzero(ends >= _SIGN) / max(1, len(ends))
    return BAD if share > 0.3 else GOOD if share < 0.05 else SILENT


def _sentences(count, letters, words, grams, classes) -> int:
    """In prose some words start with a capital, and most don't."""
    starts = classes[1:][classes[:-1] == _SPACE]
    share = np.count_nonzero(starts == _CAPITAL) / max(1, len(starts))
    return BAD if share > 0.5 else GOOD if 0.01 < share < 0.3 else SILENT


def _known_letters(share: float) -> int:
    """Words of any language in the corpus are made of letters that often stand together."""
    return BAD if share > 0.3 else GOOD if share < 0.1 else SILENT


PATTERN_HEURISTICS = (_few_signs, _few_capitals, _varied_words, _no_loops, _plain_word_ends, _sentences)
HEURISTICS = (*PATTERN_HEURISTICS, _known_letters)


def with_noise(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vote patterns, their counts, and which are known as bad: those of copies with random letters, added for one document in `NOISE_EVERY`.

    Random letters leave all votes as they are but the one on letters.
    """
    noise = patterns[patterns[:, -1] != SILENT]
    noise[:, -1] = BAD
    added = counts[patterns[:, -1] != SILENT] / NOISE_EVERY
    return np.r_[patterns, noise], np.r_[counts, added], np.arange(len(patterns) + len(noise)) >= len(patterns)


def fit_votes(patterns: np.ndarray, counts: np.ndarray, known_bad: np.ndarray | bool = False, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Trust in the heuristics from how often each pattern of votes occurs.

    Returns the log odds of good against bad for each heuristic's votes, and of the prior.
    Expectation-maximisation starts from the share of good votes; one bad vote already
    counts as doubt, since a heuristic looks for one kind of fault only.  Silence tells nothing.
    Patterns `known_bad` stay bad throughout.
    """
    shown = patterns[:, :, None] == np.arange(3)
    good = np.where((patterns == BAD).any(1), 0.1, 0.9)
    for _ in range(rounds):
        good = np.where(known_bad, 0.0, good)
        weight = np.stack([1 - good, good]) * counts
        seen = np.einsum("cp,phv->chv", weight, shown) + 0.5
        rates = np.log(seen / seen[:, :, :SILENT].sum(2, keepdims=True))
        prior = np.log((weight.sum(1) + 1) / (weight.sum() + 2))
        odds, base = (rates[1] - rates[0]) * (np.arange(3) != SILENT), np.array([prior[1] - prior[0]])
        good = posterior(patterns, odds, base)
    return odds, base


def posterior(patterns: np.ndarray, odds: np.ndarray, base: np.ndarray) -> np.ndarray:
    """The probability that documents with these votes are good."""
    total = base[0] + odds[np.arange(patterns.shape[1]), patterns].sum(1)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def features(text: str | None, rare: np.ndarray) -> np.ndarray:
    """Hashed counts of character patterns, scaled to length 1: three runs of byte classes in a row, and repeated words.

    The last feature is the share of rare letter triples, as it is.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    classes = _CLASS[data]
    runs = classes[np.flatnonzero(np.r_[True, classes[1:] != classes[:-1]])] if len(classes) else classes
    out = np.zeros(FEATURES, np.float32)
    if len(runs) > 2:
        pattern = (runs[:-2] * np.uint32(0x9E3779B1) ^ runs[1:-1]) * np.uint32(0x85EBCA6B) ^ runs[2:]
        out[1:-1] = np.bincount((pattern * np.uint32(0xC2B2AE35) >> np.uint32(8)) % (FEATURES - 2), minlength=FEATURES - 2)
    words = word_hashes(text)
    out[0] = np.count_nonzero(words[1:] == words[:-1])
    out = np.sqrt(out)
    out /= max(1.0, float(np.linalg.norm(out)))
    out[-1] = rare_share(text, rare)
    return out


def fit_scorer(rows: np.ndarray, good: np.ndarray, rounds: int = 400, rate: float = 20.0, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic scorer, the last one constant, by accelerated gradient descent on soft labels."""
    rows = np.c_[rows, np.ones(len(rows), np.float32)]
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for k in range(rounds if len(rows) else 0):
        slope = rows.T @ (1 / (1 + np.exp(-(rows @ ahead))) - good) / len(rows) + decay * ahead
        before, weights = weights, (ahead - rate / 4 * slope).astype(np.float32)
        ahead = weights + np.float32(k / (k + 3)) * (weights - before)
    return weights


def train(docs: DataFrame, text_column: str = "text", training_docs: int = TRAINING_DOCS) -> Scorer:
    """The scorer for this corpus.

    The trust in the heuristics comes from the votes on all documents; the scorer is fitted
    on about `training_docs` of them, whatever the size of the corpus.  All columns of `docs`
    count in the draw: with an id among them, copies of a text are drawn one by one.
    """
    rare = rare_triples(docs.select(text_column))

    @F.pandas_udf("array<int>")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(text, rare) for text in texts], dtype=object)

    counted = docs.select(vote(text_column).alias("votes")).groupBy("votes").count().collect()
    if not counted:
        return Scorer(np.zeros(FEATURES + 1, np.float32), rare)
    patterns, counts = np.array([row["votes"] for row in counted]), np.array([row["count"] for row in counted])
    odds, base = fit_votes(*with_noise(patterns, counts))

    @F.pandas_udf("good double, features binary")
    def example(texts: pd.Series) -> pd.DataFrame:
        good = posterior(np.array([votes(text, rare) for text in texts]).reshape(-1, len(HEURISTICS)), odds, base)
        noisy = np.array([len(letter_triples(text)) >= 10 and zlib.crc32(text.encode()) % NOISE_EVERY == 0 for text in texts], bool)
        shown = [with_random_letters(text) if noise else text for text, noise in zip(texts, noisy)]
        return pd.DataFrame({"good": np.where(noisy, 0.0, good), "features": [features(text, rare).astype(np.float16).tobytes() for text in shown]})

    parts = 1 << 30
    drawn = docs.where(F.pmod(F.xxhash64(*docs.columns), F.lit(parts)) < int(parts * min(1.0, training_docs / counts.sum())))
    examples = drawn.select(example(text_column).alias("e")).select("e.*").orderBy("features", "good").collect()
    rows = np.array([np.frombuffer(row["features"], np.float16) for row in examples], np.float32).reshape(-1, FEATURES)
    return Scorer(fit_scorer(rows, np.array([row["good"] for row in examples], np.float32)), rare)


def quality(text: Column, scorer: Scorer) -> Column:
    """The scorer's probability that a text is good."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights, rare = scorer
        totals = np.array([features(text, rare) @ weights[:-1] + weights[-1] for text in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(totals, -30, 30))))

    return score(text)


def good_documents(docs: DataFrame, text_column: str = "text", least: float = 0.5, id_column: str = "doc_id") -> DataFrame:
    """The documents that the classifier keeps, unchanged."""
    name = unused_name(docs, "quality")
    scored = docs.withColumn(name, quality(F.col(text_column), train(docs.select(id_column, text_column), text_column)))
    return scored.where(F.col(name) >= least).drop(name)


def judged_documents(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """Every corpus document's quality and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = docs.select("doc_id", quality(F.col("text"), train(docs)).alias("quality"))
    return scored.withColumn("keep", F.col("quality") >= least)
