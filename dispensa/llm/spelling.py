"""Spelling variants: words one letter apart, grouped under their most frequent form.

One inserted, deleted or replaced letter changes a word's letter counts by two at most, added
up over all letters.  K-d trees over letter counts, one for each word length, therefore bound
where a word's neighbours can be: boxes further away are never looked at.  A coarse tree deals
the vocabulary over tasks, a fine one finds the candidates within each, and the order of their
letters decides.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensa.llm.frames import batches_of, rows_of, sorted_groups, stored
from dispensa.session import materialize

MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times as frequent as a word its form has to be.
RATIO = 10
#: Words that the coarse trees are drawn from, and words that each of their leaves is meant to hold.
SAMPLE = 20_000
LEAF_WORDS = 20_000
_FINE_LEAF = 32
_PAIRED = 4096
_HELD = 100_000
_LETTERS = 32
_MOST = 100
_EVERYWHERE = np.zeros(_LETTERS, np.int8), np.full(_LETTERS, _MOST, np.int8)

#: Where each letter is counted: a to z apart, letters with accents in six groups.
_PLACES = np.arange(256) % 6 + 26
_PLACES[97:123] = np.arange(26)


@dataclass
class Box:
    """A node of a k-d tree: bounds of its letter counts, and its halves or, in a leaf, its members."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray
    halves: tuple[Box, ...] = ()
    leaf: int = 0

    def reached(self, counts: np.ndarray, rows: np.ndarray, reach: int) -> Iterator[tuple[Box, np.ndarray]]:
        """The leaves within `reach` of any of the `rows` of `counts`, each with the rows that reach it."""
        asked = counts[rows]
        apart = np.abs(asked - np.clip(asked, self.low, self.high))
        rows = rows[apart.sum(1, dtype=np.int16) <= reach]
        if len(rows) and not self.halves:
            yield self, rows
        elif len(rows):
            for half in self.halves:
                yield from half.reached(counts, rows, reach)


def tree(counts: np.ndarray, leaf_size: int, whole_space: bool = False) -> Box:
    """A k-d tree over rows of letter counts, halved where the counts spread most.

    With `whole_space` the boxes also cover what lies between and beyond the given rows.
    """
    leaves = 0

    def grow(members: np.ndarray, low: np.ndarray, high: np.ndarray) -> Box:
        nonlocal leaves
        own = counts[members]
        if not whole_space and len(own):
            low, high = own.min(0), own.max(0)
        if len(members) > leaf_size:
            letter = int(own.var(0).argmax())
            middle = int(np.median(own[:, letter]))
            middle -= int(middle == own[:, letter].max())
            below = own[:, letter] <= middle
            if 0 < below.sum() < len(own):
                left_high, right_low = high.copy(), low.copy()
                left_high[letter], right_low[letter] = middle, middle + 1
                return Box(low, high, members, (grow(members[below], low, left_high), grow(members[~below], right_low, high)))
        leaves += 1
        return Box(low, high, members, leaf=leaves - 1)

    return grow(np.arange(len(counts)), *_EVERYWHERE)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each word, in Latin-1, has each letter; up to 100 times, which brings no two words further apart."""
    letters = np.frombuffer(b"".join(words), np.uint8)
    of_word = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.bincount(of_word * _LETTERS + _PLACES[letters], minlength=len(words) * _LETTERS)
    return np.minimum(counts, _MOST).astype(np.int8).reshape(-1, _LETTERS)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which pairs of words, as rows of letters, are a single edit apart; `long` has at most one letter more."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= short.shape[1]


def near_pairs(words: list[bytes], others: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in `words` and `others` of those a single edit apart, piece by piece."""
    by_length: tuple[dict, dict] = defaultdict(list), defaultdict(list)
    for side, group in zip((words, others), by_length):
        for k, word in enumerate(side):
            group[len(word)].append(k)
    for length, own in by_length[0].items():
        own, own_words = np.array(own), [words[k] for k in own]
        own_letters = np.frombuffer(b"".join(own_words), np.uint8).reshape(-1, length)
        boxes = tree(letter_counts(own_words), _FINE_LEAF)
        for other_length in (length - 1, length, length + 1):
            asking = by_length[1].get(other_length)
            if not asking:
                continue
            asking, asking_words = np.array(asking), [others[k] for k in asking]
            letters = np.frombuffer(b"".join(asking_words), np.uint8).reshape(-1, other_length)
            counts = letter_counts(asking_words)
            for box, rows in boxes.reached(counts, np.arange(len(asking)), 2 if other_length == length else 1):
                for start in range(0, len(rows), _PAIRED):
                    mine, theirs = (side.ravel() for side in np.meshgrid(box.members, rows[start : start + _PAIRED]))
                    sides = own_letters[mine], letters[theirs]
                    near = one_edit(*(sides if other_length >= length else sides[::-1]))
                    yield own[mine[near]], asking[theirs[near]]


def word_counts(texts: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, n): how often the words of at least `min_length` letters occur in a column of texts.

    Words are maximal runs of the letters of Latin-1, with A to Z in lower case.
    """
    long_run = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % min_length)
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches):
        def rows():
            seen: Counter[str] = Counter()
            for batch in batches:
                for text in batch.column(0):
                    seen.update(long_run.findall((text.as_py() or "").encode().lower().decode()))
                    if len(seen) > _HELD:
                        yield from seen.items()
                        seen.clear()
            yield from seen.items()

        yield from batches_of(rows(), schema)

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


#: The tree of a length that the sample does not have.
_EVERYTHING = Box(*_EVERYWHERE, np.arange(0))


def _coarse_trees(words: DataFrame) -> dict[int, Box]:
    """A tree for each word length, from a sample of the vocabulary."""
    total = words.count()
    drawn = words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE).collect()
    by_length: dict[int, list[bytes]] = defaultdict(list)
    for row in drawn:
        by_length[len(row["word"])].append(row["word"].encode("latin-1"))
    leaf_size = max(1, LEAF_WORDS * len(drawn) // max(total, 1))
    trees = {length: tree(letter_counts(sample), leaf_size, whole_space=True) for length, sample in by_length.items()}
    for box in trees.values():
        _forget_members(box)
    return trees


def _forget_members(box: Box) -> None:
    box.members = box.members[:0]
    for half in box.halves:
        _forget_members(half)


def nearest_forms(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word's neighbours: (word, n, n_near, form, form_n) for distinct (word, n) rows.

    Neighbours are a single inserted, deleted or replaced letter apart.  The form is the most
    frequent neighbour, of equals the first in code-point order, if it occurs at least `ratio`
    times as often as the word.
    """
    trees = _coarse_trees(words)
    dealt_schema = pa.schema([("length", pa.int32()), ("leaf", pa.int32()), ("visits", pa.bool_()), ("word", pa.string()), ("n", pa.int64())])

    def deal(batches):
        """Each word to the leaf that it lies in, and as a visitor to the others in its reach."""

        def rows():
            for batch in batches:
                by_length = defaultdict(list)
                for word, n in rows_of(batch):
                    by_length[len(word)].append((word, n))
                for length, group in by_length.items():
                    counts = letter_counts([word.encode("latin-1") for word, _ in group])
                    home = np.empty(len(group), int)
                    for box, inside in trees.get(length, _EVERYTHING).reached(counts, np.arange(len(group)), 0):
                        home[inside] = box.leaf
                    for k, (word, n) in enumerate(group):
                        yield length, int(home[k]), False, word, n
                    for other in (length - 1, length, length + 1):
                        for box, near in trees.get(other, _EVERYTHING).reached(counts, np.arange(len(group)), 2 if other == length else 1):
                            for k in near[(home[near] != box.leaf) | (other != length)]:
                                yield other, box.leaf, True, *group[k]

        yield from batches_of(rows(), dealt_schema)

    found_schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])

    def look(batches):
        def rows():
            for _, group in sorted_groups(batches, 2):
                words, counts, n_own = [], [], 0
                for _, _, visits, word, n in group:
                    words.append(word.encode("latin-1"))
                    counts.append(n)
                    n_own += not visits
                n_near, best = [0] * n_own, [None] * n_own
                for own, others in near_pairs(words[:n_own], words):
                    for k, other in zip(own.tolist(), others.tolist()):
                        n_near[k] += 1
                        if best[k] is None or (-counts[other], words[other]) < (-counts[best[k]], words[best[k]]):
                            best[k] = other
                for k, other in enumerate(best):
                    form = other is not None and counts[other] >= ratio * counts[k]
                    yield words[k].decode("latin-1"), counts[k], n_near[k], *((words[other].decode("latin-1"), counts[other]) if form else (None, None))

        yield from batches_of(rows(), found_schema)

    dealt = words.select("word", "n").mapInArrow(deal, "length int, leaf int, visits boolean, word string, n long")
    # Own words come before visitors.
    dealt = dealt.repartition("length", "leaf").sortWithinPartitions("length", "leaf", "visits")
    return dealt.mapInArrow(look, "word string, n long, n_near long, form string, form_n long")


def with_roots(forms: DataFrame) -> DataFrame:
    """Adds `root`: the last word that is reached from form to form, or the word itself.

    Each round doubles the steps taken, so a chain of a thousand forms takes ten rounds.
    """
    steps = materialize(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(steps.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(texts: DataFrame, text_column: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of a corpus, each with its more frequent spelling: (word, form, root, n, n_near, form_n).

    Words have at least `min_length` letters and occur `min_count` times.  See `word_counts` for
    what a word is and `nearest_forms` for the choice of forms.  Null and empty texts have no
    words; repeated rows count each time; an empty table gives an empty result.
    """
    counts = stored(word_counts(texts.select(F.col(text_column).alias("text")), min_length).where(F.col("n") >= min_count))
    return with_roots(stored(nearest_forms(counts, ratio))).select("word", "form", "root", "n", "n_near", "form_n")
