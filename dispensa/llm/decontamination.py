"""Search for benchmark items in documents, also where numbers, names or units were changed.

Texts are turned into templates: numbers, names and units become typed placeholders.  An
item's windows of five template words are joined with those of the documents by hash.  A
document that holds most of an item's windows is a leak if its values fill the item's slots
consistently, that is, if one value of the item always stands as the same value there.  Names
are told by capitals, which depend on case and on the words before; so windows are also
compared with their names as plain words, and one of the two forms is enough.  Each
copy of an item is judged on its own, since a document may hold several with other values.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.llm.frames import batches_of, rows_of, sorted_groups, unused_name
from dispensa.llm.repeats import BitFilter, seen_filters
from dispensa.llm.words import BLANK, BYTE_VALUES, NGRAM, bytes_of, ngram_hashes, polynomial_hashes, word_starts
from dispensa.session import materialize

MIN_SHARE = 0.8
FILTER_BITS = 1 << 24
#: Units of length, mass, volume, time, speed, temperature, money and data.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ml l liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years mph kph celsius fahrenheit degrees "
    "cent cents dollar dollars euro euros percent kb mb gb tb".split()
)
_EDGES = "\"'`()[]{}<>.,;:!?*_"
#: What a byte tells about its word: a digit, a small letter, a capital, or the end of a sentence.
_DIGIT, _SMALL, _CAPITAL, _END = 1, 2, 4, 8
_KINDS = np.zeros(256, np.uint8)
for _kind, _characters in ((_DIGIT, b"0123456789"), (_SMALL, bytes([*range(97, 123), *range(128, 256)])), (_CAPITAL, bytes(range(65, 91))), (_END, b".!?")):
    _KINDS[list(_characters)] = _kind
#: Signs don't count, so that a word is the same with and without quotes or a comma.
_VALUES = np.where(_KINDS & (_DIGIT | _SMALL | _CAPITAL), BYTE_VALUES, np.uint64(0))
_SOLID = _VALUES > 0
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))


def _places(data: np.ndarray) -> np.ndarray:
    """Where the first letter or digit of each word stands; words without any are left out."""
    places = word_starts(data)
    signs = np.flatnonzero(~_SOLID[data[places]])
    while len(signs):
        places[signs] += 1
        inside = places[signs] < len(data)
        over = np.ones(len(signs), bool)
        over[inside] = BLANK[data[places[signs[inside]]]]
        places[signs[over]] = -1
        signs = signs[~over]
        signs = signs[~_SOLID[data[places[signs]]]]
    return places[places >= 0]


def _hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    return polynomial_hashes(_VALUES[data], places)


_UNIT_HASHES = np.concatenate([_hashes(data, _places(data)) for data in map(bytes_of, sorted(UNITS))])
#: Whether any unit's hash ends with these 16 bits.
_UNIT_ENDS = np.isin(np.arange(1 << 16), _UNIT_HASHES & np.uint64(0xFFFF))


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of a text start, and the hashes of its template, with names as placeholders and as plain words.

    A word with a digit is a number.  A capitalised word is a name unless it starts a sentence.
    """
    data = bytes_of(text)
    places = _places(data)
    if not len(places):
        return places, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = _hashes(data, places)
    kinds = np.bitwise_or.reduceat(_KINDS[data], places)
    units = np.flatnonzero(_UNIT_ENDS[hashes & np.uint64(0xFFFF)])
    hashes[units[np.isin(hashes[units], _UNIT_HASHES)]] = _UNIT
    capitals = np.flatnonzero(_KINDS[data[places]] == _CAPITAL)
    inside = (kinds[capitals - 1] & _END == 0) & (capitals > 0)
    hashes[kinds & _DIGIT > 0] = _NUMBER
    named = hashes.copy()
    named[capitals[inside & (kinds[capitals] & (_SMALL | _DIGIT) == _SMALL)]] = _NAME
    return places, named, hashes


def template_windows(text: str | None) -> np.ndarray:
    """Hashes of all windows of five template words in both forms; a shorter text has none."""
    _, *forms = template(text)
    return np.unique([ngram_hashes(hashes) for hashes in forms]) if len(forms[0]) >= NGRAM else np.zeros(0, np.uint64)


def _slots(data: bytes, places: np.ndarray, hashes: np.ndarray, at: int) -> tuple[str, ...]:
    """The values that fill the placeholders of the window at `at`."""
    slots = [int(places[k]) for k in range(at, at + NGRAM) if hashes[k] <= _UNIT]
    return tuple(data[place:].split(None, 1)[0].decode().rstrip(_EDGES).lower() for place in slots)


def _windows(texts: DataFrame, id_name: str, known=None) -> DataFrame:
    """(id, window, named, place, slots) for each window of the texts, or only for those in a filter.

    A window with names has two rows, one for each form; `named` is its hash with names as
    placeholders in both.  Places grow by one from word to word; texts that share an id have places far apart.
    """
    schema = pa.schema([(id_name, pa.int64()), ("window", pa.int64()), ("named", pa.int64()), ("place", pa.int64()), ("slots", pa.list_(pa.string()))])

    def find(batches):
        wanted = BitFilter(FILTER_BITS, known.value) if known else None

        def rows():
            for batch in batches:
                for key, text in rows_of(batch):
                    places, *forms = template(text)
                    if len(places) < NGRAM:
                        continue
                    named, plain = (ngram_hashes(hashes) for hashes in forms)
                    base = None
                    for hashes, windows, new in ((forms[0], named, np.ones(len(named), bool)), (forms[1], plain, plain != named)):
                        hits = np.flatnonzero(new & wanted.holds(windows) if wanted else new)
                        if len(hits) and base is None:
                            data = text.encode()
                            base = zlib.crc32(data) >> 1 << 32
                        yield from ((key, int(windows[k].view(np.int64)), int(named[k].view(np.int64)), base + int(k), _slots(data, places, hashes, k)) for k in hits)

        yield from batches_of(rows(), schema)

    return texts.mapInArrow(find, f"{id_name} long, window long, named long, place long, slots array<string>")


def _agreement(held: Iterable[tuple]) -> float:
    """The part of the slot values that stand for the item's values consistently; 1 without slots."""
    votes = Counter(pair for _, theirs, ours in held for pair in zip(theirs, ours))
    most: dict[str, int] = {}
    for (value, _), n in votes.items():
        most[value] = max(n, most.get(value, 0))
    return sum(most.values()) / votes.total() if votes else 1.0


def _copies(hits: Iterable[tuple[int, dict[int, tuple]]]) -> Iterator[list[tuple]]:
    """Splits a document's hits, in the order of their places, where the item starts over.

    A hit has the places of the item that it may stand for.  The one that goes on from the
    last hit word by word comes first, then the next one ahead, as after words put in or left out.
    """
    copy: list[tuple] = []
    at = last = 0
    for place, choices in hits:
        following = last + place - at
        if not copy or following not in choices:
            following = min((k for k in choices if k > last), default=-1) if copy else -1
        if following < 0:
            if copy:
                yield copy
            copy, following = [], min(choices)
        copy.append(choices[following])
        at, last = place, following
    if copy:
        yield copy


def _best_copy(hits: Iterable[tuple[int, dict[int, tuple]]], n_windows: int, min_share: float) -> tuple[float, float] | None:
    """(share, agreement) of the copy that fits best, or of all hits together, as where sentences changed places."""
    together: set[tuple] = set()

    def seen():
        for place, choices in hits:
            together.update(choices.values())
            yield place, choices

    def fits():
        for held in (*_copies(seen()), together):
            share = len({window for window, _, _ in held}) / n_windows
            if share >= min_share and (agreement := _agreement(held)) >= min_share:
                yield agreement, share

    agreement, share = max(fits(), default=(0.0, 0.0))
    return (share, agreement) if share else None


def leaked_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, share, agreement).

    `share` is the part of the item's windows that one copy in the document holds and
    `agreement` the part of its slot values that stand for the item's values consistently (1
    without slots); both are at least `min_share`.  The best copy counts.  Items of fewer than
    five words have no window and are not searched.  Null texts and rows without an id take no
    part; of items or documents that repeat an id, the windows count together.
    """
    questions = items.where(F.col(item_column).isNotNull()).select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text_column).alias("text"))
    known, _ = seen_filters(questions.select("text"), template_windows, FILTER_BITS)
    wanted = materialize(_windows(questions, "item_id"))
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    hits = materialize(_windows(texts, "doc_id", known))

    sizes = wanted.groupBy("item_id").agg(F.countDistinct("named").alias("n_windows"))
    held = hits.select("doc_id", "window").distinct().join(wanted.select("item_id", "window", "named").distinct(), "window")
    held = held.groupBy("doc_id", "item_id").agg(F.countDistinct("named").alias("n_held")).join(sizes, "item_id")
    found = materialize(held.where(F.col("n_held") / F.col("n_windows") >= min_share).select("doc_id", "item_id", "n_windows"))

    theirs = wanted.groupBy("item_id", "window").agg(F.collect_list(F.struct("place", "named", "slots")).alias("choices"))
    filled = hits.join(found, "doc_id").join(theirs, ["item_id", "window"]).select("doc_id", "item_id", "n_windows", "place", "slots", "choices")
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("share", pa.float64()), ("agreement", pa.float64())])

    def judge(batches):
        def choices(rows):
            for place, same in groupby(rows, itemgetter(3)):
                # Of two forms the one with more slots, where names count too, stays.
                forms = sorted(((slots, options) for *_, slots, options in same), key=lambda form: len(form[0]))
                yield place, {c["place"]: (c["named"], tuple(c["slots"]), tuple(slots)) for slots, options in forms for c in options}

        def rows():
            for (doc_id, item_id, n_windows), group in sorted_groups(batches, 3):
                if best := _best_copy(choices(group), n_windows, min_share):
                    yield doc_id, item_id, *best

        yield from batches_of(rows(), schema)

    keys = ["doc_id", "item_id"]
    return filled.repartition(*keys).sortWithinPartitions(*keys, "place").mapInArrow(judge, "doc_id long, item_id long, share double, agreement double")


def without_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    leak = unused_name(docs, "leaking_id")
    leaks = leaked_items(docs, items, id_column).select(F.col("doc_id").alias(leak)).distinct()
    return docs.join(leaks, docs[id_column] == leaks[leak], "left_anti")


def leaking_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus documents that hold a benchmark item, with the item and how well it fits."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return leaked_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
