"""SimHash classes against all pairs of fingerprints that a plain version computes."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dispensa.llm import fingerprints

DOCS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_classes(prints: list[int], radius: int = 2) -> list[int]:
    """The position of the first member of each fingerprint's class."""
    heads = list(range(len(prints)))

    def head(k: int) -> int:
        while heads[k] != k:
            k = heads[k]
        return k

    for b, right in enumerate(prints):
        for a in range(b):
            if (prints[a] ^ right).bit_count() <= radius:
                low, high = sorted((head(a), head(b)))
                heads[high] = low
    return [head(k) for k in range(len(prints))]


def test_classes_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 40, 200]))) for _ in range(150)]
    for text in texts[:60]:
        near = text.split(" ")
        near[rng.randrange(len(near))] = "Changed"
        texts.append(" ".join(near))
    # Made up for the test: texts without words, other blanks, capitals and a very long one.
    texts += [None, "", " \t\n ", " ", texts[3].upper(), texts[4].replace(" ", "\x0b\r\n"), "long text " * 40_000]
    rows = [(1000 - k, text, "of another column") for k, text in enumerate(texts)]
    got = fingerprints.similar_by_fingerprint(spark.createDataFrame([*rows, rows[5]], DOCS)).collect()
    assert len(got) == len(rows) + 1
    rows.sort()
    prints = [plain_fingerprint(text) for _, text, _ in rows]
    heads = plain_classes(prints)
    expected = {doc_id: (fingerprint, rows[head][0]) for (doc_id, _, _), fingerprint, head in zip(rows, prints, heads)}
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in got} == expected
    assert len(set(heads)) < len(set(prints))


@pytest.mark.parametrize("parts", [2, 4, 8])
def test_tiles_and_blocks_lose_no_link(spark, monkeypatch, parts):
    monkeypatch.setattr(fingerprints, "BLOCK", 16)
    rng = random.Random(parts)
    prints = {0, 2**64 - 1, 1, 3, 7}
    for _ in range(40):
        prints.add(rng.getrandbits(64))
    for _ in range(300):
        a = rng.choice(sorted(prints))
        prints.add(a ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.randrange(2) << rng.randrange(64)))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    links = [(r["a"] % 2**64, r["b"] % 2**64) for r in fingerprints.fingerprint_links(frame, parts=parts).collect()]
    assert all(0 < (a ^ b).bit_count() for a, b in links)
    place = {x: k for k, x in enumerate(prints)}
    heads = list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            heads[place[a]] = heads[place[b]] = min(heads[place[a]], heads[place[b]])
    assert heads == plain_classes(prints)


def test_large_groups_give_few_edges():
    group = np.array([1 << a | 1 << b for a in range(64) for b in range(a)], np.uint64) ^ np.uint64(12345)
    a, b = fingerprints.linking_edges(group, group)
    assert len(a) < 2 * len(group)


def test_empty_tables_and_missing_ids(spark):
    assert fingerprints.similar_by_fingerprint(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "no id here", ""), (None, "no id here", ""), (7, "", ""), (None, None, "")]
    got = fingerprints.similar_by_fingerprint(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in got) == [("7", "7"), ("None", "7"), ("None", "None"), ("None", "None")]
