"""Spelling variants against edits tried out letter by letter."""

from __future__ import annotations

import random

import pytest

from dispensa.llm import spelling


def edits(word: str, letters: str) -> set[str]:
    """All words that are one inserted, deleted or replaced letter away."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_forms(counts: dict[str, int]) -> set[tuple]:
    letters = "".join(sorted(set("".join(counts))))
    near = {word: sorted((-counts[w], w) for w in edits(word, letters) if w in counts) for word in counts}
    forms = {word: found[0][1] for word, found in near.items() if found and -found[0][0] >= 10 * counts[word]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))))
    return rows


@pytest.mark.parametrize("leaf_words", [20, 20_000])
def test_forms_and_roots_equal_tried_edits(spark, monkeypatch, leaf_words):
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    rng = random.Random(8)
    words = {"".join(rng.choices("abcdeéÿ", k=rng.choice([7, 8, 8, 9, 12]))) for _ in range(250)}
    for _ in range(600):
        words.add(rng.choice(sorted(edits(rng.choice(sorted(words)), "abcé"))))
    words.add("x" * 5000)
    counts = {word: 10 ** rng.randrange(5) + 1 for word in words}
    forms = spelling.nearest_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))
    got = [tuple(r) for r in spelling.with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(got) == len(counts) and set(got) == plain_forms(counts)
    assert any(root not in (word, form) for word, form, root, *_ in got)


def test_words_of_texts(spark):
    # Texts made up for the test; the last one has a single word of 300,000 letters.
    texts = ["Warehouse warehouse, WAREHOUSE! warehous", "the warehous_warehouse", None, "", "ÉTAGÈRES étagères ÉTAGÈRES 1234567", "a" * 300_000]
    rows = [(text, "n") for text in texts * 2]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "text string, word string"), ratio=2).collect()
    counts = {r["word"]: r["n"] for r in got}
    assert counts == {"warehouse": 8, "warehous": 4, "ÉtagÈres": 4, "étagères": 2, "a" * 300_000: 2}
    assert {r["word"]: r["form"] for r in got if r["form"]} == {"warehous": "warehouse"}
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
