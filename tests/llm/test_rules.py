"""Benchmark leaks, licences, chat repair and the pipeline on small made-up rows."""

from __future__ import annotations

import os
from itertools import product

import pytest

import corpus_pipeline
from dispensa.llm import chat_roles, decontamination, licenses

# Invented questions and documents.
QUESTION = "A baker sells 12 rolls to Anna and 30 rolls to Peter every day. How many rolls does the baker sell to Anna and to Peter in 7 days if Anna also takes 5 kg of flour?"
CHANGED = "Intro words. A baker sells 14 rolls to Maria and 31 rolls to Paul every day. How many rolls does the baker sell to Maria and to Paul in 9 days if Maria also takes 6 miles of flour? The end."
MIXED_UP = CHANGED.replace("sell to Maria and to Paul", "sell to Gustav and to Hilda").replace("if Maria", "if Irma")


def test_changed_questions_are_found_if_consistent(spark):
    docs = spark.createDataFrame(
        [(1, QUESTION), (2, CHANGED), (3, MIXED_UP), (4, "A baker sells rolls to many people and never counts them in any way."), (5, None), (6, ""), (None, QUESTION), (7, QUESTION.lower()), (8, "x " * 90_000 + QUESTION)],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(10, QUESTION), (11, "too short"), (12, None), (None, QUESTION)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.leaked_items(docs, items).collect()}
    assert set(found) == {(1, 10), (2, 10), (7, 10), (8, 10)}
    assert found[1, 10]["share"] == found[1, 10]["agreement"] == 1
    assert decontamination.leaked_items(docs.where("false"), items).count() == decontamination.leaked_items(docs, items.where("false")).count() == 0
    kept = decontamination.without_leaks(docs.withColumnRenamed("text", "text").selectExpr("*", "1 AS leaking_id"), items)
    assert {r["doc_id"] for r in kept.collect()} == {3, 4, 5, 6, None} and kept.columns == ["doc_id", "text", "leaking_id"]


def test_each_copy_of_a_question_is_judged_alone(spark):
    longer = CHANGED.replace("every day", "every single day")
    docs = spark.createDataFrame([(1, f"{QUESTION} {CHANGED}"), (2, f"{longer} {QUESTION}"), (3, f"{MIXED_UP} {MIXED_UP}"), (4, f"{MIXED_UP} {longer}"), (5, QUESTION), (5, CHANGED)], "doc_id long, text string")
    items = spark.createDataFrame([(10, QUESTION), (11, CHANGED)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(docs, items).collect()}
    assert {(1, 10), (1, 11), (2, 10), (4, 10), (5, 10), (5, 11)} <= found and (3, 10) not in found


def test_questions_are_found_in_any_case_and_after_any_words(spark):
    short = "What is the capital of France?"
    texts = [f"Question: {short}", short.upper(), f"A heading\n{short.lower()}", "Question: What is the capital city of France?", QUESTION.upper(), QUESTION.lower().replace("12 rolls", "13 rolls")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(10, short), (11, QUESTION)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(docs, items).collect()}
    assert found == {(0, 10), (1, 10), (2, 10), (4, 11), (5, 11)}


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    files = [
        (1, "a/LICENSE", "Licensed under the Apache License, Version 2.0."),
        (2, "a/b/c/code.py", "x = 1"),
        (3, "a/b/own.py", "text\n  # Released under the MIT License.\nmore"),
        (4, "a/b/d/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        (5, "a/b/d/e/f.py", None),
        (6, "other/g.py", "A licence to roam is not a statement, whatever anyone in this long line thinks about it."),
        (7, None, "Licensed under CC BY-NC 4.0."),
        (8, "ab/h.py", ""),
        (None, "a/none.py", ""),
        (9, "top.py", "z " * 50_000),
    ]
    schema = "file_id long, path string, text string"
    got = {r["file_id"]: (r["license"], r["license_from"]) for r in licenses.scan_licenses(spark.createDataFrame(files, schema), "file_id").collect()}
    assert got == {1: ("Apache-2.0", "file"), 2: ("Apache-2.0", "a"), 3: ("MIT", "file"), 4: ("GPL-3.0", "file"), 5: ("GPL-3.0", "a/b/d"), 6: (None, None), 7: ("CC-BY-NC-4.0", "file"), 8: (None, None), None: ("Apache-2.0", "a"), 9: (None, None)}
    assert licenses.scan_licenses(spark.createDataFrame([], schema), "file_id").count() == 0


def test_wrapped_headers_and_whole_licence_files_are_found(spark):
    # Standard headers and licence texts around made-up code.
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\n"
    gpl = """# Copyright (C) 2020 Some Body
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
"""
    code = "".join(f"value_{k} = compute_{k}(other_{k})\n" for k in range(200))
    full = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    files = [("MPL-2.0", "m.c", mpl + code), ("GPL-3.0", "g3.py", gpl.format(3) + code), ("GPL-2.0", "g2.py", gpl.format(2) + code), (None, "none.py", "# No permission is needed.\n" + code)]
    files += [(name, f"{name}/LICENSE", text) for name, text in full.items()]
    rows = [(k, path, text) for k, (_, path, text) in enumerate(files)]
    got = {r["file_id"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "file_id long, path string, text string"), "file_id").collect()}
    assert [got[k] for k in range(len(files))] == [name for name, *_ in files]


def least_cost(roles) -> int:
    """The cheapest repair by trying every new role for every turn and every way to join turns."""
    best = 10**9
    for new in product((1, 2, 3), repeat=len(roles)):
        costs = {0: 0}
        for role, now in zip(roles, new):
            ((last, cost),) = costs.items()
            cost += 0 if role == chat_roles.ROLES[now - 1] else chat_roles.RELABEL
            ways = [cost + chat_roles.MERGE] if now == last else []
            ways += [cost] if now in chat_roles.FOLLOWS[last] else [cost + chat_roles.INSERT for m in chat_roles.FOLLOWS[last] if now in chat_roles.FOLLOWS[m]]
            costs = {now: min(ways, default=10**9)}
        best = min(best, *costs.values())
    return best


def test_repair_is_the_cheapest():
    for n in range(1, 5):
        for roles in product(("system", "user", "assistant", None), repeat=n):
            steps = chat_roles.repair(list(roles))
            cost = sum(m * chat_roles.MERGE + len(i) * chat_roles.INSERT + (chat_roles.ROLES[new - 1] != role) * chat_roles.RELABEL for role, (new, m, i) in zip(roles, steps))
            assert cost == least_cost(roles) == chat_roles.segment_costs(roles)[0].min()
            said = [r for new, merged, before in steps for r in (*before, *(() if merged else (new,)))]
            assert all(b in chat_roles.FOLLOWS[a] for a, b in zip([0, *said], said))


@pytest.mark.parametrize("segment", [1024, 3])
def test_chats_are_rendered_whole(spark, monkeypatch, segment):
    monkeypatch.setattr(chat_roles, "SEGMENT", segment)
    # Made-up chat turns with missing, repeated and unknown roles.
    rows = [(1, k, role, f"t{k}") for k, role in enumerate(["system", "user", "user", "assistant", "assistant", "system", "user", "assistant"])]
    rows += [(2, 0, "assistant", "hi"), (2, 1, "User ", None), (3, None, "robot", "?"), (3, 5, None, ""), (None, 1, "user", "lost"), (4, 0, "user", "same"), (4, 0, "user", "same")]
    got = chat_roles.repaired_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "segment").collect()
    chats = {}
    for r in got:
        chats[r["conv_id"]] = chats.get(r["conv_id"], "") + r["chat"]
    turn = lambda role, text: f"<|{role}|>\n{text}<|end|>\n"
    assert chats[2] == turn("user", "") + turn("assistant", "hi") + turn("user", "")
    assert chats[4] == turn("user", "same\n\nsame")
    assert set(chats) == {1, 2, 3, 4} and all(f"t{k}" in chats[1] for k in range(8))
    assert sum(r["cost"] for r in got if r["conv_id"] == 1) == least_cost([r[2] for r in rows[:8]])
    assert chat_roles.repaired_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        staged = stage(spark, docs, folder)
        docs = spark.createDataFrame(staged.collect(), staged.schema)
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert left <= kept and len(left) > len(kept) / 2, name
        assert docs.columns[: len(columns)] == columns
        kept = left


def test_one_of_the_documents_without_words_stays(spark):
    rows = [(3, None), (5, ""), (2, " \n\t"), (7, " "), (8, "One"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()} == {2, 7, 8, None}
    worded = docs.where("doc_id > 6")
    assert corpus_pipeline.keep_one_of_each_class(spark, worded, "").count() == 2
