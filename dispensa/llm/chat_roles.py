"""Repair of conversations whose roles don't alternate, at minimum cost, and their rendering.

A legal chat is an optional system turn, then user and assistant in turn.  A turn may stay,
be merged with the one before, get another role, or have empty turns put before it.  Each
change has a cost, and dynamic programming over the last role finds the cheapest repair.
Long conversations are worked on in segments: a segment's costs from each role to each role
form a small matrix, and the matrices of a conversation tell where each segment starts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensa.llm.frames import batches_of, sorted_groups
from dispensa.session import materialize

ROLES = ("system", "user", "assistant")
#: The roles that may follow each state; state 0 is the start, the others are the last role.
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL = 2, 3, 4
#: Turn numbers in one segment.
SEGMENT = 1024
_NEVER = 10**9
_MARK = re.compile(r"<(\\*)\|")
#: States in the order in which they are preferred at equal cost: a single unknown turn is a user's.
_PREFERRED = [0, 2, 3, 1]


def _steps() -> dict[str | None, list[list[tuple[int, int, tuple[int, ...]]]]]:
    """For each role and last state: (cost, new role, empty turns before it) of every way on."""
    ways: dict[str | None, list[list[tuple[int, int, tuple[int, ...]]]]] = {}
    for role in (*ROLES, None):
        ways[role] = []
        for state in range(4):
            options = []
            for new in (1, 2, 3):
                cost = 0 if role == ROLES[new - 1] else RELABEL
                if new == state:
                    options.append((cost + MERGE, new, ()))
                if new in FOLLOWS[state]:
                    options.append((cost, new, ()))
                else:
                    options += [(cost + INSERT, new, (between,)) for between in FOLLOWS[state] if new in FOLLOWS[between]]
            ways[role].append(sorted(options))
    return ways


_STEPS = _steps()


def _ways(role: str | None) -> list[list[tuple[int, int, tuple[int, ...]]]]:
    return _STEPS[role if role in ROLES else None]


def segment_costs(roles: Iterable[str | None]) -> np.ndarray:
    """The least cost of repairing these turns from each state (row) to each state (column)."""
    costs = np.where(np.eye(4, dtype=bool), 0, _NEVER)
    for role in roles:
        after = np.full((4, 4), _NEVER)
        for state, options in enumerate(_ways(role)):
            for cost, new, _ in options:
                after[:, new] = np.minimum(after[:, new], costs[:, state] + cost)
        costs = after
    return costs


def repair(roles: list[str | None], start: int = 0, end: int | None = None) -> list[tuple[int, bool, tuple[int, ...]]]:
    """The cheapest repair: each turn's role number, whether it joins the turn before, and the empty turns put before it.

    `start` is the state before the first turn, `end` the role that the last one must get.
    Of equally cheap repairs, the one that changes later turns wins.
    """
    costs, back = [0 if state == start else _NEVER for state in range(4)], []
    for role in roles:
        after, came = [_NEVER] * 4, [(0, (), False)] * 4
        for state, options in enumerate(_ways(role)):
            for cost, new, between in options:
                if costs[state] + cost < after[new]:
                    after[new], came[new] = costs[state] + cost, (state, between, new == state and not between)
        costs = after
        back.append(came)
    state = min(_PREFERRED, key=costs.__getitem__) if end is None else end
    out = []
    for came in reversed(back):
        before, between, merged = came[state]
        out.append((state, merged, between))
        state = before
    return out[::-1]


def escaped(text: str | None) -> str:
    """The text with a backslash in whatever looks like a mark, so that it can't end its turn or begin another.

    Taking one backslash out of each `<\\|` gives the text back.
    """
    return _MARK.sub(r"<\\\1|", text or "")


def render(text: str | None, role: int, merged: bool, inserted: tuple[int, ...], first: bool) -> str:
    """What one turn adds to the rendered chat; the next turn, or the end of the chat, closes it."""
    if merged:
        return f"\n\n{escaped(text)}"
    opened = "".join(f"<|{ROLES[r - 1]}|>\n<|end|>\n" for r in inserted)
    return f"{'' if first else '<|end|>\n'}{opened}<|{ROLES[role - 1]}|>\n{escaped(text)}"


def repaired_chats(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The conversations in legal order, rendered: one row per conversation and segment.

    Returns conv_id, segment, chat, n_turns, n_merged, n_relabelled, n_inserted and cost.  The
    chats of a conversation's segments, joined in order, are the whole; only one of more than
    1,024 turn numbers has more than one.  Turns go by number, null first, and those of equal
    numbers by role and text.  A role other than system, user or assistant, or none, gets the
    role that fits best.  A null text is empty, and
    a text's own marks are escaped.  Turns without a conversation are left out.
    """
    sorted_turns = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("conv_id"),
        F.coalesce(F.floor(F.col(turn_column) / SEGMENT), F.lit(-(2**62))).alias("segment"),
        F.col(turn_column).alias("turn"),
        F.lower(F.trim(F.col(role_column))).alias("role"),
        F.col(text_column).alias("text"),
    )
    keys = "conv_id", "segment"
    order = *keys, "turn", "role", "text"

    def measure(batches):
        def rows():
            for key, group in sorted_groups(batches, 2):
                yield *key, segment_costs(role for *_, role in group).ravel().tolist()

        yield from batches_of(rows(), pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("costs", pa.list_(pa.int64()))]))

    def connect(batches):
        """Where each segment of a conversation starts and ends on the cheapest way through all."""

        def rows():
            for (conv_id,), group in sorted_groups(batches, 1):
                segments = [(segment, np.array(costs).reshape(4, 4)) for _, segment, costs in group]
                reach, back = np.array([0, _NEVER, _NEVER, _NEVER]), []
                for _, costs in segments:
                    total = reach[:, None] + costs
                    back.append(total.argmin(0))
                    reach = total.min(0)
                state = min(_PREFERRED, key=reach.__getitem__)
                for (segment, _), came in zip(reversed(segments), reversed(back)):
                    yield conv_id, segment, int(came[state]), state
                    state = int(came[state])

        yield from batches_of(rows(), pa.schema([("of_conv", pa.int64()), ("of_segment", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))

    roles = sorted_turns.select("conv_id", "segment", "turn", "role").repartition(*keys).sortWithinPartitions("conv_id", "segment", "turn", "role")
    costs = roles.select(*keys, "role").mapInArrow(measure, "conv_id long, segment long, costs array<long>")
    ways = materialize(costs.repartition("conv_id").sortWithinPartitions(*keys).mapInArrow(connect, "of_conv long, of_segment long, start int, end int"))

    counts = "n_turns", "n_merged", "n_relabelled", "n_inserted", "cost"
    schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("chat", pa.string()), *((name, pa.int64()) for name in counts)])

    def write(batches):
        def rows():
            for (conv_id, segment, start, end), group in sorted_groups(batches, 4):
                said = [(role, text) for *_, role, text in group]
                steps = repair([role for role, _ in said], start, end)
                parts = [render(text, role, merged, inserted, not start and k == 0) for k, ((_, text), (role, merged, inserted)) in enumerate(zip(said, steps))]
                n_merged, n_inserted = sum(m for _, m, _ in steps), sum(len(i) for *_, i in steps)
                n_relabelled = sum(ROLES[new - 1] != role for (role, _), (new, *_) in zip(said, steps))
                yield conv_id, segment, "".join(parts), len(said), n_merged, n_relabelled, n_inserted, n_merged * MERGE + n_relabelled * RELABEL + n_inserted * INSERT

        yield from batches_of(rows(), schema, 500)

    placed = sorted_turns.join(ways, (F.col("conv_id") == F.col("of_conv")) & (F.col("segment") == F.col("of_segment")))
    placed = placed.select("conv_id", "segment", "start", "end", "turn", "role", "text").repartition(*keys).sortWithinPartitions(*order)
    written = placed.select("conv_id", "segment", "start", "end", "role", "text").mapInArrow(write, "conv_id long, segment long, chat string, " + ", ".join(f"{c} long" for c in counts))
    last = ways.groupBy("of_conv").agg(F.max("of_segment").alias("last_segment"))
    closed = F.when(F.col("segment") == F.col("last_segment"), F.concat("chat", F.lit("<|end|>\n"))).otherwise(F.col("chat"))
    return written.join(last, F.col("conv_id") == F.col("of_conv")).select("conv_id", "segment", closed.alias("chat"), *counts)


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations as legal, rendered chats, with what the repair changed."""
    return repaired_chats(spark.read.parquet(f"{folder}/conversations.parquet"))
