"""Cleaning against a plain-Python version on random made-up lines full of repeats."""

from __future__ import annotations

import datetime as dt
import math
import random

from dispensa.operators import cleaning
from dispensa.schema import MEASURES
from tests import builders as b


def _random_case(seed: int):
    rng = random.Random(seed)
    files = [f"d/f{i:02d}.csv" for i in range(8)]
    received = {f: (None if rng.random() < 0.25 else f"2014-02-{rng.randint(1, 3):02d} 10:00") for f in files}
    listed = [f for f in files if rng.random() < 0.8]
    texts = ["1/2/2014", "01/02/2014", "1/3/2014", "1/4/2014", "2/30/2014", "", "1/5/2014"]
    lines = []
    for f in files:
        for n in range(1, rng.randint(2, 9)):
            values = {m: rng.choice([None, float("nan"), 0.0, 1.0, 2.5, -1.0]) for m in MEASURES[:3]}
            lines.append((f, n, rng.choice([1, 2]), rng.choice(texts), values,
                          (2014, 1, rng.randint(0, 300), rng.choice(["Thursday", "thursday ", None]))))
            if rng.random() < 0.3:  # a repeated line later in the same file
                lines.append((f, n + 100, *lines[-1][2:]))
    manifest = [(f, 1, "daily", "M/d/yyyy", received[f]) for f in listed]
    return lines, manifest


def _brute_force(lines, manifest):
    arrival = {f: (dt.datetime.fromisoformat(r) if r else None) for f, _, _, _, r in manifest}
    kept = {}
    for f, n, outlet, text, values, extra in lines:
        try:
            m, d, y = (int(p) for p in text.split("/"))
            day = dt.date(y, m, d)
        except ValueError:
            continue
        r = arrival.get(f)
        order = (r is None, r or dt.datetime.min, f, n)
        filled = tuple(0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else v
                       for v in (values.get(m, 0.0) for m in MEASURES))
        row = (filled, extra[3])
        if (outlet, day) not in kept or order < kept[(outlet, day)][0]:
            kept[(outlet, day)] = (order, row)
    return {k: v[1] for k, v in kept.items()}


def test_clean_matches_plain_python_on_random_cases(spark):
    for seed in range(6):
        lines, manifest = _random_case(seed)
        raw = b.raw_lines(spark, "daily", lines)
        files = b.files(spark, manifest)
        got = {
            (r["outlet_id"], r["date"]): (tuple(r[m] for m in MEASURES), r["weekday"])
            for r in cleaning.clean_exports(raw, files, "daily").collect()
        }
        assert got == _brute_force(lines, manifest), seed
        report = cleaning.cleaning_report(raw, files, "daily").first()
        assert report["rows_in"] == len(lines)
        assert report["rows_out"] == len(got)
        assert report["rows_in"] == (report["rows_out"] + report["rows_quarantined"]
                                     + report["dupe_rows"] + report["dupe_dates"])
