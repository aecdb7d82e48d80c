"""Streaming cleaning over landed export CSV files, with a stop and a restart."""

from __future__ import annotations

import os
import time
from pathlib import Path

from dispensa.operators import cleaning
from dispensa.sources.landing import read_export_csv
from dispensa.streaming.ingest import CategoryTotals, StreamingCleaner
from tests import builders as b

HEADER = "datum,A02BC,A10BA,C07AB,C09AA,C10AA,J01CA,N02BB,N06AB,R05CB,D07AC,Year,Month,Hour,Weekday Name\n"


def _land(folder: Path, name: str, lines: list[str], stamp: float) -> None:
    path = folder / name
    path.write_text(HEADER + "".join(line + "\n" for line in lines))
    os.utime(path, (stamp, stamp))


def test_csv_landing_stream_equals_batch_cleaning(spark, scratch):
    folder = Path(scratch) / "landing" / "daily"
    folder.mkdir(parents=True)
    now = time.time() - 100
    # Made-up daily exports: the second file resends a day with other values, the
    # third arrives after the restart with a late day and another correction.
    _land(folder, "PH1_a.csv", ["1/6/2014,3,1,0,0,0,0,0,0,0,0,2014,1,250,Monday",
                                "1/7/2014,2,0,0,0,0,0,0,0,0,5,2014,1,250,Tuesday",
                                "2/30/2014,1,1,1,1,1,1,1,1,1,1,2014,2,250,Sunday"], now)
    _land(folder, "PH1_b.csv", ["1/7/2014,9,9,9,9,9,9,9,9,9,9,2014,1,250,Tuesday",
                                "1/8/2014,NA,4,0,0,0,0,0,0,0,0,2014,1,250,Wednesday"], now + 10)
    manifest_rows = [("landing/daily/PH1_a.csv", 1, "daily", "M/d/yyyy", "2014-02-01 10:00"),
                     ("landing/daily/PH1_b.csv", 1, "daily", "M/d/yyyy", "2014-02-02 10:00"),
                     ("landing/daily/PH1_c.csv", 1, "daily", "M/d/yyyy", "2014-02-03 10:00")]
    manifest = b.files(spark, manifest_rows)
    root = f"{scratch}/state"

    def run():
        totals = CategoryTotals(spark, root)
        cleaner = StreamingCleaner(spark, "daily", lambda: manifest, root, followers=[totals])
        cleaner.start(str(folder), max_files_per_trigger=1, csv_sender="PH1").awaitTermination()
        return cleaner, totals

    run()
    _land(folder, "PH1_c.csv", ["1/5/2014,1,0,0,0,0,0,0,0,0,0,2014,1,250,Sunday",
                                "1/8/2014,7,7,7,7,7,7,7,7,7,7,2014,1,250,Wednesday"], now + 20)
    cleaner, totals = run()
    expected = cleaning.clean_exports(read_export_csv(spark, str(folder), "daily", "PH1", manifest), manifest, "daily")
    got = cleaner.table()
    assert got.count() == expected.count() == 4
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    units = {r["atc_code"]: (r["units"], r["days"]) for r in totals.current().collect()}
    assert units["A02BC"] == (3 + 2 + 0 + 1, 4) and units["D07AC"] == (5, 4)
    assert cleaning.quarantine(read_export_csv(spark, str(folder), "daily"), cleaning.GRAINS["daily"]).count() == 1


def test_batches_that_add_no_row_do_not_stop_the_stream(spark, scratch):
    folder = Path(scratch) / "landing" / "daily"
    folder.mkdir(parents=True)
    now = time.time() - 100
    # Made-up daily exports: unreadable dates only, a known day only, and each again after a restart.
    day, unreadable = "1/6/2014,3,1,0,0,0,0,0,0,0,0,2014,1,250,Monday", "2/30/2014,1,1,1,1,1,1,1,1,1,1,2014,2,250,Sunday"
    landed = [("a", unreadable), ("b", day), ("c", day), ("d", unreadable), ("e", day), ("f", day.replace("1/6", "1/7"))]
    manifest = b.files(spark, [(f"landing/daily/{n}.csv", 1, "daily", "M/d/yyyy", f"2014-02-0{k} 10:00") for k, (n, _) in enumerate(landed, 1)])
    for part in (landed[:1], landed[1:4], landed[4:]):
        for name, line in part:
            now += 5
            _land(folder, f"{name}.csv", [line], now)
        totals = CategoryTotals(spark, f"{scratch}/state")
        cleaner = StreamingCleaner(spark, "daily", lambda: manifest, f"{scratch}/state", followers=[totals])
        cleaner.start(str(folder), max_files_per_trigger=1, csv_sender="PH1").awaitTermination()
    assert cleaner.table().count() == 2
    assert {r["atc_code"]: (r["units"], r["days"]) for r in totals.current().collect()}["A02BC"] == (6, 2)
