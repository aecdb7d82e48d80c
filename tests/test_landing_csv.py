"""Landed export CSVs read into raw lines with their file and line number."""

from __future__ import annotations

from pathlib import Path

from dispensa.operators import cleaning
from dispensa.sources.landing import read_export_csv
from tests import builders as b


def test_line_numbers_survive_split_reads(spark, scratch):
    folder = Path(scratch) / "landing" / "daily"
    folder.mkdir(parents=True)
    # Made-up daily export with junk tokens and a bad date.
    header = "datum,A02BC,A10BA,C07AB,C09AA,C10AA,J01CA,N02BB,N06AB,R05CB,D07AC,Year,Month,Hour,Weekday Name\n"
    lines = [f"{1 + i % 12}/{1 + i % 28}/2019,{i},NA,,1,1,1,1,1,1,1,2019,1,250,Friday\n" for i in range(3000)]
    lines[5] = "2/30/2019,1,1,1,1,1,1,1,1,1,1,2019,1,250,Friday\n"
    (folder / "a.csv").write_text(header + "".join(lines))
    (folder / "b.csv").write_text(header + "".join(lines[:10]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        manifest = b.files(spark, [("landing/daily/a.csv", 7, "daily", "M/d/yyyy", "2019-02-01 10:00")])
        raw = read_export_csv(spark, str(folder), "daily", sender="CH01", manifest=manifest)
        rows = {(Path(r["source_file"]).name, r["line_no"]): r for r in raw.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 3010
    assert sorted(k[1] for k in rows if k[0] == "a.csv") == list(range(1, 3001))
    assert rows[("a.csv", 1000)]["A02BC"] == 999.0
    assert rows[("a.csv", 1000)]["A10BA"] is None and rows[("a.csv", 1000)]["C07AB"] is None
    assert rows[("a.csv", 6)]["datum"] == "2/30/2019" and rows[("a.csv", 6)]["sent_hour"] == 250
    assert rows[("a.csv", 6)]["source_file"] == "landing/daily/a.csv" and rows[("a.csv", 6)]["outlet_id"] == 7
    assert rows[("b.csv", 1)]["outlet_id"] is None
    files = b.files(spark, [])
    assert cleaning.quarantine(raw, cleaning.GRAINS["daily"]).count() == 2
    assert cleaning.clean_exports(raw, files, "daily").count() > 0


def test_landed_csv_to_published_tables_to_ranking(spark, scratch):
    from dispensa.plans import publish
    from dispensa.sources.tables import Feed

    root = Path(scratch)
    header = "datum,A02BC,A10BA,C07AB,C09AA,C10AA,J01CA,N02BB,N06AB,R05CB,D07AC"
    extra = ",Year,Month,Hour,Weekday Name"
    # Made-up exports of one outlet: two days, two hours, one week and one month.
    texts = {
        "daily": (header + extra, ["1/6/2014,3,1,0,0,0,0,0,0,0,0,2014,1,250,Monday",
                                   "1/7/2014,2,0,0,0,0,0,0,0,0,5,2014,1,250,Tuesday",
                                   "1/6/2014,9,9,9,9,9,9,9,9,9,9,2014,1,250,Monday"]),
        "hourly": (header + extra, ["1/6/2014 9:00,1,0,0,0,0,0,0,0,0,0,2014,1,9,Monday",
                                    "1/6/2014 10:00,2,1,0,0,0,0,0,0,0,0,2014,1,10,Monday"]),
        "weekly": (header, ["1/12/2014,5,1,0,0,0,0,0,0,0,5"]),
        "monthly": (header, ["2014-01-31,5,1,0,0,0,0,0,0,0,5"]),
    }
    frames, manifest_rows = {}, []
    for grain, (head, lines) in texts.items():
        folder = root / "landing" / grain
        folder.mkdir(parents=True)
        (folder / f"PH1_{grain}.csv").write_text(head + "\n" + "\n".join(lines) + "\n")
        pattern = {"hourly": "M/d/yyyy H:mm", "monthly": "yyyy-MM-dd"}.get(grain, "M/d/yyyy")
        manifest_rows.append((f"landing/{grain}/PH1_{grain}.csv", 1, grain, pattern, "2014-02-01 10:00"))
    manifest = b.files(spark, manifest_rows)
    for grain in texts:
        frames[f"raw_{grain}"] = read_export_csv(spark, str(root / "landing" / grain), grain, "PH1", manifest)
    frames["export_files"] = manifest
    frames["atc_categories"] = b.dim(spark, [("A02BC", "Acid", "G1"), ("A10BA", "Sugar", "G1")])
    counts = {r["table_name"]: r["rows"] for r in publish.publish_tables(Feed(spark, frames=frames), f"{scratch}/out").collect()}
    assert counts == {"sales_hourly": 2, "sales_daily": 2, "sales_weekly": 1, "sales_monthly": 1,
                      "sales_long": 20, "dim_drug": 2}
    tables = publish.read_published(spark, f"{scratch}/out")
    top = [(r["drug_name"], r["total_units"], r["sales_rank"]) for r in publish.run_named_query(tables, "top_categories").collect()]
    assert top == [("Acid", 5.0, 1), ("Sugar", 1.0, 2)]
    assert spark.sql("SELECT count(*) AS n FROM sales_long").first()["n"] == 20
