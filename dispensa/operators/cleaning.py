"""Cleaning of raw export lines.

A raw line is kept, repaired or set aside as follows:

* its period text (`datum`) is parsed with the grain's pattern; a line that does not
  parse is quarantined, not guessed at;
* NULL and NaN measures become 0 (nothing was sold); negative values (returns) stay;
* one row survives per (outlet_id, period): the first line in *file order*, which is
  the file's arrival time (files without one last), then the file name, then the
  line number.  Repeated lines, resent files and later corrections never replace it.

Lines are dealt to tasks by outlet and month (`dealt_by_month`) and only there compared
with each other, so a task that reads the export files holds none of their lines, however
large its share of the files is.  File order needs the manifest's arrival time.  It is
brought to where the lines are (`dealt_with_arrivals`), so that lines move only once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensa.functions.dates import date_parts, parse_period
from dispensa.schema import DATE_PARTS, GRAINS, MEASURES, Grain, cleaned_columns


def arrivals(files: DataFrame) -> DataFrame:
    """source_file -> received_at, one row per file (the earliest listing wins)."""
    return files.groupBy("source_file").agg(F.min("received_at").alias("received_at"))


def file_order(prefix: str = "") -> list[Column]:
    """Sort keys of file order: arrival (missing last), file name, line number."""
    return [
        F.col(f"{prefix}received_at").asc_nulls_last(),
        F.col(f"{prefix}source_file").asc(),
        F.col(f"{prefix}line_no").asc(),
    ]


def filled(measure: str) -> Column:
    """A measure with NULL and NaN read as 0."""
    return F.coalesce(F.nanvl(F.col(measure), F.lit(0.0)), F.lit(0.0))


def missing_cells(measures) -> Column:
    """Number of NULL or NaN measure cells in a line."""
    flags = [(F.col(m).isNull() | F.isnan(F.col(m))).cast("int") for m in measures]
    return reduce(lambda a, b: a + b, flags)


def parse_lines(raw: DataFrame, grain: Grain) -> DataFrame:
    """Add `period`, the parsed datum, NULL where the line must be quarantined."""
    return raw.withColumn("period", parse_period(F.col("datum"), grain))


def quarantine(raw: DataFrame, grain: Grain) -> DataFrame:
    """Lines whose period text cannot be read: grain, source_file, line_no, outlet_id, datum."""
    return (
        parse_lines(raw, grain)
        .where(F.col("period").isNull())
        .select(
            F.lit(grain.name).alias("grain"),
            "source_file",
            "line_no",
            "outlet_id",
            "datum",
        )
    )


def _version_values(grain: Grain, measures) -> list[Column]:
    """The columns a cleaned row keeps besides its key, after the fill."""
    cols = [filled(m).alias(m) for m in measures]
    if grain.keeps_hour:
        cols.append(F.col("sent_hour").alias("Hour"))
    if grain.keeps_weekday:
        cols.append(F.col("weekday_name").alias("weekday"))
    return cols


def ordered_lines(raw: DataFrame, files: DataFrame, grain: Grain, measures=MEASURES) -> DataFrame:
    """Readable lines with their parsed period, arrival time and filled values, dealt by month."""
    lines = parse_lines(raw, grain).select("outlet_id", "period", *_version_values(grain, measures), "source_file", "line_no")
    return dealt_with_arrivals(lines, files, grain).where(F.col("period").isNotNull())


#: Column that `dealt_by_month` deals by, a hash of outlet and month.
DEALT_BY = "outlet_id_month"

#: Key of a cleaned row; whatever groups dealt lines by it and more needs no further shuffle.
LINE_KEY = (DEALT_BY, "outlet_id", "period")


#: Export files whose lines one task compares, on average; a file mostly holds a month of an outlet.
FILES_PER_TASK = 1000

#: Listed files up to which every task gets the whole manifest, about 10 MB.
FILES_SENT_WHOLE = 100_000


def comparing_tasks(files: DataFrame, grain: Grain) -> int:
    """Number of tasks that compare a grain's lines: the session's, or more if the manifest lists many files.

    A task holds the lines that it compares, so their number must not grow with the feed.
    """
    listed = files.where(F.col("grain") == grain.name).count()
    return max(_session_tasks(files), -(-listed // FILES_PER_TASK))


def _session_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_month(lines: DataFrame) -> DataFrame:
    month = F.coalesce(F.year("period") * 12 + F.month("period"), F.col("line_no"))
    return lines.withColumn(DEALT_BY, F.hash("outlet_id", month))


def dealt_by_month(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deal lines to tasks by outlet and month of their period, hashed in the added column `DEALT_BY`.

    Lines of an outlet's month mostly come from one file and look alike, so they compress well
    on the way.  Unreadable lines have no month and are spread by their `line_no`.  The number
    of tasks is given (by default the session's), as well-compressed parts would be merged into
    too large ones.
    """
    return _with_month(lines).repartition(tasks or _session_tasks(lines), DEALT_BY)


def dealt_with_arrivals(lines: DataFrame, files: DataFrame, grain: Grain) -> DataFrame:
    """Deal lines by month and add their file's arrival time, `received_at`.

    A short manifest goes to every task that reads lines.  Of a longer one, each task gets the
    files that its outlets' months are in.  To find these, periods and file names are read once
    more, which moves far less than sending all lines to their file's arrival time.
    """
    tasks = comparing_tasks(files, grain)
    if files.count() <= FILES_SENT_WHOLE:
        return dealt_by_month(lines.join(F.broadcast(arrivals(files)), "source_file", "left"), tasks)
    holding = _with_month(lines).select(DEALT_BY, "source_file").distinct().join(arrivals(files), "source_file")
    by_file = F.map_from_entries(F.collect_list(F.struct("source_file", "received_at")))
    received = holding.repartition(tasks, DEALT_BY).groupBy(DEALT_BY).agg(by_file.alias("_received"))
    # Both sides are dealt alike, so the join moves nothing; hashing the months spares sorting the lines.
    joined = dealt_by_month(lines, tasks).join(received.hint("shuffle_hash"), DEALT_BY, "left")
    return joined.withColumn("received_at", F.try_element_at("_received", F.col("source_file"))).drop("_received")


def first_lines(dealt: DataFrame) -> DataFrame:
    """Keep the first line in file order per (outlet_id, period) of lines dealt by month."""
    first = Window.partitionBy(*LINE_KEY).orderBy(*file_order())
    return dealt.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n", DEALT_BY)


def with_date_parts(df: DataFrame, column: str = "date") -> DataFrame:
    return df.withColumns(date_parts(F.col(column)))


def clean_with_provenance(
    raw: DataFrame, files: DataFrame, grain: Grain | str, measures=MEASURES
) -> DataFrame:
    """Cleaned rows plus the source_file, line_no and received_at they were kept from."""
    grain = GRAINS[grain] if isinstance(grain, str) else grain
    kept = first_lines(ordered_lines(raw, files, grain, measures)).withColumnRenamed("period", "date")
    kept = with_date_parts(kept)
    return kept.select(*cleaned_columns(grain, tuple(measures)), "source_file", "line_no", "received_at")


def clean_exports(raw: DataFrame, files: DataFrame, grain: Grain | str, measures=MEASURES) -> DataFrame:
    """One cleaned wide row per (outlet_id, period) of a grain; see the module notes."""
    grain = GRAINS[grain] if isinstance(grain, str) else grain
    return clean_with_provenance(raw, files, grain, measures).select(
        *cleaned_columns(grain, tuple(measures))
    )


def file_order_struct() -> Column:
    """File order as one comparable value, for min() over groups of lines."""
    return F.struct(
        F.col("received_at").isNull().alias("unreceived"),
        F.col("received_at"),
        F.col("source_file"),
        F.col("line_no"),
    )


def versions(raw: DataFrame, files: DataFrame, grain: Grain, measures=MEASURES, with_first: bool = False) -> DataFrame:
    """Per (outlet_id, period): distinct versions, lines and filled cells.

    Unreadable lines are kept as period NULL, in several rows for an outlet.  Lines are
    dealt by month once, then reduced to distinct versions, then counted per key.  A 64-bit
    hash stands for a version's values, so tasks hold and send one number for a line instead
    of all its columns.  Usually only counts are kept and both steps are hash aggregations;
    `with_first`, each key also carries its first line in file order (`first`), found in the
    same pass.
    """
    lines = parse_lines(raw, grain).select(
        "outlet_id",
        "period",
        F.xxhash64(*_version_values(grain, measures)).alias("_version"),
        missing_cells(measures).alias("_missing"),
        "line_no",
        *(["source_file"] if with_first else []),
    )
    dealt = dealt_with_arrivals(lines, files, grain) if with_first else dealt_by_month(lines, comparing_tasks(files, grain))
    first = [F.min(file_order_struct()).alias("first")] if with_first else []
    per_version = dealt.groupBy(*LINE_KEY, "_version").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_missing").alias("missing"),
        *first,
    )
    first = [F.min("first").alias("first")] if with_first else []
    per_key = per_version.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.sum("lines").alias("n_lines"),
        F.sum("missing").alias("missing"),
        *first,
    )
    return per_key.drop(DEALT_BY)


def cleaning_report(raw: DataFrame, files: DataFrame, grain: Grain | str, measures=MEASURES) -> DataFrame:
    """Counts of what cleaning received, quarantined, filled and removed for one grain.

    rows_in = rows_out + rows_quarantined + dupe_rows + dupe_dates always holds.
    """
    grain = GRAINS[grain] if isinstance(grain, str) else grain
    figures = versions(raw, files, grain, measures).agg(*report_figures())
    return figures.select(F.lit(grain.name).alias("grain"), "*")


def report_figures() -> list[Column]:
    """The cleaning report's counts, over one row per key (or unreadable line) with its lines, versions and missing cells."""
    readable = F.col("period").isNotNull()
    figures = {
        "rows_in": F.sum("n_lines"),
        "rows_quarantined": F.sum(F.when(~readable, F.col("n_lines"))),
        "cells_filled": F.sum(F.when(readable, F.col("missing"))),
        "dupe_rows": F.sum(F.when(readable, F.col("n_lines") - F.col("n_versions"))),
        "dupe_dates": F.sum(F.when(readable, F.col("n_versions") - 1)),
        "rows_out": F.count_if(readable),
    }
    return [F.coalesce(figure, F.lit(0)).cast("bigint").alias(name) for name, figure in figures.items()]


def sorted_lines(raw: DataFrame, files: DataFrame, grain: Grain | str, measures=MEASURES) -> DataFrame:
    """Cleaned rows and unreadable lines from one reading of the raw lines.

    `period` is NULL for an unreadable line, which keeps its source_file, line_no and datum.
    `n_lines`, `n_versions` and `missing` count what each row stands for, so that
    `report_figures` over the result gives the cleaning report.

    Every line is sent once, and lines of a key are compared where they meet.
    """
    grain = GRAINS[grain] if isinstance(grain, str) else grain
    unreadable = F.col("period").isNull()
    names = [c for c in cleaned_columns(grain, tuple(measures)) if c not in ("outlet_id", "date", *DATE_PARTS)]
    lines = parse_lines(raw, grain).select(
        "outlet_id",
        "period",
        *_version_values(grain, measures),
        "source_file",
        "line_no",
        F.when(unreadable, F.col("datum")).alias("datum"),
        missing_cells(measures).alias("cells"),
    )
    # Unreadable lines have no period, so each is a key of its own.
    unread = {name: F.when(unreadable, F.col(name)) for name in ("source_file", "line_no")}
    in_order = Window.partitionBy(*LINE_KEY, *unread.values()).orderBy(*file_order())
    of_key = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = dealt_with_arrivals(lines, files, grain).withColumns({
        "_n": F.row_number().over(in_order),
        "n_lines": F.count("*").over(of_key),
        "n_versions": F.size(F.collect_set(F.xxhash64(*names)).over(of_key)),
        "missing": F.sum("cells").over(of_key),
    })
    kept = counted.where(F.col("_n") == 1).withColumns(unread)
    return kept.select("outlet_id", "period", *names, "source_file", "line_no", "datum", "n_lines", "n_versions", "missing")


def conflicting_versions(raw: DataFrame, files: DataFrame, grain: Grain | str, measures=MEASURES) -> DataFrame:
    """(outlet_id, period) keys that arrived with two or more different versions,
    with the line cleaning kept (the first in file order)."""
    grain = GRAINS[grain] if isinstance(grain, str) else grain
    return (
        versions(raw, files, grain, measures, with_first=True)
        .where(F.col("period").isNotNull() & (F.col("n_versions") >= 2))
        .select(
            F.lit(grain.name).alias("grain"),
            "outlet_id",
            F.col("period").cast("timestamp_ntz").alias("period"),
            F.col("n_versions").cast("bigint").alias("n_versions"),
            F.col("first.source_file").alias("kept_file"),
            F.col("first.line_no").alias("kept_line"),
            F.col("n_lines").cast("bigint").alias("n_lines"),
        )
    )


def kept_lines(raw: DataFrame, files: DataFrame, grain: Grain | str, measures=MEASURES) -> DataFrame:
    """The line that cleaning keeps per (outlet_id, date), with its measures as they were sent."""
    grain = GRAINS[grain] if isinstance(grain, str) else grain
    lines = parse_lines(raw, grain).select("outlet_id", "period", *measures, "source_file", "line_no")
    kept = first_lines(dealt_with_arrivals(lines, files, grain).where(F.col("period").isNotNull()))
    return kept.select("outlet_id", F.col("period").alias("date"), *measures)
