"""Dashboard measures, evaluated under a grouping and slicers.

A measure's filters do not all apply to every aggregate in it: a share ignores
category slicers in its denominator, and prior-year and moving-average measures
read periods the year slicer excludes.  So each measure aggregates the unsliced
fact first (down to per-period, per-code rows) and applies slicers last.  Ratios are
unrounded fractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensa.functions.numeric import ratio
from dispensa.session import materialize


def _groups(dim: DataFrame) -> DataFrame:
    return F.broadcast(dim.select("atc_code", "drug_name", "drug_group"))


def total_units(fact: DataFrame, dim: DataFrame, by=("year", "drug_group"), years=None, groups=None) -> DataFrame:
    """Unrounded units per `by` under optional year and group slicers.

    Codes without a dimension row fall in the NULL group (and drop out under a
    group slicer, as they belong to no group).
    """
    per_code = fact.groupBy("year", "month", "atc_code").agg(F.sum("units").alias("units"))
    if years is not None:
        per_code = per_code.where(F.col("year").isin(list(years)))
    named = per_code.join(_groups(dim), "atc_code", "left")
    if groups is not None:
        named = named.where(F.col("drug_group").isin(list(groups)))
    return named.groupBy(*by).agg(F.sum("units").alias("units"))


def share_of_period(fact: DataFrame, dim: DataFrame, groups=None, period: str = "year") -> DataFrame:
    """Each category's units as a fraction of all units of the same period.

    The group slicer picks the rows shown, never the denominator: every code counts
    there, other groups and unknown codes included.
    """
    per_code = materialize(fact.groupBy(period, "atc_code").agg(F.sum("units").alias("units")))
    period_total = per_code.groupBy(period).agg(F.sum("units").alias("_total"))
    shown = dim if groups is None else dim.where(F.col("drug_group").isin(list(groups)))
    named = per_code.join(_groups(shown), "atc_code").groupBy(period, "drug_name").agg(
        F.sum("units").alias("units")
    )
    return named.join(period_total, period).select(
        period, "drug_name", "units", ratio(F.col("units"), F.col("_total")).alias("share")
    )


def _calendar_years(per_year: DataFrame) -> DataFrame:
    """Every year from the first to the last year present in `per_year` (a small aggregate)."""
    bounds = per_year.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).where(F.col("lo").isNotNull())
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("year"))


def prior_year_units(fact: DataFrame, calendar: DataFrame | None = None, years=None) -> DataFrame:
    """Units per calendar month and the same month a year earlier, whatever the year slicer.

    Months are shifted as whole periods, so 29 February counts in its own month only.
    Without a `calendar`, the calendar is every month of the years the fact covers.
    """
    monthly = materialize(fact.groupBy("year", "month").agg(F.sum("units").alias("units")))
    if calendar is None:
        months = _calendar_years(monthly).select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    else:
        months = calendar.select(F.col("Year").alias("year"), F.col("Month").alias("month")).distinct()
    if years is not None:
        months = months.where(F.col("year").isin(list(years)))
    prior = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("units").alias("prior_year_units")
    )
    return (
        months.join(monthly, ["year", "month"], "left")
        .join(prior, ["year", "month"], "left")
        .select(
            F.col("year").cast("int"), F.col("month").cast("int"), "units", "prior_year_units"
        )
    )


def year_over_year(fact: DataFrame, dim: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Whole-year change per category as a fraction of the prior year.

    A row exists for each calendar year and category with sales in that year or the
    year before; a year without sales counts 0, so a category that stops selling
    shows -1.  Without a `calendar`, its years are those the fact covers.
    """
    per_code = materialize(fact.groupBy("year", "atc_code").agg(F.sum("units").alias("units")))
    per_year = (
        per_code.join(_groups(dim).select("atc_code", "drug_name"), "atc_code")
        .groupBy("year", "drug_name")
        .agg(F.sum("units").alias("units"))
    )
    if calendar is None:
        years = _calendar_years(per_code)
    else:
        years = calendar.select(F.col("Year").alias("year")).distinct()
    candidates = (
        per_year.select("year", "drug_name")
        .union(per_year.select((F.col("year") + 1).alias("year"), "drug_name"))
        .distinct()
        .join(F.broadcast(years), "year", "left_semi")
    )
    prior = per_year.select((F.col("year") + 1).alias("year"), "drug_name", F.col("units").alias("prior_units"))
    out = candidates.join(per_year, ["year", "drug_name"], "left").join(prior, ["year", "drug_name"], "left")
    units = F.coalesce(F.col("units"), F.lit(0.0))
    return out.select(
        F.col("year").cast("int"),
        "drug_name",
        units.alias("units"),
        "prior_units",
        ratio(units - F.col("prior_units"), F.col("prior_units")).alias("yoy"),
    )


def moving_avg_calendar(fact: DataFrame, window: int = 3) -> DataFrame:
    """Mean of monthly totals over this and the previous window-1 calendar months.

    Months without facts are skipped, not read as 0; a month whose window holds no
    sales at all is NULL.  Every calendar month between the first and last month
    with facts has a row.
    """
    monthly = materialize(fact.groupBy("year", "month").agg(F.sum("units").alias("units")))
    index = F.col("year") * 12 + F.col("month") - 1
    bounds = monthly.agg(F.min(index).alias("lo"), F.max(index).alias("hi")).where(F.col("lo").isNotNull())
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("_idx"))
    totals = monthly.select(index.alias("_idx"), "units")
    trailing = Window.orderBy("_idx").rangeBetween(-(window - 1), 0)
    return (
        spine.join(totals, "_idx", "left")
        .select(
            F.floor(F.col("_idx") / 12).cast("int").alias("year"),
            (F.col("_idx") % 12 + 1).cast("int").alias("month"),
            F.avg("units").over(trailing).alias("mov_avg_3m"),
        )
    )


def overview_kpis(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """One row of headline figures: totals, categories, date range, top share, rows, years.

    The fact is reduced to one row per (code, year) first; everything else is read
    from that, joined once to the dimension, so no fact row is scanned twice.
    """
    per_code_year = fact.groupBy("atc_code", "year").agg(
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    known = dim.select("atc_code", F.lit(True).alias("_known"))
    both = per_code_year.join(known, "atc_code", "full")
    code_units = F.sum("units").over(Window.partitionBy("atc_code"))
    both = both.withColumn("_code_units", F.when(F.col("_known"), code_units))
    return both.agg(
        F.sum("units").alias("total_units"),
        F.count_distinct(F.when(F.col("_known"), F.col("atc_code"))).cast("bigint").alias("n_categories"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        ratio(F.max("_code_units"), F.sum("units")).alias("top_share"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.count_distinct("year").cast("bigint").alias("n_years"),
    )


def yoy_matrix(fact: DataFrame, dim: DataFrame, calendar: DataFrame | None, names: list[str]) -> DataFrame:
    """The year-over-year measure with years as rows and one column per category name.

    `names` fixes the columns (one per category of the lookup), so the pivot needs no
    extra job to find them; a category without a value in a year shows NULL.
    """
    yoy = year_over_year(fact, dim, calendar)
    return (
        yoy.groupBy("year")
        .pivot("drug_name", names)
        .agg(F.first("yoy"))
        .select("year", *[F.col(f"`{n}`") for n in names])
    )
