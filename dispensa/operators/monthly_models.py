"""Monthly figures taken apart: trend and season, lasting changes of growth, and months still arriving.

Spark reduces the fact to one row per category and month.  What follows needs a category's
months in order, so each category's months (a few hundred for decades of data) go through
pandas as one small group.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

YEAR = 12
#: Changes that a stretch of steady growth has at least.
MIN_STRETCH = 6
#: Cut-offs after a month's own at which late files are still followed.
MAX_LAG = 5


def _smoother(at: np.ndarray) -> np.ndarray:
    """A matrix that gives the trend of monthly levels.

    A month's trend lies on the straight line through the thirteen months around it, or through
    the first or last thirteen.
    """
    half, out = YEAR // 2, np.empty((len(at), len(at)))
    for k, month in enumerate(at):
        centre = min(max(month, at[0] + half), max(at[-1] - half, at[0] + half))
        distance = np.abs(at - centre)
        # The months at both ends are the same month of year and share one weight.
        weight = np.where(distance < half, 1.0, np.where(distance == half, 0.5, 0.0))
        weight /= weight.sum()
        apart = at - weight @ at
        spread = weight @ apart**2
        out[k] = weight * (1 + apart * apart[k] / spread if spread else 1)
    return out


def split_months(at: np.ndarray, units: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray] | None:
    """Trend and season factor of each month, or None if a month of year occurs in fewer than two years.

    `at` counts months.  Trend and factors are estimated from each other in turn: the trend from
    units without season, the factors from units over trend.  The twelve factors average 1.
    Units that don't stay above 0 have no factors; all of them are 1 then.
    """
    season, years = at % YEAR, np.bincount(at % YEAR, minlength=YEAR)
    if years.min() < 2:
        return None
    smoother, factors = _smoother(at), np.ones(YEAR)
    for _ in range(rounds):
        trend = smoother @ (units / factors[season])
        new = np.bincount(season, units / np.where(trend > 0, trend, np.inf), YEAR) / years
        if (trend <= 0).any() or new.min() <= 0:
            factors = np.ones(YEAR)
            break
        new /= new.mean()
        done, factors = np.abs(new - factors).max() < 1e-10, new
        if done:
            break
    return smoother @ (units / factors[season]), factors[season]


def _split(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("at")
    found = split_months(months["at"].to_numpy(), months["units"].to_numpy())
    trend, factor = found or (None, None)
    out = months[["atc_code", "month", "units"]].assign(trend_units=trend, season_factor=factor)
    return out.assign(rest_units=None if found is None else months["units"] - trend * factor)


def season_trend_split(fact: DataFrame) -> DataFrame:
    """Each category's monthly units as trend times season factor, and the rest.

    A last month that isn't over is left out.  Trend, factor and rest are null where a month of
    year occurs in fewer than two years.
    """
    month = F.trunc("date", "month")
    monthly = fact.groupBy("atc_code", month.alias("month")).agg(F.sum("units").alias("units"), F.max("date").alias("seen"))
    latest = F.max("seen").over(Window.partitionBy())
    over = (F.col("month") < F.trunc(latest, "month")) | (latest == F.last_day(latest))
    numbered = monthly.withColumn("over", over).where("over").withColumn("at", F.year("month") * YEAR + F.month("month") - 1)
    schema = "atc_code string, month date, units double, trend_units double, season_factor double, rest_units double"
    return numbered.select("atc_code", "month", "units", "at").groupBy("atc_code").applyInPandas(_split, schema)


def steady_stretches(changes: np.ndarray, shortest: int = MIN_STRETCH) -> list[int]:
    """Where to begin each stretch so that changes stay closest to their stretch's mean, at a price for each stretch.

    The price is three times half the mean squared difference between neighbours times ln(n).
    Ties go to fewer stretches, then to earlier cuts.
    """
    n = len(changes)
    if n < 2 * shortest:
        return [0]
    price = 3 * np.mean(np.diff(changes) ** 2) / 2 * math.log(n)
    best: list[tuple[float, int, list[int]] | None] = [(0.0, 0, [])] + [None] * n
    for end in range(shortest, n + 1):
        for start in range(end - shortest + 1):
            if best[start] is None:
                continue
            part = changes[start:end]
            cost, count, cuts = best[start]
            new = cost + ((part - part.mean()) ** 2).sum() + price, count + 1, [*cuts, start]
            old = best[end]
            equal = old is not None and math.isclose(new[0], old[0], rel_tol=1e-12, abs_tol=1e-12)
            if old is None or (new[1:] < old[1:] if equal else new[0] < old[0]):
                best[end] = new
    return best[n][2]


def _stretches(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("month")
    changes = months["change"].to_numpy()
    starts = steady_stretches(changes)
    rows = []
    for start, end in zip(starts, [*starts[1:], len(changes)]):
        mean = float(changes[start:end].mean())
        rows.append((months["atc_code"].iloc[0], months["month"].iloc[start], months["month"].iloc[end - 1], end - start, mean, mean < 0))
    return pd.DataFrame(rows, columns=["atc_code", "start_month", "end_month", "months", "mean_change_pct", "declining"])


def decline_onsets(fact: DataFrame) -> DataFrame:
    """Stretches of months in which a category changes at a steady yearly rate, and whether it declines.

    A month's level is the mean of its facts, so partial months compare with whole ones.  Months
    without a level above 0 a year before have no change and are skipped.
    """
    levels = fact.groupBy("atc_code", F.trunc("date", "month").alias("month")).agg(F.avg("units").alias("level"))
    year_before = levels.select("atc_code", F.add_months("month", YEAR).alias("month"), F.col("level").alias("prior")).where("prior > 0")
    changes = levels.join(year_before, ["atc_code", "month"]).select("atc_code", "month", (100 * (F.col("level") - F.col("prior")) / F.col("prior")).alias("change"))
    schema = "atc_code string, start_month date, end_month date, months int, mean_change_pct double, declining boolean"
    return changes.groupBy("atc_code").applyInPandas(_stretches, schema)


def expected_finals(known: np.ndarray, longest: int = YEAR) -> list[float | None]:
    """The final units expected at each month's cut-off.

    `known[m, k]` holds the units of month m that had arrived by the cut-off of month m + k, and
    nan where none of that month's facts had.  Months before show how units grow from one
    cut-off to the next; a month of which nothing has arrived yet is expected to be like the
    latest three that are known.
    """
    n, lags = known.shape
    filled = np.nan_to_num(known)
    out: list[float | None] = []
    for month in range(n):
        growth = np.ones(lags)
        for lag in range(lags - 1):
            seen = slice(max(0, month - lag - longest), max(0, month - lag))
            before, after = filled[seen, lag].sum(), filled[seen, lag + 1].sum()
            growth[lag] = after / before if before > 0 and after > 0 else 1.0
        to_come = np.cumprod(growth[::-1])[::-1]
        if not np.isnan(known[month, 0]):
            out.append(float(known[month, 0] * to_come[0]))
            continue
        lag_of = {m: min(month - m, lags - 1) for m in range(month)}
        latest = [filled[m, lag] * to_come[lag] for m, lag in lag_of.items() if not np.isnan(known[m, lag])][-3:]
        out.append(float(np.mean(latest)) if latest else None)
    return out


def _late(rows: pd.DataFrame) -> pd.DataFrame:
    first = rows["at"].min()
    size = rows["at"].max() - first + 1
    units, arrived = np.zeros((size, MAX_LAG + 1)), np.zeros((size, MAX_LAG + 1), bool)
    dated = rows[rows["arrived"].notna()]
    for at, lag, value in zip(dated["at"] - first, (dated["arrived"] - dated["at"]).clip(lower=0), dated["units"]):
        if lag <= MAX_LAG:
            units[at, int(lag)] += value
            arrived[at, int(lag)] = True
    known = np.where(np.logical_or.accumulate(arrived, axis=1), units.cumsum(1), np.nan)
    expected = expected_finals(known)
    final = rows.groupby("at")["units"].sum()
    months = final.index.to_numpy()
    for k in months:
        if expected[k - first] is None and (early := dated[dated["arrived"] <= k]).size:
            # Only facts of later months have arrived so far.
            expected[k - first] = float(early.groupby("at")["units"].sum().mean())
    return pd.DataFrame({
        "atc_code": rows["atc_code"].iloc[0],
        "month": [dt.date(k // YEAR, k % YEAR + 1, 1) for k in months.tolist()],
        "known_units": np.nan_to_num(known[months - first, 0]),
        "final_units": final.to_numpy(),
        "estimate_units": pd.Series([expected[k - first] for k in months], dtype="float64"),
    })


def late_month_estimates(dated_fact: DataFrame) -> DataFrame:
    """Each month's units known at its cut-off, the final units expected then, and those that came in the end.

    `dated_fact` is the long fact with `received_at`, each fact's arrival (null: after every
    cut-off).  A month's cut-off is the start of the 4th of the next month.  What arrives at or
    after it doesn't change the month's estimate, so past months show how far off estimates are.
    """

    def months(day):
        return F.year(day) * YEAR + F.month(day) - 1

    # The first month whose cut-off comes after an arrival is that of three days before.
    arrived = months(F.col("received_at") - F.expr("INTERVAL 3 DAYS"))
    monthly = dated_fact.groupBy("atc_code", months("date").alias("at"), arrived.alias("arrived")).agg(F.sum("units").alias("units"))
    schema = "atc_code string, month date, known_units double, final_units double, estimate_units double"
    found = monthly.groupBy("atc_code").applyInPandas(_late, schema)
    return found.withColumn("error_pct", F.try_divide(100 * (F.col("estimate_units") - F.col("final_units")), F.col("final_units")))
