"""Layout of the export feed: measure columns, grains and the cleaned schemas."""

from __future__ import annotations

from dataclasses import dataclass

# Measure columns of the export files, one per category code, in file order.
MEASURES: tuple[str, ...] = (
    "A02BC", "A10BA", "C07AB", "C09AA", "C10AA",
    "J01CA", "N02BB", "N06AB", "R05CB", "D07AC",
)

# Provenance columns every raw line carries.
PROVENANCE = ("source_file", "line_no", "sender")


@dataclass(frozen=True)
class Grain:
    """One export grain: the raw table, how its period text reads, what it keeps."""

    name: str
    raw_table: str
    pattern: str
    timestamped: bool
    keeps_hour: bool
    keeps_weekday: bool
    cleaned_table: str


# The four grains and the date pattern each sender declares for it.
GRAINS: dict[str, Grain] = {
    "hourly": Grain("hourly", "raw_hourly", "M/d/yyyy H:mm", True, True, True, "sales_hourly"),
    "daily": Grain("daily", "raw_daily", "M/d/yyyy", False, False, True, "sales_daily"),
    "weekly": Grain("weekly", "raw_weekly", "M/d/yyyy", False, False, False, "sales_weekly"),
    "monthly": Grain("monthly", "raw_monthly", "yyyy-MM-dd", False, False, False, "sales_monthly"),
}

GRAIN_ORDER = ("hourly", "daily", "weekly", "monthly")

DATE_PARTS = ("year", "month", "month_name", "quarter")

FACT_COLUMNS = ("outlet_id", "date", "atc_code", "units", "year", "month")

DIMENSION_COLUMNS = ("atc_code", "drug_name", "drug_group")


def cleaned_columns(grain: Grain, measures: tuple[str, ...] = MEASURES) -> list[str]:
    """Column order of a cleaned grain table."""
    cols = ["outlet_id", "date", *measures]
    if grain.keeps_hour:
        cols.append("Hour")
    if grain.keeps_weekday:
        cols.append("weekday")
    return cols + list(DATE_PARTS)


def raw_types(grain: Grain, measures: tuple[str, ...] = MEASURES) -> dict[str, str]:
    """Columns of a raw table and their Spark types."""
    types = {"source_file": "string", "line_no": "int", "sender": "string", "outlet_id": "bigint", "datum": "string"}
    types |= dict.fromkeys(measures, "double")
    if grain.keeps_weekday:
        types |= {"sent_year": "int", "sent_month": "int", "sent_hour": "int", "weekday_name": "string"}
    return types


def cleaned_schema(grain: Grain, measures: tuple[str, ...] = MEASURES) -> str:
    """Columns and types of a cleaned grain table."""
    types = {"outlet_id": "bigint", "date": "timestamp_ntz" if grain.timestamped else "date", **dict.fromkeys(measures, "double")}
    types |= {"Hour": "int", "weekday": "string", "year": "int", "month": "int", "month_name": "string", "quarter": "int"}
    return ", ".join(f"{name} {types[name]}" for name in cleaned_columns(grain, measures))
