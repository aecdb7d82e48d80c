"""Load the feed's tables from a folder of Parquet files.

Each table is read lazily with only the columns a plan asks for: Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from dispensa.schema import GRAINS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Feed:
    """The landed export feed: raw lines of four grains, the manifest and the registers.

    Tables are read from `folder` by name, unless `frames` supplies a DataFrame for a
    name (for instance raw lines read from landed CSV files).
    """

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.folder is None:
            raise KeyError(f"feed has no table {name!r}")
        return read_table(self.spark, self.folder, name)

    def raw(self, grain: str) -> DataFrame:
        return self.table(GRAINS[grain].raw_table)

    @property
    def export_files(self) -> DataFrame:
        return self.table("export_files")

    @property
    def outlets(self) -> DataFrame:
        return self.table("outlets")

    @property
    def categories(self) -> DataFrame:
        return self.table("atc_categories")
