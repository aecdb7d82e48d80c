"""Where jobs keep their output: a folder every executor can reach.

Jobs that publish tables or keep state write under the session's
`spark.checkpoint.dir`, the shared folder the cluster names for lineage cuts, so
nothing lands on one machine's local disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, from `spark.checkpoint.dir`."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def output_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output under the shared folder."""
    return "/".join([shared_folder(spark), "dispensa", *parts])


def materialize(df: DataFrame) -> DataFrame:
    """Save a small aggregate that a plan reads several times, and read it from there.

    Without this, every branch that reads the aggregate re-runs the plan under it
    (Spark reuses an exchange only when the branches' plans come out identical).
    The rows go to the checkpoint folder, so they survive the loss of executors.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)
