"""dispensa: unit-sales analytics for pharmacy export feeds, built on Spark DataFrames.

The library cleans raw hourly, daily, weekly and monthly export lines from many
outlets, melts the daily grain into a long fact of (outlet, day, category, units),
and answers three questions over it: where volume comes from, when demand arrives,
and what is growing or declining.  Every operator is a lazy DataFrame -> DataFrame
function, so Catalyst sees one plan per report and the work runs on the cluster.
"""

__version__ = "0.1.0"
