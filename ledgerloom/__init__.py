"""ledgerloom: load brokerage document collections into linked tables and
build trading, account, model and forecast outputs on Spark.

Every job is a plain function that takes a SparkSession and a data folder
(or DataFrames) and returns a lazy DataFrame; writes happen only in the
load, refresh and streaming jobs, into the shared folder named by the
session's ``spark.checkpoint.dir``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
