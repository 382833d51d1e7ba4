"""Run one job from the command line.

    python -m ledgerloom JOB DATA_DIR [--out PATH] [--format parquet|csv] [--show N]

Without ``--out`` the first rows are printed. The session is created with the
usual ``spark-submit`` settings; ``spark.checkpoint.dir`` must name a shared
folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerloom.jobs import JOBS
from ledgerloom.plans.monthly import write_csv_report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerloom", description="Run a ledgerloom job on a data folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerloom-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv_report(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
