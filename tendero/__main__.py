"""Run one job from the command line and write its result.

    python -m tendero JOB TABLES_DIR OUTPUT_DIR [--master local[8]]

JOB is a function of ``tendero.jobs``; its result is written as Parquet to
OUTPUT_DIR. ``spark.checkpoint.dir`` must name shared storage (pass it with
``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse

from tendero import jobs
from tendero.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tendero")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value")
    args = parser.parse_args()
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, conf=conf)
    job = getattr(jobs, args.job)
    job(spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)
    spark.stop()


if __name__ == "__main__":
    main()
