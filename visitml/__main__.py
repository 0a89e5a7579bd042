"""Run one job from the command line.

    python -m visitml plans.traffic:daily_traffic_summary /data/export
    python -m visitml plans.words:top_words_per_corpus /data/export --out /data/reports/top_words

The job is named by its module under ``visitml`` and its function; it takes
the data folder and returns a DataFrame, which is shown or, with ``--out``,
written as Parquet. Session settings come from ``spark-submit`` or the
environment; without a master from ``spark-submit``, a local session with
the web UI switched off is started.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark import SparkConf
from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, function = job.partition(":")
    if not function:
        raise SystemExit("name the job as <module>:<function>, e.g. plans.traffic:daily_traffic_summary")
    return getattr(importlib.import_module(f"visitml.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m visitml", description="Run one visitml job.")
    parser.add_argument("job", help="<module>:<function>, e.g. plans.traffic:daily_traffic_summary")
    parser.add_argument("data", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    if SparkConf().contains("spark.master"):
        spark = SparkSession.builder.getOrCreate()
    else:
        from visitml.session import local_session

        spark = local_session()
    result = job(spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
