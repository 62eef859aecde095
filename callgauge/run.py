"""Command line: run one report over a data set folder and write it as Parquet.

    spark-submit --py-files callgauge.zip callgauge/run.py top_loss_reasons /data/calls /out/top_loss_reasons
    python -m callgauge.run manager_scorecard /data/calls /tmp/scorecard --local

The report name is the name of a job function in ``callgauge.plans`` (executive,
coaching, exports or dashboards).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callgauge.plans import coaching, dashboards, executive, exports

MODULES = (executive, coaching, exports, dashboards)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no report named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("report", help="report name, e.g. manager_scorecard")
    parser.add_argument("folder", help="data set folder holding the exported tables as Parquet")
    parser.add_argument("output", help="folder to write the report to (must not exist)")
    parser.add_argument("--local", action="store_true", help="run on a local session")
    args = parser.parse_args(argv)
    if args.local:
        from callgauge.session import local_session

        spark = local_session()
    else:
        spark = SparkSession.builder.appName(f"callgauge-{args.report}").getOrCreate()
    find_job(args.report)(spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
