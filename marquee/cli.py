"""Command line for scheduled runs, e.g. with spark-submit.

    spark-submit marquee/cli.py clean-all --raw s3a://bucket/raw --out s3a://bucket/cleaned
    spark-submit marquee/cli.py publish --raw ... --cleaned ... --url jdbc:... --table movie_master
    spark-submit marquee/cli.py refresh --raw ... --store s3a://bucket/master --url jdbc:... --table movie_master
    spark-submit marquee/cli.py report movie_master --raw ... --out s3a://bucket/master

The session comes from spark-submit's settings; nothing here sets cluster
options.  Reports are written as Parquet (replacing ``--out``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marquee.plans import metrics, pipeline, refresh, reports, steps


def _report_jobs() -> dict:
    jobs = {}
    for module in (reports, steps):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "location"]:
                    jobs[name] = fn
    for name in dir(metrics):
        if name.endswith("_job"):
            jobs[name[: -len("_job")]] = getattr(metrics, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)

    c = sub.add_parser("clean-all", help="clean and store the seven raw tables")
    c.add_argument("--raw", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--format", default="parquet", choices=["parquet", "tsv"])
    c.add_argument("--profile-dir")
    c.add_argument("--multi-line", action="store_true", help="quoted dump values may span lines")

    p = sub.add_parser("publish", help="build the movie master and replace a database table with it")
    p.add_argument("--raw", required=True)
    p.add_argument("--cleaned", required=True)
    for command in (c, p):
        command.add_argument("--quote", default='"', help="quote character of the dumps; empty for none")
    p.add_argument("--format", default="parquet", choices=["parquet", "tsv"])

    u = sub.add_parser("refresh", help="merge new deliveries into the stored master and replace a database table with it")
    u.add_argument("--raw", required=True, help="folder with the deliveries, and with the catalogue on the first run")
    u.add_argument("--store", required=True, help="folder that keeps the master between runs")
    for command in (p, u):
        command.add_argument("--url")
        command.add_argument("--table", default="movie_master")
        command.add_argument("--user")
        command.add_argument("--password")
        command.add_argument("--driver")

    r = sub.add_parser("report", help="run one report and store it as Parquet")
    r.add_argument("name", choices=sorted(_report_jobs()))
    r.add_argument("--raw", required=True)
    r.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"marquee-{args.command}").getOrCreate()
    if args.command == "clean-all":
        counts = pipeline.clean_all(
            spark, args.raw, args.out, profile=bool(args.profile_dir), fmt=args.format,
            profile_dir=args.profile_dir, multi_line=args.multi_line, quote=args.quote,
        )
        counts.show(truncate=False)
    elif args.command in ("publish", "refresh"):
        props = {k: v for k, v in (("user", args.user), ("password", args.password), ("driver", args.driver)) if v}
        target = {"url": args.url, "table": args.table, "properties": props or None}
        if args.command == "publish":
            back = pipeline.publish_master(spark, args.raw, args.cleaned, fmt=args.format, quote=args.quote, **target)
        else:
            back = refresh.weekly_master_refresh(spark, args.raw, args.store, **target)
        print(f"published {back.count()} rows to {args.table}")
    else:
        _report_jobs()[args.name](spark, args.raw).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
