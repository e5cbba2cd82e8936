"""Command line: python -m airstrata <command> ...

  fetch        request the last two days of every listed location and archive the replies;
               exits with 1 only if every location failed
  run          fetch, then rebuild every layer and the dashboard export from the archive
  rotate       move old snapshots of the archive into monthly bundles
  refresh      rebuild every layer and the dashboard export from an archive folder
  increment    merge snapshots from an archive folder into a version store and refresh
               the gold day rollups of the days they touch
  report       run one report of airstrata.jobs and write it as Parquet
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from airstrata import jobs
from airstrata.functions.timeutil import as_of_datetime
from airstrata.plans.fetch_run import fetch_run, hourly_run
from airstrata.plans.fetchlog import fetch_requests
from airstrata.plans.refresh import full_refresh
from airstrata.schemas import REQUEST_VARIABLES
from airstrata.session import build_session
from airstrata.sources.archive import read_history, rotate_archive
from airstrata.sources.fetch import Transport, fetch_snapshots, http_transport
from airstrata.sources.tables import read_locations, read_raw_json, read_snapshots
from airstrata.streaming.silver import refresh_increment

# How snapshots are stored: the air_snapshots table of a folder, the packed archive that
# `fetch` writes, or one JSON file per snapshot.
SNAPSHOT_READERS = {"table": read_snapshots, "packed": read_history, "json": read_raw_json}


def _reports() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _snapshots(spark: SparkSession, folder: str, form: str) -> DataFrame:
    return SNAPSHOT_READERS[form](spark, folder).drop("fetch_date", "bundle")


def main(argv: list[str] | None = None, transport: Transport | None = None) -> int:
    """Run one command and return its exit code. `transport` replaces HTTP for `fetch`."""
    parser = argparse.ArgumentParser(prog="python -m airstrata")
    sub = parser.add_subparsers(dest="command", required=True)

    fetch = sub.add_parser("fetch", help="fetch every listed location into a packed archive")
    run = sub.add_parser("run", help="fetch, then rebuild every layer from the packed archive")
    for command in (fetch, run):
        command.add_argument("locations", help="folder with the air_locations table")
        command.add_argument("archive")
        command.add_argument("--url", required=True, help="address of the air-quality service")
    run.add_argument("out")
    run.add_argument("--add", action="append", default=[], metavar="VARIABLE=COLUMN",
                     help="a further hourly variable to request, and its column in the layers")

    rotate = sub.add_parser("rotate", help="move old snapshots into monthly bundles")
    rotate.add_argument("archive")
    rotate.add_argument("--keep-days", type=int, default=90)

    refresh = sub.add_parser("refresh", help="rebuild every layer from the raw snapshots")
    refresh.add_argument("archive")
    refresh.add_argument("out")
    refresh.add_argument("--as-of", default=None, help="UTC reporting instant; default now")

    inc = sub.add_parser("increment", help="merge new snapshots into a version store")
    inc.add_argument("archive")
    inc.add_argument("store")
    inc.add_argument("gold")
    inc.add_argument("--as-of", default=None)

    for command in (refresh, inc):
        command.add_argument("--snapshots", choices=SNAPSHOT_READERS, default="table",
                             help="how the archive stores its snapshots")

    rep = sub.add_parser("report", help="run one report and write it as Parquet")
    rep.add_argument("name", choices=_reports())
    rep.add_argument("archive")
    rep.add_argument("out")
    rep.add_argument("--as-of", default=None, help="UTC reporting instant; default now")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.command == "fetch":
        _, outcome = fetch_run(read_locations(spark, args.locations),
                               transport or http_transport(args.url), args.archive)
        run = outcome.first()
        print(f"fetched {run.n_ok} location(s), {run.n_failed} failed")
        return int(run.run_failed)
    if args.command == "run":
        added = dict(entry.split("=", 1) for entry in args.add)
        variables = (*REQUEST_VARIABLES, *added)
        requests = fetch_requests(read_locations(spark, args.locations), variables,
                                  keep_envelope=True)
        fetched = fetch_snapshots(requests, transport or http_transport(args.url),
                                  variables=variables)
        hourly_run(spark, fetched, args.archive, args.out, as_of_datetime(None), added).show()
        return 0
    if args.command == "rotate":
        files = rotate_archive(spark, args.archive, as_of_datetime(None).date(), args.keep_days)
        print(f"moved the snapshots of {files} file(s) into bundles")
        return 0
    if args.command == "refresh":
        snaps = _snapshots(spark, args.archive, args.snapshots)
        full_refresh(spark, snaps, args.out, args.as_of).show()
    elif args.command == "increment":
        snaps = _snapshots(spark, args.archive, args.snapshots)
        days = refresh_increment(spark, snaps, args.store, args.gold, args.as_of)
        print(f"refreshed {len(days)} day(s)")
    else:
        report = getattr(jobs, args.name)
        timed = "as_of" in inspect.signature(report).parameters
        options = {"as_of": args.as_of} if timed else {}
        report(spark, args.archive, **options).write.mode("overwrite").option(
            "compression", "zstd").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
