"""Command line: run a job over a folder of exports, or write the report files.

    python -m switchyard run sent_requests /data/switching --month 2015-06 --show 20
    python -m switchyard run flow_balance /data/switching --first 2015-01 --last 2015-06 --out /tmp/flow
    python -m switchyard report /data/switching --month 2015-06 --agent R2-000 --sequence 1 --out /reports
    python -m switchyard exports /data/switching --month 2015-06 --out /reports/checks
    python -m switchyard backfill /data/switching --first 2014-01 --last 2015-12 --agent R2-000 --out /reports/all
    python -m switchyard load /data/switching --out /data/clean
    python -m switchyard dossiers /data/switching --out /data/dossiers --mask

Under ``spark-submit`` the session settings come from the submit command;
run directly, the session is local.
"""

from __future__ import annotations

import argparse
import inspect

from switchyard import jobs, load_tables
from switchyard.plans import casework, exports, report
from switchyard.session import build_session
from switchyard.sources.loading import publish_clean_tables

JOBS = {
    name: fn
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="switchyard", description="Switching-case analytics on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one job and show or write its rows")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("path", help="folder of exports (<path>/<table>.parquet)")
    run.add_argument("--month")
    run.add_argument("--first")
    run.add_argument("--last")
    run.add_argument("--year", type=int)
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the rows as Parquet to this folder")

    rep = sub.add_parser("report", help="write the monthly XML report")
    rep.add_argument("path")
    rep.add_argument("--month", default=jobs.REPORT_MONTH)
    rep.add_argument("--agent", default=jobs.AGENT_CODE)
    rep.add_argument("--sequence", type=int, default=jobs.SEQUENCE)
    rep.add_argument("--out", required=True)

    exp = sub.add_parser("exports", help="write the eight tab-separated summaries of a month")
    exp.add_argument("path")
    exp.add_argument("--month", default=jobs.REPORT_MONTH)
    exp.add_argument("--out", required=True)

    back = sub.add_parser("backfill", help="write the report of every month of a range, resuming")
    back.add_argument("path")
    back.add_argument("--first", required=True)
    back.add_argument("--last", required=True)
    back.add_argument("--agent", default=jobs.AGENT_CODE)
    back.add_argument("--sequence", type=int, default=jobs.SEQUENCE)
    back.add_argument("--out", required=True)

    load = sub.add_parser("load", help="publish clean tables and print the load counts")
    load.add_argument("path")
    load.add_argument("--out", required=True)

    dos = sub.add_parser("dossiers", help="write one JSON dossier per case")
    dos.add_argument("path")
    dos.add_argument("--out", required=True)
    dos.add_argument("--mask", action="store_true", help="mask personal data")
    dos.add_argument("--case", type=int, action="append", help="only these case ids")
    return p


def _job_kwargs(fn, args) -> dict:
    accepted = inspect.signature(fn).parameters
    wanted = {"month": args.month, "first": args.first, "last": args.last, "year": args.year}
    return {k: v for k, v in wanted.items() if v is not None and k in accepted}


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "run":
        fn = JOBS[args.job]
        df = fn(spark, args.path, **_job_kwargs(fn, args))
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return
    tables = load_tables(spark, args.path)
    if args.command == "report":
        print(report.write_report_xml(tables, args.month, args.agent, args.sequence, args.out))
    elif args.command == "exports":
        for path in exports.write_summary_exports(tables, args.month, args.out).values():
            print(path)
    elif args.command == "backfill":
        for month in exports.run_backfill(tables, args.first, args.last, args.agent, args.sequence, args.out):
            print(month)
    elif args.command == "load":
        publish_clean_tables(tables, args.out).show(truncate=False)
    elif args.command == "dossiers":
        casework.write_dossiers(casework.case_dossiers(tables, args.case, args.mask), args.out)


if __name__ == "__main__":
    main()
