"""Run one job: ``python -m veriyol JOB DATA_DIR OUTPUT [--master URL] [--params JSON]``.

The job reads the tables under DATA_DIR and its result is written as Parquet to OUTPUT (which
must not exist yet). JSON is an object of the job's own parameters, such as
``{"city": "ANKARA"}`` for ``place_migrants``. ``python -m veriyol --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import json
import sys

from veriyol.jobs import catalogue
from veriyol.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="veriyol", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--params", type=json.loads, default={}, metavar="JSON")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in jobs:
        parser.print_usage(sys.stderr)
        return 2
    spark = build_session(app_name=f"veriyol-{args.job}", master=args.master)
    jobs[args.job](spark, args.data_dir, **args.params).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
