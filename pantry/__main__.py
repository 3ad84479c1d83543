"""Command line: list jobs, or run one against a data folder.

    python -m pantry list
    python -m pantry run claims_per_food_name --data /data/foodshare --show 20
    python -m pantry run provider_scorecard --data /data/foodshare --out /data/reports/scorecard
    python -m pantry run expiring_unclaimed_stock --data /data/foodshare --param as_of=2025-07-01 --param days=5
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pantry.catalog import jobs


def _parse_params(pairs: list[str], fn) -> dict[str, object]:
    params = inspect.signature(fn).parameters
    out: dict[str, object] = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        if key not in params:
            raise SystemExit(f"{fn.__name__} has no parameter {key!r}")
        default = params[key].default
        out[key] = int(value) if isinstance(default, int) and not isinstance(default, bool) else value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pantry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in sorted(catalog.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        raise SystemExit(f"unknown job {args.job!r}; see `python -m pantry list`")

    from pantry.session import build_session, size_shuffle_partitions

    spark = build_session(f"pantry-{args.job}")
    size_shuffle_partitions(spark, args.data)
    fn = catalog[args.job]
    result = fn(spark, args.data, **_parse_params(args.param, fn))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
