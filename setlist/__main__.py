"""Run one job from the command line.

    python -m setlist JOB TABLES_DIR [-p NAME=VALUE ...] [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are shown; with it the result is written as
Parquet to PATH, which must not exist.  ``-p`` sets a parameter of the job, as
JSON or plain text: ``-p n=5 -p 'artists=["Silver Echo"]'``.
``python -m setlist --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import json

from setlist.jobs import analyses, catalog, crawl, models, streams
from setlist.session import get_session

MODULES = (catalog, crawl, analyses, models, streams)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def parameter(setting: str) -> tuple[str, object]:
    """Name and value of a ``NAME=VALUE`` setting; a value that is no JSON is text."""
    name, _, value = setting.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m setlist", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("-p", "--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"need a job from --list and a tables folder (got {args.job!r})")
    params = dict(map(parameter, args.param))
    unknown = params.keys() - inspect.signature(jobs[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    result = jobs[args.job](get_session(args.master), args.tables_dir, **params)
    if isinstance(result, str):
        print(result)
    elif args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
