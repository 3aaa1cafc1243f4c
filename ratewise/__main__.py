"""Run one job from the command line (for spark-submit or a scheduler).

    python -m ratewise <job> <tables_dir> <output_path> [--param name=value ...]

The job's result is written as Parquet to ``output_path``.  Parameters are
passed to the job as strings (dates as ``YYYY-MM-DD``, lists comma-separated).
"""

from __future__ import annotations

import argparse
import inspect

from ratewise.jobs import api, checks, history, loading, models, requests, streams
from ratewise.session import build_session

MODULES = (models, history, checks, requests, loading, api, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    return text.split(",") if "," in text else text


def main(argv=None) -> None:
    table = jobs()
    parser = argparse.ArgumentParser(prog="ratewise", description="Run one ratewise job and write its result.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("tables_dir")
    parser.add_argument("output_path")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    result = table[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.output_path)


if __name__ == "__main__":
    main()
