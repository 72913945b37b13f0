"""Run one job from the command line.

    python -m quarry JOB DATA_DIR [--out OUT_DIR] [--master local[8]] [--show N]

JOB is ``module.function`` from ``quarry.plans`` (for example
``books.genre_price_and_sales`` or ``products.products_change_replay``).  The
result is written as Parquet to ``OUT_DIR/result`` when ``--out`` is given,
and its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from quarry.session import build_session

PLAN_MODULES = ("books", "sales", "songs", "products", "cars", "store")


def resolve(job: str):
    module_name, _, function_name = job.partition(".")
    if module_name not in PLAN_MODULES or not function_name:
        raise SystemExit(f"JOB must be one of {', '.join(m + '.<job>' for m in PLAN_MODULES)}")
    module = importlib.import_module(f"quarry.plans.{module_name}")
    function = getattr(module, function_name, None)
    if function is None or list(inspect.signature(function).parameters)[:2] != ["spark", "data_dir"]:
        raise SystemExit(f"{job} is not a job of (spark, data_dir)")
    return function


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    function = resolve(args.job)
    spark = build_session(args.master)
    kwargs = {}
    if args.out and "out_dir" in inspect.signature(function).parameters:
        kwargs["out_dir"] = f"{args.out.rstrip('/')}/tables"
    result = function(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/result")
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
