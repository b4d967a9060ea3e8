"""Command line: run one report or job over a table folder and write its result.

    python -m rillflow <name> --tables /data/tables --out /data/out/<name> [--master local[8]]

``<name>`` is any public ``(spark, folder)`` function of ``rillflow.plans``
modules, for example ``event_metrics_job``, ``warehouse_load_job``,
``table_sync_job`` or ``change_capture_job``.
"""

from __future__ import annotations

import argparse
import importlib

from rillflow.session import build_session

PLAN_MODULES = ["metrics", "changes", "warehouse", "sync", "analytics", "streams", "catalog", "gate"]


def find(name: str):
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"rillflow.plans.{mod_name}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report or job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rillflow")
    parser.add_argument("name")
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="where to write the result as Parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"rillflow-{args.name}", master=args.master)
    find(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
