"""Run one job from the shell: ``python -m fundflow JOB FOLDER OUT``.

Jobs that feed other systems write their published form to ``OUT`` (see
``PUBLISHED``), all others a Parquet table. ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fundflow.plans.approximate import reports as approximate
from fundflow.plans.drops import lines
from fundflow.plans.forecasts import backtests, forest, linear, redeemers, users, weekday
from fundflow.plans.ingest import ledger, merge
from fundflow.plans.quality import checks
from fundflow.plans.reports import activity, balances, flows, ranking
from fundflow.plans.series import daily, frames
from fundflow.session import build_session
from fundflow.sources.tables import Tables

MODULES = (
    flows, activity, balances, ranking, lines, ledger, merge, checks, daily, frames, linear, weekday, backtests, forest, users, redeemers,
    approximate,
)


def jobs() -> dict:
    """Every ``*_job`` function of the plan modules, by job name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name.removesuffix("_job")] = fn
    return found


def _publish_daily_flow_text(tables: Tables, out: str) -> None:
    lines.publish_daily_flow_text(tables.balance_lines, f"{out}/totals", f"{out}/rejected")


def _publish_forecast_linear(tables: Tables, out: str) -> None:
    linear.publish_forecast(linear.forecast_linear_job(tables.spark, tables.folder), out)


#: Jobs with a form of their own: text lines, one CSV file, or accepted rows beside rejected ones.
PUBLISHED = {
    "daily_flow_text": _publish_daily_flow_text,
    "active_users_text": lambda tables, out: lines.publish_active_users_text(tables.balance_lines, out),
    "ingest_balance_lines": lambda tables, out: lines.publish_ingest_balance_lines(tables.balance_lines, out),
    "ingest_user_balance": lambda tables, out: ledger.publish_ingest_user_balance(tables.spark, tables.user_balance, out),
    "build_full_ledger": lambda tables, out: merge.publish_full_ledger(tables.user_balance, tables.balance_lines, out),
    "forecast_forest_flows": forest.publish_forest_flows,
    "predict_redeeming_users": redeemers.publish_redeeming_users,
    "publish_best_forecast": backtests.publish_best_forecast,
    "forecast_linear": _publish_forecast_linear,
}


def run(spark: SparkSession, job: str, folder: str, out: str) -> dict[str, float] | None:
    """Write one job's result to ``out``; returns the row counts or errors of jobs that report them."""
    if job in PUBLISHED:
        return PUBLISHED[job](Tables(spark, folder), out)
    jobs()[job](spark, folder).write.mode("errorifexists").parquet(out)
    return None


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return
    if args.job not in known or not args.folder or not args.out:
        parser.error("name a job of --list, a data folder and an output folder")
    for name, count in (run(build_session(args.master), args.job, args.folder, args.out) or {}).items():
        print(f"{name}: {count}")


if __name__ == "__main__":
    main()
