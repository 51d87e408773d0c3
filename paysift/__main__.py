"""Run one job from the command line and store or show its result.

    python -m paysift JOB DATA_DIR [--out PATH] [--format parquet|json|csv] [--show N]

JOB is any job name of ``paysift.plans.jobs``, ``paysift.plans.intake`` or
``paysift.plans.model_jobs`` (for example ``global_stats`` or
``train_fraud_model``), or ``stored_outputs``, which reports on the last full
refresh in the folder DATA_DIR.  With ``--out`` the result is published as the newest
version of the table at PATH; without it the first rows are shown.
"""

from __future__ import annotations

import argparse

from paysift.plans import intake, jobs, model_jobs, refresh
from paysift.session import build_session
from paysift.sources.sinks import write_version

MODULES = (jobs, intake, model_jobs, refresh)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paysift", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        options = {"header": "true"} if args.format == "csv" else {}
        print(write_version(result, args.out, args.format, **options))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
