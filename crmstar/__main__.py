"""Run one job from the command line.

    python -m crmstar JOB BASE_DIR [--out PATH] [--show N] [--master URL]
                      [--checkpoint-dir DIR]

``JOB`` is any function name in ``crmstar.plans.jobs`` (for example
``lead_funnel`` or ``build_star_schema``); ``BASE_DIR`` holds the raw
extract.  The result is written as Parquet to ``--out`` or shown.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs
from .session import build_session


def job_names() -> list[str]:
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"] and len(params) in (2, 3, 4, 5):
                out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m crmstar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--checkpoint-dir", help="shared folder, if the cluster names none")
    args = parser.parse_args(argv)

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"crmstar-{args.job}", conf)
    df = getattr(jobs, args.job)(spark, args.base_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
